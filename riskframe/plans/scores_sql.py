"""SQL statements of the score evaluation jobs, over the tables as views of the same names."""

PAIRS_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC, id DESC) AS rn
    FROM assessments WHERE risk_prob IS NOT NULL) WHERE rn = 1),
pairs AS (
  SELECT f.id AS followup_id, coalesce(l.disease, 'diabetes') AS disease,
         f.actual_outcome AS label, l.risk_prob AS score, f.created_at AS followup_at
  FROM followups f JOIN latest l ON l.patient_id = f.patient_id
  WHERE f.actual_outcome IN (0, 1))"""

CONFUSION_MATRIX_SQL = f"""
WITH {PAIRS_CTE}
SELECT disease,
  count(*) FILTER (WHERE label = 0 AND score < 0.5), count(*) FILTER (WHERE label = 0 AND score >= 0.5),
  count(*) FILTER (WHERE label = 1 AND score < 0.5), count(*) FILTER (WHERE label = 1 AND score >= 0.5)
FROM pairs GROUP BY disease
"""

BINARY_METRICS_SQL = f"""
WITH {PAIRS_CTE},
c AS (
  SELECT disease,
    count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn, count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
  FROM pairs GROUP BY disease)
SELECT disease,
  CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0 END,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END
FROM c
"""

ROC_AUC_SQL = f"""
WITH {PAIRS_CTE},
r AS (
  SELECT disease, label,
    (rank() OVER (PARTITION BY disease ORDER BY score)
     + rank() OVER (PARTITION BY disease ORDER BY score)
     + count(*) OVER (PARTITION BY disease, score) - 1) / 2.0 AS avg_rank
  FROM pairs)
SELECT disease, sum(label) AS n_pos, sum(1 - label) AS n_neg,
  CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
    (sum(avg_rank) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
    / (sum(label) * sum(1 - label)) END AS auc
FROM r GROUP BY disease
"""

ROC_CURVE_SQL = f"""
WITH {PAIRS_CTE},
g AS (SELECT disease, sum(label) AS P, sum(1 - label) AS N FROM pairs GROUP BY disease),
s AS (SELECT DISTINCT disease, score FROM pairs)
SELECT s.disease, s.score,
  (SELECT count(*) FROM pairs p WHERE p.disease = s.disease AND p.score >= s.score AND p.label = 0) / g.N,
  (SELECT count(*) FROM pairs p WHERE p.disease = s.disease AND p.score >= s.score AND p.label = 1) / g.P
FROM s JOIN g ON g.disease = s.disease WHERE g.P > 0 AND g.N > 0
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {PAIRS_CTE},
t AS (SELECT i / 100.0 AS threshold FROM range(10, 90) r(i)),
c AS (
  SELECT disease, threshold,
    count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
    count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
    count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn,
    count(*) FILTER (WHERE label = 0 AND score < threshold) AS tn
  FROM pairs, t GROUP BY disease, threshold)
SELECT disease, threshold, tp, fp, fn, tn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END,
  (tp + tn) / (tp + tn + fp + fn)
FROM c
"""

BRIER_SCORE_SQL = f"""
WITH {PAIRS_CTE}
SELECT disease, count(*), avg((score - label) * (score - label)) FROM pairs GROUP BY disease
"""

CALIBRATION_CURVE_SQL = f"""
WITH {PAIRS_CTE}
SELECT disease, CAST(greatest(ceil(score * 8) - 1, 0) AS INT) AS bin, count(*), avg(score),
       avg(CAST(label AS DOUBLE))
FROM pairs GROUP BY disease, bin
"""

EXEMPLAR_CASES_SQL = f"""
WITH {PAIRS_CTE}
SELECT disease, 'top_positive', arg_max(followup_id, (score, -followup_id)), max(score), 1
FROM pairs WHERE label = 1 GROUP BY disease
UNION ALL
SELECT disease, 'low_negative', arg_min(followup_id, (score, followup_id)), min(score), 0
FROM pairs WHERE label = 0 GROUP BY disease
UNION ALL
SELECT disease, 'borderline', arg_min(followup_id, (abs(score - 0.5), followup_id)),
       arg_min(score, (abs(score - 0.5), followup_id)), arg_min(label, (abs(score - 0.5), followup_id))
FROM pairs GROUP BY disease
"""

PREDICTION_DRIFT_SQL = """
SELECT coalesce(disease, 'diabetes') AS d,
  count(*) FILTER (WHERE created_at < TIMESTAMP '2024-01-01'),
  count(*) FILTER (WHERE created_at >= TIMESTAMP '2024-01-01'),
  avg(risk_prob) FILTER (WHERE created_at < TIMESTAMP '2024-01-01') AS mb,
  avg(risk_prob) FILTER (WHERE created_at >= TIMESTAMP '2024-01-01') AS mc,
  CASE WHEN mb <> 0 THEN (mc - mb) / mb END
FROM assessments WHERE risk_prob IS NOT NULL GROUP BY d
HAVING count(*) FILTER (WHERE created_at < TIMESTAMP '2024-01-01') > 0
   AND count(*) FILTER (WHERE created_at >= TIMESTAMP '2024-01-01') > 0
"""

_COUNTS = """
c AS (
  SELECT disease,
    count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn, count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
  FROM pairs GROUP BY disease)"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {PAIRS_CTE}, {_COUNTS},
cls AS (
  SELECT disease, '0' AS row, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r,
    CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END AS f, tn + fp AS s
  FROM c WHERE tn + fp > 0
  UNION ALL
  SELECT disease, '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END, tp + fn
  FROM c WHERE tp + fn > 0),
n AS (SELECT disease, tp + tn + fp + fn AS n, (tp + tn) / (tp + tn + fp + fn) AS acc FROM c)
SELECT disease, row, p, r, f, s FROM cls
UNION ALL SELECT disease, 'accuracy', NULL, NULL, acc, n FROM n
UNION ALL SELECT cls.disease, 'macro avg', avg(p), avg(r), avg(f), max(n.n)
  FROM cls JOIN n ON n.disease = cls.disease GROUP BY cls.disease
UNION ALL SELECT cls.disease, 'weighted avg', sum(p * s) / max(n.n), sum(r * s) / max(n.n),
  sum(f * s) / max(n.n), max(n.n)
  FROM cls JOIN n ON n.disease = cls.disease GROUP BY cls.disease
"""

PR_CURVE_SQL = f"""
WITH {PAIRS_CTE},
g AS (SELECT disease, sum(label) AS P FROM pairs GROUP BY disease),
s AS (SELECT DISTINCT disease, score FROM pairs),
k AS (
  SELECT s.disease, s.score,
    (SELECT count(*) FROM pairs p WHERE p.disease = s.disease AND p.score >= s.score AND p.label = 1) AS tp,
    (SELECT count(*) FROM pairs p WHERE p.disease = s.disease AND p.score >= s.score AND p.label = 0) AS fp
  FROM s)
SELECT k.disease, k.score, tp / (tp + fp), tp / g.P FROM k JOIN g ON g.disease = k.disease WHERE g.P > 0
"""

_SWEEP_CTE = f"""{PAIRS_CTE},
grid AS (SELECT i / 100.0 AS threshold FROM range(10, 90) r(i)),
counts AS (
  SELECT disease, threshold,
    count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
    count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
    count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn,
    count(*) FILTER (WHERE label = 0 AND score < threshold) AS tn
  FROM pairs, grid GROUP BY disease, threshold),
sweep AS (
  SELECT disease, threshold, tp, fp, fn, tn,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
    (tp + tn) / (tp + tn + fp + fn) AS accuracy
  FROM counts)"""

BEST_F1_THRESHOLD_SQL = f"""
WITH {_SWEEP_CTE}
SELECT disease, arg_max(threshold, (f1, -threshold)), max(f1),
       arg_max(precision, (f1, -threshold)), arg_max(recall, (f1, -threshold))
FROM sweep GROUP BY disease
"""

RECALL_FLOOR_THRESHOLD_SQL = f"""
WITH {_SWEEP_CTE}
SELECT disease, arg_max(threshold, (precision, -threshold)), max(precision),
       arg_max(recall, (precision, -threshold)), arg_max(f1, (precision, -threshold))
FROM sweep WHERE recall >= 0.9 GROUP BY disease
"""

COMPARE_THRESHOLDS_SQL = f"""
WITH {_SWEEP_CTE},
chosen AS (
  SELECT DISTINCT disease, 'default' AS name, 0.5 AS threshold FROM sweep
  UNION ALL SELECT disease, 'best_f1', arg_max(threshold, (f1, -threshold)) FROM sweep GROUP BY disease
  UNION ALL SELECT disease, 'recall_floor', arg_max(threshold, (precision, -threshold))
    FROM sweep WHERE recall >= 0.9 GROUP BY disease)
SELECT s.disease, c.name, s.threshold, s.tp, s.fp, s.fn, s.tn, s.precision, s.recall, s.f1, s.accuracy
FROM chosen c JOIN sweep s ON s.disease = c.disease AND abs(s.threshold - c.threshold) < 1e-12
"""

PERFORMANCE_DRIFT_SQL = f"""
WITH {PAIRS_CTE},
q AS (SELECT *, CASE WHEN followup_at < TIMESTAMP '2024-01-01' THEN 'baseline' ELSE 'current' END AS period
      FROM pairs),
r AS (
  SELECT *, (rank() OVER (PARTITION BY disease, period ORDER BY score)
     + rank() OVER (PARTITION BY disease, period ORDER BY score)
     + count(*) OVER (PARTITION BY disease, period, score) - 1) / 2.0 AS avg_rank
  FROM q)
SELECT disease, period, count(*),
  CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
    (sum(avg_rank) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
    / (sum(label) * sum(1 - label)) END,
  CASE WHEN sum(label) > 0 THEN count(*) FILTER (WHERE label = 1 AND score >= 0.5) / sum(label) ELSE 0 END,
  CASE WHEN count(*) FILTER (WHERE score >= 0.5) > 0 THEN
    count(*) FILTER (WHERE label = 1 AND score >= 0.5) / count(*) FILTER (WHERE score >= 0.5) ELSE 0 END,
  avg(score)
FROM r GROUP BY disease, period
"""


def _score_histogram_sql() -> str:
    from riskframe.plans.cohorts_sql import _histogram
    body = _histogram("SELECT 'score' AS feature, disease || '|' || CAST(label AS VARCHAR) AS g, "
                      "score AS x FROM pairs", 20)
    body = body.replace("WITH long AS (", f"WITH {PAIRS_CTE},\nlong AS (", 1)
    return f"""
SELECT split_part(g, '|', 1), CAST(split_part(g, '|', 2) AS INT), bin, lo_edge, hi_edge, c, d
FROM ({body.replace("SELECT grid.feature, grid.g, grid.bin, grid.lo + grid.bin * grid.width,",
                    "SELECT grid.feature, grid.g, grid.bin, grid.lo + grid.bin * grid.width AS lo_edge,")
               .replace("grid.lo + (grid.bin + 1) * grid.width, coalesce(cnt.c, 0),",
                        "grid.lo + (grid.bin + 1) * grid.width AS hi_edge, coalesce(cnt.c, 0) AS c,")
               .replace("coalesce(cnt.c, 0) / (grid.n * grid.width)",
                        "coalesce(cnt.c, 0) / (grid.n * grid.width) AS d")})
"""


SCORE_HISTOGRAM_SQL = _score_histogram_sql()
