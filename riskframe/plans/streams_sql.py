"""SQL statements of the streaming jobs, over the tables as views of the same names."""

STREAM_DAILY_REQUESTS_SQL = r"""
WITH r AS (
  SELECT request_id, received_at, CAST(event_time AS DATE) AS day,
         lower(regexp_replace(disease, '^\s+|\s+$', '', 'g')) AS d
  FROM score_requests)
SELECT day, CASE WHEN d IN ('diabetes', 'heart', 'stroke', 'breast_cancer', 'liver', 'ckd')
                 THEN d ELSE 'unknown' END AS disease,
       count(DISTINCT request_id), min(received_at)
FROM r GROUP BY ALL
"""

STREAM_SCORE_QUALITY_SQL = r"""
WITH scored AS (
  SELECT id, patient_id, created_at, risk_prob AS score, coalesce(disease, 'diabetes') AS disease
  FROM assessments WHERE risk_prob IS NOT NULL AND NOT isnan(risk_prob)),
months AS (
  SELECT disease, CAST(date_trunc('month', created_at) AS DATE) AS period, count(*) AS n, avg(score) AS mean
  FROM scored WHERE created_at >= '2024-01-01' GROUP BY ALL),
mean_before AS (SELECT disease, avg(score) AS base FROM scored WHERE created_at < '2024-01-01' GROUP BY disease),
shift AS (
  SELECT disease, period, n, CASE WHEN base <> 0 THEN (mean - base) / base END AS value
  FROM months LEFT JOIN mean_before USING (disease)),
latest AS (
  SELECT patient_id, disease, score FROM scored
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC, id DESC) = 1),
cases AS (
  SELECT disease, score, actual_outcome AS y,
         CASE WHEN f.created_at >= '2024-01-01' THEN CAST(date_trunc('quarter', f.created_at) AS DATE) END AS period
  FROM followups f JOIN latest USING (patient_id) WHERE actual_outcome IN (0, 1)),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY disease, period ORDER BY score)
            + (count(*) OVER (PARTITION BY disease, period, score) - 1) / 2.0 AS r FROM cases),
quality AS (
  SELECT disease, period, count(*) AS n, sum(y) AS p,
         CASE WHEN sum(y) > 0 AND sum(y) < count(*)
              THEN (sum(r * y) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * (count(*) - sum(y))) END AS auc,
         CASE WHEN sum(y) > 0 THEN count(*) FILTER (WHERE y = 1 AND score >= 0.5) / sum(y) END AS recall
  FROM ranked GROUP BY disease, period),
auc_before AS (SELECT disease, auc AS base FROM quality WHERE period IS NULL)
SELECT 'score_shift', disease, period, n, value, coalesce(abs(value) > 0.10, false) FROM shift
UNION ALL
SELECT 'auc', disease, period, n, auc, coalesce(base - auc > 0.05, false)
FROM quality LEFT JOIN auc_before USING (disease) WHERE period IS NOT NULL
UNION ALL
SELECT 'recall', disease, period, n, recall, coalesce(recall < 0.70, false) FROM quality WHERE period IS NOT NULL
"""
