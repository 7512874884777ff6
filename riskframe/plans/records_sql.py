"""SQL statements of the record jobs, over the tables as views of the same names.

Each states in plain SQL what the matching job in ``records`` returns with
its default arguments; the test suite runs them in DuckDB and compares.
"""

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_LATEST = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC, id DESC) AS rn
    FROM assessments {where}) WHERE rn = 1"""

PENDING_FOLLOWUPS_SQL = f"""
WITH latest AS ({_LATEST.format(where='')}),
f AS (
  SELECT id AS followup_id, patient_id, note, {_TRIM.format(c='scheduled_date')} AS sd,
         lower({_TRIM.format(c='status')}) AS st
  FROM followups),
d AS (
  SELECT *, CASE WHEN regexp_full_match(sd, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN CAST(try_strptime(sd, '%Y-%m-%d') AS DATE) END AS scheduled_date
  FROM f)
SELECT d.followup_id, d.patient_id, p.hn, p.name, d.scheduled_date, l.risk_level, l.risk_prob,
       d.note, d.scheduled_date < DATE '2024-12-01' AS overdue
FROM d JOIN patients p ON p.id = d.patient_id
LEFT JOIN latest l ON l.patient_id = d.patient_id
WHERE d.st = 'scheduled' AND d.scheduled_date IS NOT NULL
  AND d.scheduled_date <= DATE '2024-12-01' + INTERVAL 30 DAY
ORDER BY d.scheduled_date, d.followup_id
"""

FOLLOWUP_COUNTS_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (WHERE lower({_TRIM.format(c='status')}) = 'completed') AS completed,
       count(*) FILTER (WHERE lower({_TRIM.format(c='status')}) = 'missed') AS missed,
       count(*) FILTER (WHERE lower({_TRIM.format(c='status')}) = 'scheduled') AS pending
FROM followups
"""

FOLLOWUP_HISTORY_SQL = f"""
WITH f AS (
  SELECT id, patient_id, CASE WHEN regexp_full_match({_TRIM.format(c='scheduled_date')},
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN CAST(try_strptime({_TRIM.format(c='scheduled_date')}, '%Y-%m-%d') AS DATE) END AS scheduled,
    lower({_TRIM.format(c='status')}) AS status, actual_outcome
  FROM followups)
SELECT id, patient_id, scheduled, status, actual_outcome,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY scheduled DESC NULLS LAST, id DESC) AS INT) AS rank
FROM f
"""

FOLLOWUP_ACCURACY_SQL = f"""
WITH known AS (SELECT * FROM followups WHERE actual_outcome IS NOT NULL),
pairs AS (
  SELECT DISTINCT k.actual_outcome, a.prediction
  FROM known k JOIN patients p ON p.id = k.patient_id JOIN assessments a ON a.patient_id = k.patient_id),
latest AS ({_LATEST.format(where='WHERE prediction IS NOT NULL')}),
per AS (SELECT k.actual_outcome, l.prediction FROM known k JOIN latest l ON l.patient_id = k.patient_id)
SELECT 'distinct_pairs' AS method, count(*) AS cases,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE actual_outcome = prediction) / count(*), 1) END
FROM pairs
UNION ALL
SELECT 'per_followup', count(*),
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE actual_outcome = prediction) / count(*), 1) END
FROM per
"""

CONFIRMED_CASES_SQL = f"""
WITH latest AS ({_LATEST.format(where="WHERE disease = 'diabetes'")})
SELECT f.id, a.id,
  coalesce(a.pregnancies, 0), coalesce(nullif(f.glucose_new, 0), a.glucose, 0),
  coalesce(a.blood_pressure, 0), coalesce(a.skin_thickness, 0), coalesce(a.insulin, 0),
  coalesce(nullif(f.bmi_new, 0), a.bmi, 0), coalesce(a.diabetes_pedigree, 0),
  coalesce(CAST(p.age AS DOUBLE), 0), f.actual_outcome
FROM followups f JOIN patients p ON p.id = f.patient_id JOIN latest a ON a.patient_id = f.patient_id
WHERE f.actual_outcome IS NOT NULL
"""

LATEST_ASSESSMENT_SQL = f"""
WITH latest AS ({_LATEST.format(where='')})
SELECT p.id, p.hn, p.name, p.age, l.id, l.disease, l.features_json, l.glucose, l.bmi, l.risk_prob,
       l.risk_level, l.prediction, l.note, coalesce(l.created_at, p.created_at)
FROM patients p LEFT JOIN latest l ON l.patient_id = p.id
"""

ASSESSMENT_HISTORY_SQL = """
SELECT id, patient_id, disease, risk_prob, risk_level, prediction, created_at,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC, id DESC) AS INT)
FROM assessments
"""

PATIENT_ROLLUP_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC, id DESC) AS rn,
         row_number() OVER (PARTITION BY patient_id
                            ORDER BY coalesce(risk_prob, 0) DESC, created_at DESC, id DESC) AS wr
  FROM assessments),
d AS (
  SELECT patient_id, list(disease ORDER BY first_rn) AS diseases FROM (
    SELECT patient_id, disease, min(rn) AS first_rn FROM o WHERE disease IS NOT NULL
    GROUP BY patient_id, disease) GROUP BY patient_id),
agg AS (
  SELECT patient_id, count(*) AS n, max(CASE WHEN prediction = 1 THEN 1 ELSE 0 END) AS pred
  FROM o GROUP BY patient_id)
SELECT p.id, p.hn, p.name, p.age, coalesce(d.diseases, []), coalesce(agg.n, 0),
       w.risk_prob, w.risk_level, coalesce(agg.pred, 0), l.disease, l.features_json, l.glucose,
       l.bmi, l.note, p.created_at
FROM patients p
LEFT JOIN agg ON agg.patient_id = p.id
LEFT JOIN d ON d.patient_id = p.id
LEFT JOIN (SELECT * FROM o WHERE wr = 1) w ON w.patient_id = p.id
LEFT JOIN (SELECT * FROM o WHERE rn = 1) l ON l.patient_id = p.id
"""

FEATURES_FROM_RECORD_SQL = """
SELECT a.id, coalesce(a.pregnancies, 0), coalesce(a.glucose, 0), coalesce(a.blood_pressure, 0),
       coalesce(a.skin_thickness, 0), coalesce(a.insulin, 0), coalesce(a.bmi, 0),
       coalesce(a.diabetes_pedigree, 0.5), coalesce(CAST(p.age AS DOUBLE), 30)
FROM assessments a LEFT JOIN patients p ON p.id = a.patient_id
WHERE a.disease = 'diabetes'
"""

_AUDIT = "(SELECT DISTINCT ON (id) * FROM audit_logs)"

AUDIT_TOTALS_SQL = f"""
SELECT count(*), count(*) FILTER (WHERE CAST("timestamp" AS DATE) = DATE '2024-12-31'),
       count(*) FILTER (WHERE status = 'error')
FROM {_AUDIT}
"""

AUDIT_TOP_ACTORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, actor) AS INT), actor, count(*)
FROM {_AUDIT} GROUP BY actor ORDER BY count(*) DESC, actor LIMIT 5
"""

AUDIT_BY_ACTION_SQL = f"""
SELECT action, count(*), CAST(row_number() OVER (ORDER BY count(*) DESC, action) AS INT)
FROM {_AUDIT} GROUP BY action
"""

AUDIT_SEARCH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INT), id, "timestamp",
       actor, actor_type, action, patient_hn, risk_prob, risk_level, prediction, ip_address,
       status, detail
FROM {_AUDIT}
WHERE lower(actor) LIKE '%nurse%' AND action = 'predict_disease'
  AND "timestamp" >= TIMESTAMP '2024-03-01' AND "timestamp" <= TIMESTAMP '2024-06-30'
ORDER BY "timestamp" DESC, id DESC LIMIT 100
"""

SEARCH_PATIENTS_SQL = f"""
WITH r AS ({PATIENT_ROLLUP_SQL.replace("coalesce(agg.n, 0)", "coalesce(agg.n, 0) AS n_assessments").replace("w.risk_prob, w.risk_level", "w.risk_prob AS risk_prob, w.risk_level").replace("coalesce(agg.pred, 0), l.disease", "coalesce(agg.pred, 0) AS prediction, l.disease AS latest_disease")})
SELECT id, hn, name, n_assessments, risk_prob, prediction, latest_disease FROM r
WHERE lower(name) LIKE '%hn-00%' OR lower(hn) LIKE '%hn-00%'
"""

BACKFILL_ASSESSMENTS_SQL = """
WITH m AS (SELECT coalesce(max(id), 0) AS mx FROM assessments),
missing AS (
  SELECT p.* FROM patients p
  WHERE p.risk_prob IS NOT NULL AND NOT EXISTS (SELECT 1 FROM assessments a WHERE a.patient_id = p.id))
SELECT id, patient_id, disease, risk_prob, risk_level, prediction, glucose, bmi, note, created_at, false
FROM assessments
UNION ALL
SELECT m.mx + row_number() OVER (ORDER BY missing.id), missing.id,
  CASE WHEN trim(coalesce(missing.disease, '')) = '' THEN 'diabetes' ELSE missing.disease END,
  missing.risk_prob, missing.risk_level, missing.prediction, missing.glucose, missing.bmi,
  missing.note, missing.created_at, true
FROM missing, m
"""

PACK_KEY_FEATURES_SQL = """
SELECT id, CASE WHEN glucose IS NULL AND bmi IS NULL THEN NULL ELSE
  '{' || concat_ws(',', CASE WHEN glucose IS NOT NULL THEN '"Glucose":' || CAST(glucose AS VARCHAR) END,
                        CASE WHEN bmi IS NOT NULL THEN '"BMI":' || CAST(bmi AS VARCHAR) END) || '}' END
FROM assessments WHERE disease = 'diabetes'
"""

RESOLVE_DISEASE_LABEL_SQL = """
WITH n(k, th) AS (VALUES ('diabetes', 'เบาหวาน'), ('heart', 'โรคหัวใจ'),
  ('stroke', 'โรคหลอดเลือดสมอง'), ('breast_cancer', 'มะเร็งเต้านม'), ('liver', 'โรคตับ'),
  ('ckd', 'โรคไตเรื้อรัง')),
a AS (
  SELECT id, disease, coalesce(note, '') AS note,
    coalesce(disease, '') <> '' AS has_key,
    starts_with(coalesce(note, ''), '[') AND strpos(coalesce(note, ''), ']') > 0 AS bracket,
    split_part(substr(coalesce(note, ''), 2), ']', 1) AS inner_text
  FROM assessments)
SELECT a.id,
  CASE WHEN a.has_key AND nk.k IS NOT NULL THEN a.disease WHEN a.has_key THEN 'diabetes'
       WHEN a.bracket THEN nn.k ELSE 'diabetes' END AS key,
  CASE WHEN a.has_key AND nk.k IS NOT NULL THEN nk.th WHEN a.has_key THEN 'เบาหวาน'
       WHEN a.bracket THEN a.inner_text ELSE 'เบาหวาน' END,
  (CASE WHEN a.has_key AND nk.k IS NOT NULL THEN a.disease WHEN a.has_key THEN 'diabetes'
       WHEN a.bracket THEN nn.k ELSE 'diabetes' END) IS NOT NULL,
  CASE WHEN a.has_key AND nk.k IS NOT NULL THEN 'key' WHEN a.has_key THEN 'default'
       WHEN a.bracket THEN 'note' ELSE 'default' END
FROM a LEFT JOIN n nk ON nk.k = a.disease LEFT JOIN n nn ON nn.th = a.inner_text
"""

AUDIT_EVENTS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id, received_at) * FROM score_requests)
SELECT request_id, received_at, actor,
  CASE WHEN starts_with(actor, 'pk_') THEN 'api_key' ELSE 'user' END,
  'predict_' || lower(regexp_replace(disease, '^\s+|\s+$', '', 'g')),
  patient_hn,
  CASE WHEN features IS NULL OR cardinality(features) = 0 THEN NULL ELSE
    substr(sha256('[' || array_to_string(list_transform(list_sort(map_entries(features)),
      lambda e: '(''' || e.key || ''', ' || coalesce(CAST(e.value AS VARCHAR), 'None') || ')'), ', ') || ']'), 1, 16) END,
  ip_address
FROM r
"""
