"""SQL statements of the scoring-side jobs, over the tables as views of the same names.

Statements that depend on the disease registry are built from it.
"""

from riskframe.registry import BAND_ADVICE, DISEASES

_KEYS = ", ".join(f"'{k}'" for k in DISEASES)
_DISTINCT_REQUESTS = r"""
  SELECT DISTINCT ON (request_id, received_at) *,
         lower(regexp_replace(disease, '^\s+|\s+$', '', 'g')) AS d
  FROM score_requests"""


def _range_checks(spec) -> str:
    parts = []
    for f in spec.features:
        v = f"features['{f.name}']"
        parts.append(f"CASE WHEN {v} IS NULL THEN '{f.name}: missing' "
                     f"WHEN {v} < {f.lo!r} OR {v} > {f.hi!r} OR isnan({v}) "
                     f"THEN '{f.name}: out of range' END")
    return f"list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)"


VALIDATE_RANGES_SQL = f"""
WITH r AS ({_DISTINCT_REQUESTS}),
v AS (
  SELECT request_id, received_at, d, CASE
    {" ".join(f"WHEN d = '{s.key}' THEN {_range_checks(s)}" for s in DISEASES.values())}
    ELSE ['disease: unknown'] END AS violations
  FROM r)
SELECT request_id, received_at, d, len(violations) = 0, violations FROM v
"""

FEATURES_FROM_MAP_SQL = f"""
WITH r AS ({_DISTINCT_REQUESTS})
SELECT request_id, received_at, d, CASE
  {" ".join("WHEN d = '" + s.key + "' THEN [" + ", ".join(f"coalesce(features['{f}'], 0.0)" for f in s.feature_names) + "]" for s in DISEASES.values())}
  END
FROM r WHERE d IN ({_KEYS})
"""

_LABELS = " ".join(f"WHEN '{s.key}:{i}' THEN '{s.result_labels[i]}'"
                   for s in DISEASES.values() for i in (0, 1))
_ADVICE = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in BAND_ADVICE.items())

RISK_INTERPRETATION_SQL = f"""
WITH a AS (
  SELECT id, coalesce(disease, 'diabetes') AS d, CAST(risk_prob >= 0.5 AS INT) AS pred,
    CASE WHEN risk_prob >= 0.7 THEN 'high' WHEN risk_prob >= 0.4 THEN 'medium' ELSE 'low' END AS band
  FROM assessments
  WHERE risk_prob IS NOT NULL AND coalesce(disease, 'diabetes') IN ({_KEYS})),
l AS (SELECT *, CASE d || ':' || pred {_LABELS} END AS label FROM a)
SELECT id, d, pred, band, label, label || ' — ' || CASE band {_ADVICE} END FROM l
"""

RISK_BAND_SQL = """
SELECT id, round_even(risk_prob, 4),
  CASE WHEN risk_prob >= 0.7 THEN 'high' WHEN risk_prob >= 0.4 THEN 'medium'
       WHEN risk_prob IS NOT NULL THEN 'low' END,
  CASE WHEN risk_prob IS NULL THEN NULL WHEN risk_prob >= 0.5 THEN 1 ELSE 0 END
FROM assessments
"""

_PARSED = """
  SELECT filename, coalesce(disease, 'diabetes') AS disease, payload,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
         AND json_extract_string(payload, '$.trained_at') IS NOT NULL THEN true ELSE false END AS ok
  FROM model_store"""

MODEL_VERSIONS_SQL = f"""
WITH p AS ({_PARSED}),
q AS (
  SELECT *, CASE WHEN ok THEN json_extract_string(payload, '$.trained_at') END AS t,
    row_number() OVER (PARTITION BY disease, ok ORDER BY
      CASE WHEN ok THEN json_extract_string(payload, '$.trained_at') END DESC, filename DESC) AS rn
  FROM p)
SELECT filename, disease, t,
  CASE WHEN ok THEN CAST(json_extract(payload, '$.n_original') AS BIGINT) END,
  CASE WHEN ok THEN CAST(json_extract(payload, '$.n_followup') AS BIGINT) END,
  CASE WHEN ok THEN CAST(json_extract(payload, '$.metrics.auc') AS DOUBLE) END,
  CASE WHEN ok THEN CAST(json_extract(payload, '$.metrics.recall') AS DOUBLE) END,
  CASE WHEN ok THEN CAST(json_extract(payload, '$.metrics.precision') AS DOUBLE) END,
  CASE WHEN ok THEN CAST(json_extract(payload, '$.metrics.f1') AS DOUBLE) END,
  CASE WHEN ok THEN CAST(json_extract(payload, '$.metrics.brier') AS DOUBLE) END,
  CASE WHEN NOT ok THEN 'cannot load' END,
  CASE WHEN ok THEN rn = 1 END,
  CAST(row_number() OVER (ORDER BY filename DESC) AS INT)
FROM q
"""


def _value(spec, h) -> str:
    v = f"TRY_CAST(json_extract(j, '$.\"{h.key}\"') AS DOUBLE)"
    if spec.key == "diabetes":
        col = {"Glucose": "glucose", "BMI": "bmi"}[h.key]
        v = f"CASE WHEN empty THEN {col} ELSE {v} END"
    return v


def _part(h, v) -> str:
    return f"CASE WHEN ({v}) IS NOT NULL THEN '{h.label} ' || printf('%.{h.places}f', round_even({v}, {h.places})) END"


_SUMMARY_CASES = " ".join(
    f"WHEN d = '{s.key}' THEN concat_ws(' / ', {_part(s.headline[0], _value(s, s.headline[0]))}, "
    f"{_part(s.headline[1], _value(s, s.headline[1]))})" for s in DISEASES.values())

KEY_FEATURE_SUMMARY_SQL = f"""
WITH a AS (
  SELECT id, CASE WHEN coalesce(disease, '') = '' THEN 'diabetes' ELSE disease END AS d,
    CASE WHEN json_valid(features_json) AND json_type(features_json) = 'OBJECT'
         THEN CAST(features_json AS JSON) END AS j, glucose, bmi
  FROM assessments),
b AS (SELECT *, j IS NULL OR json_array_length(json_keys(j)) = 0 AS empty FROM a),
c AS (SELECT id, CASE {_SUMMARY_CASES} END AS s FROM b)
SELECT id, CASE WHEN coalesce(s, '') = '' THEN '—' ELSE s END FROM c
"""

_FEATURE_LISTS = ", ".join(
    f"('{s.key}', [{', '.join(repr(f) for f in s.feature_names)}])" for s in DISEASES.values())

MODEL_CATALOG_SQL = f"""
WITH p AS ({_PARSED}),
r AS (SELECT *, json_extract_string(payload, '$.trained_at') AS t FROM p WHERE ok),
c AS (SELECT disease, arg_max(filename, (t, filename)) AS cur, count(*) AS n FROM r GROUP BY disease),
f(disease, features) AS (VALUES {_FEATURE_LISTS})
SELECT c.disease, c.cur, f.features,
  CAST(json_extract(r.payload, '$.metrics.auc') AS DOUBLE),
  CAST(json_extract(r.payload, '$.metrics.recall') AS DOUBLE),
  CAST(json_extract(r.payload, '$.metrics.precision') AS DOUBLE),
  CAST(json_extract(r.payload, '$.metrics.f1') AS DOUBLE),
  CAST(json_extract(r.payload, '$.metrics.brier') AS DOUBLE), c.n
FROM c JOIN r ON r.filename = c.cur LEFT JOIN f ON f.disease = c.disease
"""
