"""SQL statements of the cohort jobs, over the tables as views of the same names."""

_F8 = ["Pregnancies", "Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI",
       "DiabetesPedigree", "Age"]
_Z5 = ["Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI"]
_NUM = r"CASE WHEN regexp_full_match(regexp_replace({c}, '^\s+|\s+$', '', 'g'), " \
       r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') " \
       r"THEN TRY_CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE) END"

COHORT_PREVIEW_SQL = """
SELECT *, (SELECT count(*) FROM diabetes_cohort), 10 FROM diabetes_cohort ORDER BY row_id LIMIT 10
"""

COHORT_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}', count({c}), round_even(avg({c}), 2), round_even(stddev_samp({c}), 2),
  round_even(min({c}), 2), round_even(quantile_cont({c}, 0.25), 2), round_even(quantile_cont({c}, 0.5), 2),
  round_even(quantile_cont({c}, 0.75), 2), round_even(max({c}), 2) FROM diabetes_cohort"""
    for c in [*_F8, "Outcome"])

_LABELS = """
  SELECT 'diabetes' AS cohort, CAST(Outcome AS INT) AS label FROM diabetes_cohort
  UNION ALL SELECT 'heart', CAST(target AS INT) FROM heart_cohort
  UNION ALL SELECT 'stroke', CAST(stroke AS INT) FROM stroke_raw
  UNION ALL SELECT 'liver', CASE WHEN Dataset = 1 THEN 1 ELSE 0 END FROM liver_raw
  UNION ALL SELECT 'breast_cancer', CASE WHEN target = 0 THEN 1 ELSE 0 END FROM breast_cancer_raw"""

CLASS_BALANCE_SQL = f"""
WITH l AS ({_LABELS})
SELECT cohort, label, count(*), count(*) / sum(count(*)) OVER (PARTITION BY cohort)
FROM l GROUP BY cohort, label
"""

CLASS_WEIGHT_SQL = f"""
WITH l AS ({_LABELS})
SELECT cohort, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
       n / greatest(p, 1) FROM l GROUP BY cohort
"""

REBALANCE_GATE_SQL = f"""
WITH l AS ({_LABELS}),
c AS (SELECT cohort, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
             count(*) AS t FROM l GROUP BY cohort)
SELECT cohort, p / t, p / t < 0.4, CASE WHEN p / t < 0.4 THEN 1.0 ELSE n / greatest(p, 1) END,
       CASE WHEN p / t < 0.4 THEN 2 * greatest(p, n) ELSE t END
FROM c
"""

_ACOLS = {"Glucose": "glucose", "BloodPressure": "blood_pressure",
          "SkinThickness": "skin_thickness", "Insulin": "insulin", "BMI": "bmi"}

ZERO_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"""SELECT 'diabetes_cohort', '{c}', count(*), count(*) FILTER (WHERE {c} = 0),
  count(*) FILTER (WHERE {c} IS NULL), 100.0 * count(*) FILTER (WHERE {c} = 0) / count(*)
FROM diabetes_cohort""" for c in _Z5] +
    [f"""SELECT 'assessments', '{c}', count(*), count(*) FILTER (WHERE {a} = 0),
  count(*) FILTER (WHERE {a} IS NULL), 100.0 * count(*) FILTER (WHERE {a} = 0) / count(*)
FROM assessments WHERE disease = 'diabetes'""" for c, a in _ACOLS.items()])

_MEDIANS = "SELECT Outcome, " + ", ".join(
    f"median({c}) FILTER (WHERE {c} <> 0) AS m_{c}" for c in _Z5) + \
    " FROM diabetes_cohort GROUP BY Outcome"

IMPUTE_BY_CLASS_SQL = f"""
WITH m AS ({_MEDIANS})
SELECT d.row_id, CAST(d.Pregnancies AS DOUBLE),
  {", ".join(f"CASE WHEN d.{c} = 0 THEN coalesce(m.m_{c}, 0) ELSE d.{c} END" if c in _Z5
             else f"CAST(d.{c} AS DOUBLE)" for c in _F8[1:])},
  CAST(d.Outcome AS INT)
FROM diabetes_cohort d JOIN m ON m.Outcome = d.Outcome
"""

FIT_FILL_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}', (SELECT avg(m_{c}) FROM ({_MEDIANS})),
  (SELECT median({c}) FILTER (WHERE {c} <> 0) FROM diabetes_cohort)""" for c in _Z5)

APPLY_FILL_VALUES_SQL = f"""
WITH f AS (SELECT {", ".join(f"avg(m_{c}) AS {c}" for c in _Z5)} FROM ({_MEDIANS}))
SELECT a.id,
  {", ".join(f"CASE WHEN a.{v} IS NULL OR isnan(a.{v}) OR a.{v} = 0 THEN f.{k} ELSE a.{v} END"
             for k, v in _ACOLS.items())},
  CAST({" + ".join(f"CASE WHEN a.{v} IS NULL OR isnan(a.{v}) OR a.{v} = 0 THEN 1 ELSE 0 END"
                   for v in _ACOLS.values())} AS INT)
FROM assessments a, f WHERE a.disease = 'diabetes'
"""

_REC = {"Pregnancies": "coalesce(a.pregnancies, 0)", "Glucose": "coalesce(a.glucose, 0)",
        "BloodPressure": "coalesce(a.blood_pressure, 0)",
        "SkinThickness": "coalesce(a.skin_thickness, 0)", "Insulin": "coalesce(a.insulin, 0)",
        "BMI": "coalesce(a.bmi, 0)", "DiabetesPedigree": "coalesce(a.diabetes_pedigree, 0.5)",
        "Age": "coalesce(CAST(p.age AS DOUBLE), 30)"}

STANDARD_SCALE_SQL = f"""
WITH s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in _F8)}
           FROM diabetes_cohort)
SELECT a.id, {", ".join(f"({_REC[c]} - s.m_{c}) / s.s_{c}" for c in _F8)}
FROM assessments a LEFT JOIN patients p ON p.id = a.patient_id, s
WHERE a.disease = 'diabetes'
"""

DIABETES_FEATURE_SET_SQL = f"""
WITH i AS ({IMPUTE_BY_CLASS_SQL.replace("SELECT d.row_id, CAST(d.Pregnancies AS DOUBLE),", "SELECT d.row_id, CAST(d.Pregnancies AS DOUBLE) AS Pregnancies,").replace("CASE WHEN d.Glucose = 0 THEN coalesce(m.m_Glucose, 0) ELSE d.Glucose END", "CASE WHEN d.Glucose = 0 THEN coalesce(m.m_Glucose, 0) ELSE d.Glucose END AS Glucose").replace("CASE WHEN d.BMI = 0 THEN coalesce(m.m_BMI, 0) ELSE d.BMI END", "CASE WHEN d.BMI = 0 THEN coalesce(m.m_BMI, 0) ELSE d.BMI END AS BMI").replace("CASE WHEN d.Insulin = 0 THEN coalesce(m.m_Insulin, 0) ELSE d.Insulin END", "CASE WHEN d.Insulin = 0 THEN coalesce(m.m_Insulin, 0) ELSE d.Insulin END AS Insulin").replace("CAST(d.Age AS DOUBLE)", "CAST(d.Age AS DOUBLE) AS Age").replace("CAST(d.DiabetesPedigree AS DOUBLE)", "CAST(d.DiabetesPedigree AS DOUBLE) AS DiabetesPedigree")})
SELECT row_id, Glucose * BMI, Glucose * Age, BMI * Age, Insulin / (Glucose + 1e-6),
  Glucose * Glucose, BMI * BMI,
  CAST(CASE WHEN Glucose > 0 AND Glucose <= 100 THEN 0 WHEN Glucose > 100 AND Glucose <= 125 THEN 1
            WHEN Glucose > 125 AND Glucose <= 999 THEN 2 END AS INT),
  CAST(CASE WHEN BMI > 0 AND BMI <= 18.5 THEN 0 WHEN BMI > 18.5 AND BMI <= 25 THEN 1
            WHEN BMI > 25 AND BMI <= 30 THEN 2 WHEN BMI > 30 AND BMI <= 999 THEN 3 END AS INT),
  Glucose / 200 + BMI / 50 + Age / 100 + DiabetesPedigree
FROM i
"""

PREPARE_BREAST_CANCER_COHORT_SQL = """
SELECT row_id, mean_radius, mean_texture, mean_perimeter, mean_area, mean_smoothness,
  mean_compactness, mean_concavity, mean_concave_points, mean_symmetry, mean_fractal_dimension,
  CASE WHEN target = 0 THEN 1 ELSE 0 END
FROM breast_cancer_raw
WHERE mean_radius IS NOT NULL AND mean_texture IS NOT NULL AND mean_perimeter IS NOT NULL
  AND mean_area IS NOT NULL AND mean_smoothness IS NOT NULL AND mean_compactness IS NOT NULL
  AND mean_concavity IS NOT NULL AND mean_concave_points IS NOT NULL AND mean_symmetry IS NOT NULL
  AND mean_fractal_dimension IS NOT NULL
"""

PREPARE_LIVER_COHORT_SQL = """
WITH m AS (SELECT median(Albumin_and_Globulin_Ratio) AS r FROM liver_raw),
x AS (
  SELECT row_id, CAST(Age AS DOUBLE) AS a,
    CASE lower(Gender) WHEN 'male' THEN 1 WHEN 'm' THEN 1 ELSE 0 END AS g,
    Total_Bilirubin AS tb, Direct_Bilirubin AS db, CAST(Alkaline_Phosphotase AS DOUBLE) AS ap,
    CAST(Alamine_Aminotransferase AS DOUBLE) AS alt, CAST(Aspartate_Aminotransferase AS DOUBLE) AS ast,
    Total_Proteins AS tp, Albumin AS al, coalesce(Albumin_and_Globulin_Ratio, m.r) AS ag,
    CASE WHEN Dataset = 1 THEN 1 ELSE 0 END AS t
  FROM liver_raw, m)
SELECT * FROM x WHERE a IS NOT NULL AND tb IS NOT NULL AND db IS NOT NULL AND ap IS NOT NULL
  AND alt IS NOT NULL AND ast IS NOT NULL AND tp IS NOT NULL AND al IS NOT NULL AND ag IS NOT NULL
"""

PREPARE_STROKE_COHORT_SQL = f"""
WITH p AS (SELECT *, {_NUM.format(c='bmi')} AS b FROM stroke_raw),
m AS (SELECT median(b) AS mb FROM p),
x AS (
  SELECT id,
    CASE lower(gender) WHEN 'female' THEN 0 WHEN 'male' THEN 1 WHEN 'other' THEN 2 ELSE 0 END AS g,
    age, CAST(hypertension AS INT) AS h, CAST(heart_disease AS INT) AS hd,
    CASE lower(ever_married) WHEN 'no' THEN 0 WHEN 'yes' THEN 1 ELSE 0 END AS em,
    avg_glucose_level AS gl, coalesce(b, mb) AS bmi,
    CASE lower(smoking_status) WHEN 'never smoked' THEN 0 WHEN 'formerly smoked' THEN 1
      WHEN 'smokes' THEN 2 WHEN 'unknown' THEN 3 ELSE 3 END AS s,
    CASE WHEN stroke = 1 THEN 1 ELSE 0 END AS t
  FROM p, m)
SELECT * FROM x WHERE age IS NOT NULL AND h IS NOT NULL AND hd IS NOT NULL AND gl IS NOT NULL
  AND bmi IS NOT NULL
"""

_CKD_NUM = ["age", "bp", "bgr", "bu", "sc", "sod", "pot", "hemo", "pcv", "wbcc", "rbcc"]
_CKD_FLAG = ["htn", "dm", "cad", "ane"]
_STRIP = r"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"

PREPARE_CKD_COHORT_SQL = f"""
WITH p AS (SELECT id, {", ".join(f"{_NUM.format(c=c)} AS {c}" for c in _CKD_NUM)},
  {", ".join(f"CASE {_STRIP.format(c=c)} WHEN 'yes' THEN 1 ELSE 0 END AS {c}" for c in _CKD_FLAG)},
  CASE {_STRIP.format(c='classification')} WHEN 'ckd' THEN 1 ELSE 0 END AS target
  FROM ckd_raw),
m AS (SELECT {", ".join(f"median({c}) AS m_{c}" for c in _CKD_NUM)} FROM p),
x AS (SELECT id, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in _CKD_NUM)},
  {", ".join(_CKD_FLAG)}, target FROM p, m)
SELECT * FROM x WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _CKD_NUM)}
"""


def _long(cols: list[str], table: str = "diabetes_cohort", group: str = "CAST(Outcome AS INT)") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, {group} AS g, CAST({c} AS DOUBLE) AS x FROM {table}" for c in cols)


def _histogram(long_sql: str, bins: int, density: bool = True) -> str:
    dens = ",\n  coalesce(cnt.c, 0) / (grid.n * grid.width)" if density else ""
    return f"""
WITH long AS ({long_sql}),
s AS (
  SELECT feature, g, count(*) AS n,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM long GROUP BY feature, g),
w AS (SELECT *, (hi - lo) / {bins} AS width FROM s),
b AS (
  SELECT l.feature, l.g, l.x, w.lo, w.width, CAST(floor((l.x - w.lo) / w.width) AS INT) AS i
  FROM long l JOIN w ON w.feature = l.feature AND w.g = l.g),
k AS (
  SELECT feature, g, least(greatest(CASE WHEN x < lo + i * width THEN i - 1
                                         WHEN x >= lo + (i + 1) * width THEN i + 1 ELSE i END, 0),
                            {bins - 1}) AS bin
  FROM b),
cnt AS (SELECT feature, g, bin, count(*) AS c FROM k GROUP BY ALL),
grid AS (SELECT w.*, CAST(r.i AS INT) AS bin FROM w, range(0, {bins}) r(i))
SELECT grid.feature, grid.g, grid.bin, grid.lo + grid.bin * grid.width,
  grid.lo + (grid.bin + 1) * grid.width, coalesce(cnt.c, 0){dens}
FROM grid LEFT JOIN cnt ON cnt.feature = grid.feature AND cnt.g = grid.g AND cnt.bin = grid.bin
"""


CLASS_HISTOGRAM_SQL = _histogram(_long(_F8), 22)

_IMPUTED = IMPUTE_BY_CLASS_SQL.replace(
    "SELECT d.row_id, CAST(d.Pregnancies AS DOUBLE),",
    "SELECT d.row_id, CAST(d.Pregnancies AS DOUBLE) AS Pregnancies,")
for _c in _Z5:
    _IMPUTED = _IMPUTED.replace(f"CASE WHEN d.{_c} = 0 THEN coalesce(m.m_{_c}, 0) ELSE d.{_c} END",
                                f"CASE WHEN d.{_c} = 0 THEN coalesce(m.m_{_c}, 0) ELSE d.{_c} END AS {_c}")

COMPARE_HISTOGRAMS_SQL = _histogram(
    _long(_Z5, "diabetes_cohort", "'before'") + "\nUNION ALL\n"
    + _long(_Z5, f"({_IMPUTED})", "'after'"), 30, density=False)

_CURRENT = {"Pregnancies": "a.pregnancies", "Glucose": "a.glucose", "BloodPressure": "a.blood_pressure",
            "SkinThickness": "a.skin_thickness", "Insulin": "a.insulin", "BMI": "a.bmi",
            "DiabetesPedigree": "a.diabetes_pedigree", "Age": "CAST(p.age AS DOUBLE)"}

KS_DRIFT_SQL = f"""
WITH ref AS ({" UNION ALL ".join(f"SELECT '{c}' AS f, CAST({c} AS DOUBLE) AS v FROM diabetes_cohort" for c in _F8)}),
cur AS ({" UNION ALL ".join(f"SELECT '{c}' AS f, {e} AS v FROM assessments a LEFT JOIN patients p ON p.id = a.patient_id WHERE a.disease = 'diabetes'" for c, e in _CURRENT.items())}),
both_ AS (SELECT f, v, 1 AS r, 0 AS c FROM ref WHERE v IS NOT NULL
          UNION ALL SELECT f, v, 0, 1 FROM cur WHERE v IS NOT NULL),
cnt AS (SELECT f, v, sum(r) AS nr, sum(c) AS nc FROM both_ GROUP BY f, v),
cum AS (SELECT f, v, sum(nr) OVER (PARTITION BY f ORDER BY v) AS cr,
               sum(nc) OVER (PARTITION BY f ORDER BY v) AS cc FROM cnt),
tot AS (SELECT f, sum(nr) AS n, sum(nc) AS m FROM cnt GROUP BY f),
d AS (SELECT cum.f, tot.n, tot.m, max(abs(cr / tot.n - cc / tot.m)) AS stat
      FROM cum JOIN tot ON tot.f = cum.f GROUP BY cum.f, tot.n, tot.m),
l AS (SELECT *, stat * sqrt(n * m / (n + m)) AS lam FROM d WHERE n > 0 AND m > 0),
s AS (SELECT f, least(greatest(2 * sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2.0 * k * k * lam * lam)), 0), 1) AS pv
      FROM l, range(1, 151) r(k) GROUP BY f),
o AS (SELECT l.f, l.n, l.m, l.stat, CASE WHEN l.lam < 0.05 THEN 1.0 ELSE s.pv END AS p
      FROM l JOIN s ON s.f = l.f)
SELECT f, n, m, stat, p, p < 0.05 FROM o
"""

_CONFIRMED_NAMED = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY created_at DESC, id DESC) AS rn
    FROM assessments WHERE disease = 'diabetes') WHERE rn = 1)
SELECT f.id AS followup_id,
  coalesce(a.pregnancies, 0) AS Pregnancies, coalesce(nullif(f.glucose_new, 0), a.glucose, 0) AS Glucose,
  coalesce(a.blood_pressure, 0) AS BloodPressure, coalesce(a.skin_thickness, 0) AS SkinThickness,
  coalesce(a.insulin, 0) AS Insulin, coalesce(nullif(f.bmi_new, 0), a.bmi, 0) AS BMI,
  coalesce(a.diabetes_pedigree, 0) AS DiabetesPedigree, coalesce(CAST(p.age AS DOUBLE), 0) AS Age,
  f.actual_outcome AS Outcome
FROM followups f JOIN patients p ON p.id = f.patient_id JOIN latest a ON a.patient_id = f.patient_id
WHERE f.actual_outcome IS NOT NULL"""

MERGE_FEEDBACK_SQL = f"""
SELECT 'original', row_id, 1, {", ".join(f"CAST({c} AS DOUBLE)" for c in _F8)}, CAST(Outcome AS INT)
FROM diabetes_cohort
UNION ALL
SELECT 'followup', c.followup_id, k.copy, {", ".join(f"c.{c}" for c in _F8)}, c.Outcome
FROM ({_CONFIRMED_NAMED}) c, (VALUES (1), (2), (3)) k(copy)
"""

_PERIOD = "CASE WHEN created_at < TIMESTAMP '2024-01-01' THEN 'baseline' ELSE 'current' END"
_MEASURES = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi",
             "diabetes_pedigree"]


def _period_long(cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, {_PERIOD} AS g, CAST({c} AS DOUBLE) AS x FROM assessments "
        f"WHERE disease = 'diabetes' AND {c} IS NOT NULL" for c in cols)


MONITOR_HISTOGRAMS_SQL = f"""
SELECT 'feature', * FROM ({_histogram(_period_long(_MEASURES), 20, density=False)})
UNION ALL
SELECT 'score', * FROM ({_histogram(_period_long(["risk_prob"]), 25, density=False)})
"""
