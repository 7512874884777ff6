"""Disease registry: the specs that every training, scoring and validation job reads.

A spec lists a disease's model features in model order with their inclusive
input ranges, the label column of its training cohort, the columns where 0
means "not measured", its display names and its two headline features.
Adding a disease means adding a spec; no job names a disease in its code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feature:
    name: str
    lo: float
    hi: float


@dataclass(frozen=True)
class Headline:
    """A feature shown in record summaries: JSON key, display label, decimal places."""
    key: str
    label: str
    places: int


@dataclass(frozen=True)
class DiseaseSpec:
    key: str
    name_th: str
    label_col: str
    features: tuple[Feature, ...]
    result_labels: tuple[str, str]          # prediction 0, prediction 1
    headline: tuple[Headline, Headline]
    cohort_table: str
    zero_missing: tuple[str, ...] = field(default_factory=tuple)

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.features]


def _features(*triples) -> tuple[Feature, ...]:
    return tuple(Feature(n, float(lo), float(hi)) for n, lo, hi in triples)


# Registry features in model order with their inclusive input ranges, result
# labels for prediction 0 and 1, Thai display names and headline features.
DIABETES = DiseaseSpec(
    key="diabetes", name_th="เบาหวาน", label_col="Outcome",
    features=_features(
        ("Pregnancies", 0, 20), ("Glucose", 0, 300), ("BloodPressure", 0, 200),
        ("SkinThickness", 0, 100), ("Insulin", 0, 900), ("BMI", 0, 70),
        ("DiabetesPedigree", 0, 3), ("Age", 1, 120)),
    result_labels=("ไม่เสี่ยงเบาหวาน", "เสี่ยงเป็นเบาหวาน"),
    headline=(Headline("Glucose", "Glucose", 0), Headline("BMI", "BMI", 1)),
    cohort_table="diabetes_cohort",
    zero_missing=("Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI"),
)

HEART = DiseaseSpec(
    key="heart", name_th="โรคหัวใจ", label_col="target",
    features=_features(
        ("age", 1, 120), ("sex", 0, 1), ("cp", 0, 3), ("trestbps", 80, 250),
        ("chol", 100, 600), ("fbs", 0, 1), ("restecg", 0, 2), ("thalach", 60, 220),
        ("exang", 0, 1), ("oldpeak", 0, 7), ("slope", 0, 2), ("ca", 0, 4), ("thal", 0, 3)),
    result_labels=("ไม่พบความเสี่ยงโรคหัวใจ", "เสี่ยงโรคหัวใจ"),
    headline=(Headline("chol", "Chol", 0), Headline("thalach", "HR max", 0)),
    cohort_table="heart_cohort",
)

STROKE = DiseaseSpec(
    key="stroke", name_th="โรคหลอดเลือดสมอง", label_col="target",
    features=_features(
        ("gender", 0, 2), ("age", 1, 100), ("hypertension", 0, 1), ("heart_disease", 0, 1),
        ("ever_married", 0, 1), ("avg_glucose_level", 50, 300), ("bmi", 10, 60),
        ("smoking_status", 0, 3)),
    result_labels=("ไม่พบความเสี่ยงโรคหลอดเลือดสมอง", "เสี่ยงโรคหลอดเลือดสมอง"),
    headline=(Headline("avg_glucose_level", "Glucose", 0), Headline("bmi", "BMI", 1)),
    cohort_table="stroke_raw",
)

BREAST_CANCER = DiseaseSpec(
    key="breast_cancer", name_th="มะเร็งเต้านม", label_col="target",
    features=_features(
        ("mean_radius", 5, 30), ("mean_texture", 5, 40), ("mean_perimeter", 40, 200),
        ("mean_area", 100, 2500), ("mean_smoothness", 0.05, 0.2),
        ("mean_compactness", 0.01, 0.4), ("mean_concavity", 0, 0.5),
        ("mean_concave_points", 0, 0.25), ("mean_symmetry", 0.1, 0.35),
        ("mean_fractal_dimension", 0.04, 0.1)),
    result_labels=("ก้อนเนื้อไม่ร้าย (Benign)", "เสี่ยงมะเร็งเต้านม (Malignant)"),
    headline=(Headline("mean_radius", "Radius", 1), Headline("mean_area", "Area", 0)),
    cohort_table="breast_cancer_raw",
)

LIVER = DiseaseSpec(
    key="liver", name_th="โรคตับ", label_col="target",
    features=_features(
        ("Age", 1, 90), ("Gender", 0, 1), ("Total_Bilirubin", 0.1, 75),
        ("Direct_Bilirubin", 0.1, 20), ("Alkaline_Phosphotase", 50, 2500),
        ("Alamine_Aminotransferase", 5, 2000), ("Aspartate_Aminotransferase", 5, 5000),
        ("Total_Proteins", 1, 10), ("Albumin", 0.5, 6), ("Albumin_and_Globulin_Ratio", 0.1, 3)),
    result_labels=("ไม่พบปัญหาตับ", "เสี่ยงโรคตับ"),
    headline=(Headline("Total_Bilirubin", "Bilirubin", 1),
              Headline("Alamine_Aminotransferase", "ALT", 0)),
    cohort_table="liver_raw",
)

CKD = DiseaseSpec(
    key="ckd", name_th="โรคไตเรื้อรัง", label_col="target",
    features=_features(
        ("age", 1, 100), ("bp", 40, 200), ("bgr", 50, 500), ("bu", 5, 400), ("sc", 0.4, 15),
        ("sod", 100, 160), ("pot", 2, 10), ("hemo", 3, 18), ("pcv", 9, 54),
        ("wbcc", 2000, 26400), ("rbcc", 2, 7), ("htn", 0, 1), ("dm", 0, 1), ("cad", 0, 1),
        ("ane", 0, 1)),
    result_labels=("ไม่พบความเสี่ยงโรคไต", "เสี่ยงโรคไตเรื้อรัง (CKD)"),
    headline=(Headline("sc", "Creatinine", 1), Headline("hemo", "Hemoglobin", 1)),
    cohort_table="ckd_raw",
)

DISEASES: dict[str, DiseaseSpec] = {
    s.key: s for s in (DIABETES, HEART, STROKE, BREAST_CANCER, LIVER, CKD)
}

# Band labels as stored in records (Thai) and as emitted by the jobs (English).
BAND_TH = {"high": "สูง", "medium": "กลาง", "low": "ต่ำ"}

# Advice sentence per band, appended to the result label.
BAND_ADVICE = {
    "high": "ความเสี่ยงสูง แนะนำส่งพบแพทย์เฉพาะทางโดยด่วน",
    "medium": "ความเสี่ยงปานกลาง แนะนำนัดติดตามและปรับพฤติกรรม",
    "low": "ความเสี่ยงต่ำ แนะนำตรวจสุขภาพประจำปีตามปกติ",
}

HIGH_CUT = 0.7
MEDIUM_CUT = 0.4
DECISION_CUT = 0.5


def spec(key: str) -> DiseaseSpec:
    try:
        return DISEASES[key]
    except KeyError:
        raise KeyError(f"unknown disease {key!r}; known: {sorted(DISEASES)}") from None
