"""Explicit schemas of the tables the jobs read. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import StructType

_ASSESSMENT_FIELDS = (
    "disease string, features_json string, pregnancies double, glucose double, "
    "blood_pressure double, skin_thickness double, insulin double, bmi double, "
    "diabetes_pedigree double, risk_prob double, risk_level string, prediction int, note string")

DDL = {
    "patients": "id bigint, hn string, name string, age int, created_at timestamp_ntz, "
                + _ASSESSMENT_FIELDS,
    "assessments": "id bigint, patient_id bigint, " + _ASSESSMENT_FIELDS
                   + ", created_at timestamp_ntz",
    "followups": "id bigint, patient_id bigint, scheduled_date string, actual_date string, "
                 "status string, actual_outcome int, glucose_new double, bmi_new double, "
                 "note string, created_by string, created_at timestamp_ntz, "
                 "updated_at timestamp_ntz",
    "audit_logs": "id bigint, timestamp timestamp_ntz, actor string, actor_type string, "
                  "action string, patient_hn string, input_hash string, risk_prob double, "
                  "risk_level string, prediction int, ip_address string, status string, "
                  "detail string",
    "score_requests": "request_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, "
                      "disease string, features map<string,double>, patient_hn string, "
                      "actor string, ip_address string",
    "diabetes_cohort": "row_id bigint, Pregnancies bigint, Glucose bigint, BloodPressure bigint, "
                       "SkinThickness bigint, Insulin bigint, BMI double, "
                       "DiabetesPedigree double, Age bigint, Outcome bigint",
    "heart_cohort": "row_id bigint, age bigint, sex bigint, cp bigint, trestbps bigint, "
                    "chol bigint, fbs bigint, restecg bigint, thalach bigint, exang bigint, "
                    "oldpeak double, slope bigint, ca bigint, thal bigint, target bigint",
    "stroke_raw": "id bigint, gender string, age double, hypertension bigint, "
                  "heart_disease bigint, ever_married string, work_type string, "
                  "Residence_type string, avg_glucose_level double, bmi string, "
                  "smoking_status string, stroke bigint",
    "liver_raw": "row_id bigint, Age bigint, Gender string, Total_Bilirubin double, "
                 "Direct_Bilirubin double, Alkaline_Phosphotase bigint, "
                 "Alamine_Aminotransferase bigint, Aspartate_Aminotransferase bigint, "
                 "Total_Proteins double, Albumin double, Albumin_and_Globulin_Ratio double, "
                 "Dataset bigint",
    "ckd_raw": "id bigint, age string, bp string, bgr string, bu string, sc string, sod string, "
               "pot string, hemo string, pcv string, wbcc string, rbcc string, htn string, "
               "dm string, cad string, ane string, classification string",
    "breast_cancer_raw": "row_id bigint, mean_radius double, mean_texture double, "
                         "mean_perimeter double, mean_area double, mean_smoothness double, "
                         "mean_compactness double, mean_concavity double, "
                         "mean_concave_points double, mean_symmetry double, "
                         "mean_fractal_dimension double, worst_radius double, "
                         "worst_area double, target bigint",
    "model_store": "filename string, disease string, payload string",
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(DDL[name])


def columns(name: str) -> list[str]:
    """Column names of a table in schema order, read from its DDL without a session."""
    names, depth, start, ddl = [], 0, 0, DDL[name]
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names
