"""Entry points of the hospital mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.marts.hospital import checks, readmission_model, stays, views, vitals
from starloom.marts.hospital.bundles import encounter_bundles
from starloom.marts.hospital.tables import HospitalMart
from starloom.operators.cleaning import range_status, impute_outliers
from starloom.runtime import checkpoint, run_concurrently


def hospital_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the clinical records, label readmissions, load the core and star schema tables, and return admissions."""
    fact = HospitalMart.stored(spark, source_dir).load().fact_admissions
    base_cols = [
        "admission_id",
        "admission_key",
        "patient_key",
        "discharge_date",
        "length_of_stay",
    ]
    return fact.select(
        *base_cols,
        "prior_admissions",
        "days_since_previous",
        "days_to_next",
        "readmitted",
        "diagnosis",
    )


def clinical_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing dates, unparseable blood pressures and out-of-range vital signs, with severities."""
    return HospitalMart.over(spark, source_dir).clinical_checks


def encounter_bundle_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export one FHIR-style bundle per admission as JSON Lines and return the bundles."""
    mart = HospitalMart.over(spark, source_dir)
    bundles = checkpoint(
        encounter_bundles(
            mart.sources.distinct("admissions"), mart.sources.distinct("patients")
        )
    )
    mart.outputs().export_lines("encounter_bundles", bundles.select("message"))
    return bundles


def admission_clinical_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each admission's vital signs, treatments and patient attributes into model features."""
    summary = HospitalMart.over(spark, source_dir).clinical_summary
    return summary.select("admission_id", *readmission_model.CLINICAL_FEATURES)


def vitals_outlier_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing or out-of-range oxygen and heart rate summaries with the in-range median, and report counts."""
    mart = HospitalMart.over(spark, source_dir)
    admissions = mart.sources["admissions"].select("admission_id").distinct()
    summaries = checkpoint(
        vitals.with_vitals_summary(admissions, mart.core_vitals).select(
            "admission_id",
            "min_oxygen_level",
            range_status("min_oxygen_level", vitals.PLAUSIBLE_SUMMARY_RANGES).alias(
                "oxygen_state"
            ),
            "mean_heart_rate",
            range_status("mean_heart_rate", vitals.PLAUSIBLE_SUMMARY_RANGES).alias(
                "heart_rate_state"
            ),
        )
    )
    imputed, _ = run_concurrently(
        spark,
        lambda: impute_outliers(summaries, vitals.PLAUSIBLE_SUMMARY_RANGES),
        lambda: mart.outputs().report(
            "vitals_summary_checks", checks.check_admission_summaries(summaries)
        ),
    )
    return imputed


def hospital_daily_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count admissions and discharges for each day."""
    return HospitalMart.over(spark, source_dir).read(views.DAILY_FLOW)


def readmission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hospital's overall 30-day readmission rate."""
    return HospitalMart.over(spark, source_dir).read(views.READMISSION_RATE)


def readmission_by_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report length of stay and the 30-day readmission rate per diagnosis, alongside the overall rate."""
    return HospitalMart.over(spark, source_dir).read(views.BY_DIAGNOSIS)


def treatment_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events, distinct admissions and distinct patients for each treatment, by diagnosis and by doctor."""
    return stays.compute_treatment_utilisation(
        HospitalMart.over(spark, source_dir).stg_admissions
    )


def vital_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank admissions with at least one anomalous reading, most severe first."""
    return vitals.rank_anomalous_admissions(
        HospitalMart.over(spark, source_dir).core_vitals
    )


def vital_triage_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the readings and admissions at each triage level."""
    return HospitalMart.over(spark, source_dir).read(views.TRIAGE_LEVELS)


def readmission_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the training table: 26 features and the 30-day readmission label per admission."""
    return readmission_model.refresh_feature_table(HospitalMart.over(spark, source_dir))


def readmission_label_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute each admission's categorical features and assign one-hot indices, both fitted on the training split."""
    return readmission_model.encode_categorical_features(
        readmission_model.features(HospitalMart.over(spark, source_dir))
    )


def readmission_risk_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the features, train three classifiers, save the best, and store and return each admission's risk score."""
    mart = HospitalMart.over(spark, source_dir)
    risk_scores = readmission_model.train_and_score(
        readmission_model.refresh_feature_table(mart), mart.outputs()
    )
    prediction_cols = ["model_name", "risk_score", "predicted", "risk_level"]
    return risk_scores.select(
        "admission_id", "readmitted", "data_split", *prediction_cols
    )


def readmission_feature_importance(
    spark: SparkSession, source_dir: str, k: int = 15
) -> DataFrame:
    """Return the top k features of the saved readmission model by importance."""
    model = readmission_model.load_or_train_model(HospitalMart.over(spark, source_dir))
    return model.importances(spark).filter(F.col("feature_rank") <= k)


def readmission_followup_worklist(
    spark: SparkSession, source_dir: str, k: int = 100
) -> DataFrame:
    """Score admissions with the saved model, report counts per follow-up plan, and return the k most urgent."""
    mart = HospitalMart.over(spark, source_dir)
    warehouse = mart.outputs()
    risk_scores = warehouse.replace(
        "followup_scores", readmission_model.score_all_stays(mart)
    )
    warehouse.report(
        "followup_plan_counts",
        risk_scores.groupBy("followup_plan").agg(F.count("*").alias("admissions")),
    )
    return readmission_model.build_followup_worklist(risk_scores, mart.core_patients, k)
