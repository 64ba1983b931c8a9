"""Predict 30-day readmission risk at discharge and assign follow-up plans."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import Bands, map_values
from starloom.functions.dates import is_weekend
from starloom.functions.numbers import flag
from starloom.marts.hospital.checks import check_admission_summaries
from starloom.marts.hospital.stays import AGE_BANDS
from starloom.marts.hospital.tables import HospitalMart
from starloom.marts.hospital.vitals import EVENT_CONDITIONS, PLAUSIBLE_SUMMARY_RANGES
from starloom.ml.classification import (
    BALANCED_WEIGHT,
    Candidates,
    Classifier,
    Experiment,
    select_best_classifier,
    build_leaderboard,
)
from starloom.ml.encoding import Features
from starloom.ml.labels import build_label_slots, with_label_indices
from starloom.ml.splitting import stratified_split
from starloom.operators.cleaning import nullify_outliers, impute_mode
from starloom.operators.joins import join_lookup
from starloom.operators.ordering import top_k_rows
from starloom.plans.warehouse import Warehouse
from starloom.runtime import run_concurrently

# All features are known at discharge. To avoid target leakage, do not add any derived from later admissions.
CLINICAL_FEATURES = (
    "vital_records",
    "mean_heart_rate",
    "min_oxygen_level",
    "max_temperature",
    *EVENT_CONDITIONS,
    "mean_systolic_bp",
    "mean_diastolic_bp",
    "treatment_events",
    "unique_procedures",
    "unique_medications",
    "avg_dosage_mg",
    "age_years",
    "has_chronic_condition",
)
STAY_FEATURES = (
    "length_of_stay",
    "prior_admissions",
    "days_since_previous",
    "weekend_admission",
    "admission_month",
    "discharge_month",
)
NUMERIC_FEATURES = (*CLINICAL_FEATURES, *STAY_FEATURES)
CATEGORICAL_FEATURES = (
    "gender",
    "chronic_conditions",
    "diagnosis",
    "specialization",
    "age_band",
)
FEATURES = Features(
    NUMERIC_FEATURES,
    ("gender", "specialization", "age_band"),
    ("chronic_conditions", "diagnosis"),
)
# Sentinel value for days_since_previous when the patient has no previous discharge.
NO_PREVIOUS_STAY = 999

CANDIDATES = {
    "Boosted Trees": partial(
        GBTClassifier,
        maxIter=300,
        stepSize=0.05,
        maxDepth=5,
        subsamplingRate=0.9,
        featureSubsetStrategy="0.9",
    ),
    "Random Forest": partial(
        RandomForestClassifier,
        numTrees=300,
        maxDepth=10,
        minInstancesPerNode=2,
        weightCol=BALANCED_WEIGHT,
    ),
    "Logistic Regression": partial(
        LogisticRegression, maxIter=2000, weightCol=BALANCED_WEIGHT
    ),
}
MODEL = "readmission"
TRAINING_TABLE = "readmission_features"

# Risk levels by predicted readmission probability.
RISK_LEVELS = Bands([None, 0.30, 0.65, None], ["Low", "Medium", "High"], closed="left")
# Follow-up actions for each risk level.
FOLLOWUP_PLANS = {
    "Low": "Routine check-up",
    "Medium": "Follow-up within 7 days",
    "High": "Follow-up within 48 hours",
}
RECOMMENDATIONS = {
    "Low": "Discharge as usual, with self-care advice.",
    "Medium": "Have a nurse check that the medication is being taken.",
    "High": "Assign a care coordinator and monitor remotely every day.",
}


def features(mart: HospitalMart) -> DataFrame:
    """Return one row per admission with its 26 features and label. Nulls are left for the model to impute."""
    clinical = mart.clinical_summary.select(
        "admission_id", "gender", "chronic_conditions", *CLINICAL_FEATURES
    )
    derived_cols = {
        "age_band": AGE_BANDS.label("age_years"),
        "days_since_previous": F.coalesce(
            "days_since_previous", F.lit(NO_PREVIOUS_STAY)
        ),
        "weekend_admission": is_weekend("admission_date"),
        "admission_month": F.month("admission_date"),
        "discharge_month": F.month("discharge_date"),
    }
    stays = mart.labelled_stays.join(clinical, "admission_id").withColumns(derived_cols)
    return stays.select(
        "admission_id",
        "patient_id",
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
        "readmitted",
    )


def encode_categorical_features(stays: DataFrame) -> DataFrame:
    """Impute categorical features with the mode and add one-hot indices, both fitted on the training split only."""
    labelled = stays.select("admission_id", "readmitted", *CATEGORICAL_FEATURES)
    split_df = stratified_split(labelled, "readmitted", "admission_id")
    is_training = F.col("data_split") == "train"
    imputed = impute_mode(
        split_df, CATEGORICAL_FEATURES, learned_from=split_df.filter(is_training)
    )
    index_cols = {name: f"{name}_slot" for name in CATEGORICAL_FEATURES}
    indexed = with_label_indices(
        imputed,
        build_label_slots(split_df.filter(is_training), CATEGORICAL_FEATURES),
        index_cols,
    )
    return indexed.select(
        "admission_id", "readmitted", "data_split", *index_cols, *index_cols.values()
    )


def score_readmission_risk(model: Classifier, stays: DataFrame) -> DataFrame:
    """Score admissions and add follow-up actions. Out-of-range vitals are set to null for the model to impute."""
    scored = model.score(
        nullify_outliers(stays, PLAUSIBLE_SUMMARY_RANGES), "risk_score"
    )
    prediction_cols = {
        "predicted": flag(F.col("risk_score") >= 0.5),
        "risk_level": RISK_LEVELS.label("risk_score"),
    }
    followup_cols = {
        "recommendation": map_values("risk_level", RECOMMENDATIONS),
        "followup_plan": map_values("risk_level", FOLLOWUP_PLANS),
        "scored_at": F.current_timestamp(),
    }
    return (
        scored.drop(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
        .withColumns(prediction_cols)
        .withColumns(followup_cols)
    )


def train_and_score(
    stays: DataFrame, warehouse: Warehouse, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Train the candidates on the feature rows, save the best, and overwrite the risk fact table with its scores."""
    spark = warehouse.spark
    cleaned = nullify_outliers(stays, PLAUSIBLE_SUMMARY_RANGES)
    warehouse.report("readmission_input_checks", check_admission_summaries(stays))
    with Experiment(cleaned, "admission_id", "readmitted", FEATURES) as experiment:
        trials = experiment.compare(candidates)
    best_model = select_best_classifier(trials)
    risk_scores, *_ = run_concurrently(
        spark,
        lambda: warehouse.replace(
            "fact_readmission_risk",
            score_readmission_risk(best_model, experiment.rows.drop("fold")),
        ),
        lambda: best_model.save(warehouse, MODEL),
        lambda: warehouse.report(
            "readmission_model_metrics", build_leaderboard(spark, trials)
        ),
    )
    return risk_scores


def refresh_feature_table(mart: HospitalMart) -> DataFrame:
    """Refresh and return the training table."""
    return mart.outputs().replace(TRAINING_TABLE, features(mart))


def load_or_train_model(mart: HospitalMart) -> Classifier:
    """Load the latest saved model, training one first only if the warehouse has none."""
    warehouse = mart.outputs()
    if not Classifier.is_saved(warehouse, MODEL):
        train_and_score(refresh_feature_table(mart), warehouse)
    return Classifier.load(warehouse, MODEL)


def score_all_stays(mart: HospitalMart) -> DataFrame:
    """Score every admission with the saved model. If a model must be trained first, reuse its feature table."""
    warehouse = mart.outputs()
    was_saved = Classifier.is_saved(warehouse, MODEL)
    model = load_or_train_model(mart)
    return score_readmission_risk(
        model, features(mart) if was_saved else warehouse.table(TRAINING_TABLE)
    )


def build_followup_worklist(
    risk_scores: DataFrame, patients: DataFrame, k: int
) -> DataFrame:
    """Return the top k high-risk admissions by risk score, excluding those with no matching patient."""
    patient_names = patients.select("patient_id", "first_name", "last_name")
    high_risk = join_lookup(
        risk_scores.filter("risk_level = 'High'"), patient_names, "patient_id", "inner"
    )
    top_k = top_k_rows(high_risk, [F.desc("risk_score"), "admission_id"], k, "priority")
    return top_k.select(
        "admission_id",
        "priority",
        *patient_names.columns,
        "risk_score",
        "followup_plan",
    )
