"""Binary classifiers that predict whether an accident is fatal or severe from its circumstances."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.bands import Bands, map_values
from starloom.functions.dates import is_weekend
from starloom.functions.numbers import flag
from starloom.marts.traffic.features import CONGESTION_LEVELS
from starloom.ml.classification import (
    Candidates,
    Experiment,
    select_best_classifier,
    build_class_reports,
    build_leaderboard,
)
from starloom.ml.encoding import Features
from starloom.ml.labels import build_label_codes, with_label_indices
from starloom.ml.metrics import OUTCOMES
from starloom.operators.distributions import with_percent_of_total
from starloom.operators.joins import global_aggregate
from starloom.plans.increments import IncrementalTable
from starloom.plans.view import View
from starloom.plans.warehouse import Warehouse
from starloom.runtime import run_concurrently

# Never use casualties as a feature: they are an outcome of the accident and would cause target leakage.
NUMERIC_FEATURES = (
    "hour",
    "is_peak_hour",
    "is_weekend",
    "month",
    "quarter",
    "number_of_vehicles",
    "adverse_weather",
    "hazardous_road",
)
CATEGORICAL_FEATURES = (
    "location_name",
    "weather_condition",
    "road_condition",
    "vehicle_type",
    "traffic_density",
)
CODE_COLUMNS = {
    "location_name": "location_code",
    "weather_condition": "weather_code",
    "road_condition": "road_code",
    "vehicle_type": "vehicle_code",
}

FOREST = "Random Forest"
CANDIDATES = {
    "Gradient Boosting": partial(GBTClassifier, maxIter=100, stepSize=0.1, maxDepth=5),
    FOREST: partial(RandomForestClassifier, numTrees=150, maxDepth=10),
    "Logistic Regression": partial(LogisticRegression, maxIter=1000),
}
# Risk tiers based on the predicted probability of a fatal or severe outcome.
RISK_TIERS = Bands(
    [None, 0.30, 0.50, 0.70, None],
    ["Low Risk", "Moderate Risk", "High Risk", "Critical Risk"],
)
SCORE_SCHEMA = """
    accident_id string, location_name string, actual int, data_split string, model_name string, probability double,
    predicted int, risk_tier string
"""

LOCATION_RISK = View(
    "vw_location_predicted_risk",
    "Each location's predicted and actual share of fatal or severe accidents, with a safety rating.",
    """
    SELECT location_name, count(*) AS accidents, 100 * avg(actual) AS actual_pct,
           least(avg(probability), max(probability)) AS avg_probability, max(probability) AS max_probability,
           count_if(risk_tier = 'Low Risk') AS low_count, count_if(risk_tier = 'Moderate Risk') AS moderate_count,
           count_if(risk_tier = 'High Risk') AS high_count, count_if(risk_tier = 'Critical Risk') AS critical_count,
           100 * avg(predicted) AS predicted_pct,
           CASE WHEN avg(probability) > 0.70 THEN 'Very Dangerous'
                WHEN avg(probability) > 0.50 THEN 'Dangerous'
                WHEN avg(probability) > 0.30 THEN 'Caution'
                ELSE 'Safe' END AS safety_rating
    FROM {accident_scores}
    GROUP BY location_name
    """,
)


def _select_model_inputs(accidents: DataFrame) -> DataFrame:
    date_features = {
        "is_weekend": is_weekend("date_time"),
        "month": F.month("date_time"),
        "quarter": F.quarter("date_time"),
    }
    labelled_df = accidents.withColumns(date_features).withColumnRenamed(
        "is_fatal_or_severe", "actual"
    )
    return labelled_df.select(
        "accident_id", "actual", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )


def _build_experiment(accidents: DataFrame) -> Experiment:
    features = Features(NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return Experiment(
        _select_model_inputs(accidents), "accident_id", "actual", features
    )


def build_training_table(accidents: DataFrame) -> DataFrame:
    """Return the 13 numerically encoded features and the target, for tools that require numeric input."""
    inputs_df = _select_model_inputs(accidents)
    return with_label_indices(
        inputs_df, build_label_codes(inputs_df, list(CODE_COLUMNS)), CODE_COLUMNS
    ).select(
        "accident_id",
        *CODE_COLUMNS.values(),
        F.col("hour").alias("accident_hour"),
        "is_peak_hour",
        "is_weekend",
        F.col("month").alias("accident_month"),
        F.col("quarter").alias("accident_quarter"),
        "number_of_vehicles",
        map_values("traffic_density", CONGESTION_LEVELS).alias("density_level"),
        "adverse_weather",
        "hazardous_road",
        F.col("actual").alias("is_fatal_or_severe"),
    )


def get_score_table(warehouse: Warehouse) -> IncrementalTable:
    """Return the incremental table of accident scores. Existing scores are never overwritten."""
    return IncrementalTable(
        warehouse, "accident_scores", StructType.fromDDL(SCORE_SCHEMA)
    )


def train_and_score(
    accidents: DataFrame, warehouse: Warehouse, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Train the candidate models, score unscored accidents with the best one and return all stored scores."""
    spark = warehouse.spark
    experiment = _build_experiment(accidents)
    with experiment:
        trials = experiment.compare(candidates)
    prediction_columns = {
        "predicted": flag(F.col("probability") > 0.5),
        "risk_tier": RISK_TIERS.label("probability"),
    }
    score_table = get_score_table(warehouse)
    unscored_df = experiment.rows.join(score_table.rows(), "accident_id", "left_anti")
    score_table.append(
        select_best_classifier(trials)
        .score(unscored_df, "probability")
        .withColumns(prediction_columns)
    )

    random_forest = next(
        trial.classifier for trial in trials if trial.classifier.name == FOREST
    )
    tier_counts_df = (
        score_table.rows().groupBy("risk_tier").agg(F.count("*").alias("accidents"))
    )
    run_concurrently(
        spark,
        score_table.register,
        lambda: warehouse.report(
            "severity_model_metrics", build_leaderboard(spark, trials)
        ),
        lambda: warehouse.report(
            "severity_feature_importance", random_forest.importances(spark)
        ),
        lambda: warehouse.report(
            "severity_tier_shares",
            with_percent_of_total(tier_counts_df, "accidents", "share_pct"),
        ),
    )
    return score_table.rows()


def compare_models(
    accidents: DataFrame, warehouse: Warehouse, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Return holdout and cross-validation metrics for each model, and write per-class and per-fold reports."""
    spark = warehouse.spark
    experiment = _build_experiment(accidents)
    with experiment:
        trials, fold_metrics_df = run_concurrently(
            spark,
            lambda: experiment.compare(candidates),
            lambda: experiment.cross_validate(candidates),
        )
    warehouse.report("severity_class_reports", build_class_reports(spark, trials))
    cv_aggs = [
        F.avg("f1").alias("cv_f1_mean"),
        F.stddev_pop("f1").alias("cv_f1_stddev"),
    ]
    cv_metrics_df = (
        warehouse.report("severity_fold_results", fold_metrics_df)
        .groupBy("model_name")
        .agg(*cv_aggs)
    )
    results_df = build_leaderboard(spark, trials).join(cv_metrics_df, "model_name")
    return results_df.select(
        "model_name",
        global_aggregate(experiment.rows, F.count("*")).alias("total_rows"),
        global_aggregate(experiment.rows, F.sum("actual")).alias("positive_rows"),
        *OUTCOMES,
        "accuracy",
        "f1",
        "roc_auc",
        "cv_f1_mean",
        "cv_f1_stddev",
        "is_best",
    )
