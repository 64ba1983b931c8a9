"""Tests for train/test splits, metrics, model selection and the severity and readmission scoring jobs."""

from __future__ import annotations

import random
from functools import partial
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import functions as F

from starloom.marts.hospital import queries as hospital
from starloom.marts.hospital import readmission_model
from starloom.marts.hospital.expected import (
    ADMISSION_CLINICAL_SUMMARY_SQL,
    CLINICAL_RECORDS_CTE,
)
from starloom.marts.hospital.tables import HospitalMart
from starloom.marts.traffic import severity_model
from starloom.marts.traffic.queries import location_predicted_risk
from starloom.marts.traffic.tables import TrafficMart
from starloom.ml import encoding
from starloom.ml.classification import (
    Classifier,
    Experiment,
    Trial,
    select_best_classifier,
)
from starloom.ml.encoding import Features
from starloom.ml.metrics import OUTCOMES, Evaluation, evaluate
from starloom.ml.splitting import stratified_split
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of

# The logic around model fitting does not depend on ensemble size, so its tests use small ensembles.
SMALL_MODELS = {
    "Gradient Boosting": partial(GBTClassifier, maxIter=3, maxDepth=2),
    "Random Forest": partial(RandomForestClassifier, numTrees=8, maxDepth=4),
    "Logistic Regression": LogisticRegression,
}


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def assert_fold_metrics_consistent(models_pdf: pd.DataFrame, warehouse) -> None:
    """Assert that the folds cover each training row once and reproduce the reported F1 mean and standard deviation."""
    all_folds_pdf = warehouse.table("severity_fold_results").toPandas()
    for _, model in models_pdf.iterrows():
        folds_pdf = all_folds_pdf[all_folds_pdf.model_name == model.model_name]
        assert sorted(folds_pdf.fold) == list(range(5))
        assert (
            folds_pdf[list(OUTCOMES)].to_numpy().sum() + model[list(OUTCOMES)].sum()
            == model.total_rows
        )
        f1 = folds_pdf.eval(
            "2 * true_positives / (2 * true_positives + false_positives + false_negatives)"
        ).fillna(0)
        assert (model.cv_f1_mean, model.cv_f1_stddev) == pytest.approx(
            (f1.mean(), f1.std(ddof=0))
        )


@pytest.fixture
def planted(frame):
    """Build a synthetic dataset with some nulls. The outcome depends on `signal` and `kind`, not `noise` or `nothing`."""
    rng, rows = random.Random(5), []
    for key in range(603):
        signal = rng.gauss(0, 1)
        kind = rng.choice(["calm", "risky", "", None])
        outcome = int(signal + (kind == "risky") + rng.gauss(0, 0.3) > 1)
        rows.append(
            (key, None if key % 50 == 0 else signal, rng.random(), None, kind, outcome)
        )
    return frame(
        "key int, signal double, noise double, nothing int, kind string, outcome int",
        rows,
    )


@pytest.mark.usefixtures("many_slices")
def test_split_is_stratified_and_deterministic(planted):
    split_df = stratified_split(planted, "outcome", "key")
    for _, group in split_df.toPandas().groupby("outcome"):
        assert abs((group.data_split == "test").sum() - 0.2 * len(group)) <= 1
        assert group.fold.isna().equals(group.data_split == "test")
        assert group.fold.nunique() == 5 and np.ptp(group.fold.value_counts()) <= 1
    assert_same_rows(
        stratified_split(planted.repartition(3), "outcome", "key"), rows_of(split_df)
    )


@pytest.mark.usefixtures("many_slices")
def test_roc_auc_gives_ties_half_credit(planted):
    scored_df = planted.dropna(subset="signal").withColumn(
        "score", F.round("signal", 1)
    )
    result = evaluate(
        scored_df, F.col("outcome"), (F.col("score") > 1).cast("int"), F.col("score")
    )
    scored_pdf = scored_df.toPandas()
    assert result.roc_auc == pytest.approx(
        pairwise_auc(scored_pdf.outcome, scored_pdf.score)
    )
    assert result.accuracy == pytest.approx(
        ((scored_pdf.score > 1) == scored_pdf.outcome).mean()
    )


def test_undefined_metrics_are_zero_or_null(frame):
    result = evaluate(
        frame("actual int", [(0,), (0,)]), F.col("actual"), F.lit(0), F.lit(0.5)
    )
    assert (result.positive, result.negative, result.roc_auc) == (
        (0, 0, 0, 0),
        (1, 1, 1, 2),
        None,
    )


def test_model_selection_breaks_roc_auc_ties_by_f1():
    results = {
        "timid": Evaluation(1, 0, 9, 10, roc_auc=0.8),
        "sharp": Evaluation(8, 2, 2, 8, roc_auc=0.8),
        "lucky": Evaluation(9, 0, 1, 10, roc_auc=None),
    }
    assert (
        select_best_classifier(
            [Trial(Classifier(name, None), result) for name, result in results.items()]
        ).name
        == "sharp"
    )


def test_encoder_imputes_from_training_data_and_handles_unseen_categories(frame):
    schema = "x int, kind string, note string"
    rows = [
        (1, "risky", None),
        (5, "it's calm", "dry"),
        (5, "it's calm", None),
    ] * 10 + [(5, "", None)]
    encoder = encoding.fit_encoder(
        frame(schema, rows), Features(["x"], ["kind"], ["note"])
    )
    encoded_df = encoder.transform(
        frame(schema, [(None, "risky", None), (9, "new", "new"), (9, None, "dry")])
    )
    vectors = [
        list(row[0].toArray())
        for row in encoded_df.select(encoding.TREE_FEATURES).collect()
    ]
    assert vectors == [[5, 0, 0, 1, 1], [9, 0, 0, 0, 0], [9, 0, 1, 0, 1]]
    assert encoding.get_feature_names(encoder) == [
        "x",
        "kind=",
        "kind=it's calm",
        "kind=risky",
        "note=dry",
    ]


@pytest.mark.parametrize(
    "features", [Features(["x"], ["kind"]), Features(["x"], [], ["kind"])]
)
def test_learns_signal_in_rarest_of_151_categories(spark, frame, features):
    kinds = [f"common {i % 150}" for i in range(3000)] + ["rarest"] * 8
    rows = [(key, 0, kind, int(kind == "rarest")) for key, kind in enumerate(kinds)]
    experiment = Experiment(
        frame("key int, x int, kind string, outcome int", rows),
        "key",
        "outcome",
        features,
    )
    candidates = {
        name: SMALL_MODELS[name]
        for name in ("Gradient Boosting", "Logistic Regression")
    }
    for trial in experiment.compare(candidates):
        assert trial.result.roc_auc == 1
        assert trial.classifier.importances(spark).first().feature == "kind=rarest"


def test_each_model_learns_synthetic_signal_and_round_trips_through_save_and_load(
    spark, planted, warehouse
):
    experiment = Experiment(
        planted, "key", "outcome", Features(["signal", "noise", "nothing"], ["kind"])
    )
    for trial in experiment.compare(SMALL_MODELS):
        holdout_df = trial.classifier.score(experiment.rows, "p").where(
            "data_split = 'test'"
        )
        scores_pdf = holdout_df.toPandas()
        assert trial.result.roc_auc == pytest.approx(
            pairwise_auc(scores_pdf.outcome, scores_pdf.p)
        )
        assert trial.result.roc_auc > 0.85
        importances = trial.classifier.importances(spark).collect()
        assert {row.feature for row in importances[:2]} == {"signal", "kind=risky"}
        trial.classifier.save(warehouse, "planted")
        rescored_df = (
            Classifier.load(warehouse, "planted")
            .score(experiment.rows, "p")
            .where("data_split = 'test'")
        )
        assert_same_rows(rescored_df, rows_of(holdout_df))


def test_severity_scores_are_stored_once_and_aggregated_by_location(spark, sample_dir):
    mart = TrafficMart.over(spark, sample_dir)
    initial_accidents_df = mart.accidents.where("date_time < '2024-01-01'")
    initial_scores = rows_of(
        severity_model.train_and_score(
            initial_accidents_df, mart.outputs(), SMALL_MODELS
        )
    )
    stored_df = severity_model.train_and_score(
        mart.accidents, mart.outputs(), SMALL_MODELS
    )
    assert set(initial_scores) < set(rows_of(stored_df))

    scores_pdf = stored_df.toPandas()
    assert len(scores_pdf) == scores_pdf.accident_id.nunique() == mart.accidents.count()
    assert (
        pairwise_auc(
            *scores_pdf.query("data_split == 'test'")[
                ["actual", "probability"]
            ].T.to_numpy()
        )
        > 0.7
    )
    expected_tiers = pd.cut(
        scores_pdf.probability,
        [0, 0.3, 0.5, 0.7, 1],
        labels=severity_model.RISK_TIERS.labels,
    )
    assert list(scores_pdf.risk_tier) == list(expected_tiers)

    expected = [
        (
            name,
            len(group),
            100 * group.actual.mean(),
            group.probability.mean(),
            100 * (group.probability > 0.5).mean(),
        )
        for name, group in scores_pdf.groupby("location_name")
    ]
    locations_df = location_predicted_risk(spark, sample_dir)
    assert_same_rows(
        locations_df.select(*locations_df.columns[:4], "predicted_pct"), expected
    )


def test_location_risk_reports_tier_counts_and_safety_rating(spark, frame):
    probabilities_by_location = {
        "calm": [0.1, 0.5],
        "fair": [0.2, 0.6],
        "poor": [0.6, 0.6, 0.8],
        "worst": [0.71],
    }
    rows = [
        (name, probability)
        for name, probabilities in probabilities_by_location.items()
        for probability in probabilities
    ]
    scores_df = frame("location_name string, probability double", rows).withColumns(
        {
            "risk_tier": severity_model.RISK_TIERS.label("probability"),
            "actual": F.lit(0),
            "predicted": F.lit(0),
        }
    )
    ratings_df = spark.sql(severity_model.LOCATION_RISK.sql, accident_scores=scores_df)
    expected = [
        (1, 1, 0, 0, "Safe"),
        (1, 0, 1, 0, "Caution"),
        (0, 0, 2, 1, "Dangerous"),
        (0, 0, 0, 1, "Very Dangerous"),
    ]
    assert_same_rows(
        ratings_df.select(ratings_df.colRegex("`.*_count`"), "safety_rating"), expected
    )


def test_model_comparison_covers_every_holdout_row(spark, awkward_dir, warehouse):
    accidents_df = TrafficMart.over(spark, awkward_dir).accidents
    models_pdf = severity_model.compare_models(
        accidents_df, warehouse, SMALL_MODELS
    ).toPandas()
    assert set(models_pdf.model_name) == set(SMALL_MODELS) and set(
        models_pdf.total_rows
    ) == {200}
    assert (
        (
            models_pdf.true_positives
            + models_pdf.false_negatives
            - 0.2 * models_pdf.positive_rows
        ).abs()
        <= 1
    ).all()
    assert set(models_pdf.filter(regex="^(true|false)_").sum(axis=1)) == {40}
    assert list(models_pdf.roc_auc[models_pdf.is_best == 1]) == [
        models_pdf.roc_auc.max()
    ]
    assert_fold_metrics_consistent(models_pdf, warehouse)
    assert warehouse.table("severity_class_reports").count() == 12


def test_training_table_has_26_features_and_no_leakage_from_later_stays(
    spark, awkward_dir
):
    features_df = hospital.readmission_features(spark, awkward_dir)
    assert (
        len(set(features_df.columns) - {"admission_id", "patient_id", "readmitted"})
        == 26
    )
    clinical_features_df = features_df.select(
        "admission_id", *readmission_model.CLINICAL_FEATURES
    )
    assert_matches_sql(
        clinical_features_df, ADMISSION_CLINICAL_SUMMARY_SQL, awkward_dir
    )
    stay_features_sql = f"""{CLINICAL_RECORDS_CTE}
        SELECT admission_id, length_of_stay, prior_admissions,
               coalesce(days_since_previous, 999) AS days_since_previous,
               IF(isodow(admission_date) > 5, 1, 0) AS weekend_admission, month(admission_date) AS admission_month,
               month(discharge) AS discharge_month, readmitted
        FROM stays
    """
    stay_features_df = features_df.select(
        "admission_id", *readmission_model.STAY_FEATURES, "readmitted"
    )
    assert_matches_sql(stay_features_df, stay_features_sql, awkward_dir)


def test_categories_are_imputed_and_indexed_from_training_rows_only(spark, awkward_dir):
    encoded_pdf = (
        hospital.readmission_label_encoding(spark, awkward_dir)
        .toPandas()
        .set_index("admission_id")
        .sort_index()
    )
    raw_pdf = (
        hospital.readmission_features(spark, awkward_dir)
        .toPandas()
        .set_index("admission_id")
        .sort_index()
    )
    assert raw_pdf[list(readmission_model.CATEGORICAL_FEATURES)].isna().any(axis=None)
    slot_offset = 0
    for name in readmission_model.CATEGORICAL_FEATURES:
        train_values = raw_pdf[name][encoded_pdf.data_split == "train"].dropna()
        slot_by_label = {
            label: slot
            for slot, label in enumerate(sorted(set(train_values)), slot_offset)
        }
        assert encoded_pdf[name].equals(raw_pdf[name].fillna(train_values.mode().min()))
        assert list(encoded_pdf[f"{name}_slot"].fillna(-1)) == [
            slot_by_label.get(label, -1) for label in encoded_pdf[name]
        ]
        slot_offset += len(slot_by_label)


def test_worklist_and_feature_importance_use_saved_model(spark, sample_dir):
    mart = HospitalMart.over(spark, sample_dir)
    linear_candidates = {
        "Logistic Regression": readmission_model.CANDIDATES["Logistic Regression"]
    }
    features_df = readmission_model.refresh_feature_table(mart)
    risks_pdf = readmission_model.train_and_score(
        features_df, mart.outputs(), linear_candidates
    ).toPandas()
    assert (
        pairwise_auc(
            *risks_pdf.query("data_split == 'test'")[
                ["readmitted", "risk_score"]
            ].T.to_numpy()
        )
        > 0.65
    )
    expected_levels = pd.cut(
        risks_pdf.risk_score,
        [0, 0.3, 0.65, 2],
        right=False,
        labels=["Low", "Medium", "High"],
    )
    assert list(risks_pdf.risk_level) == list(expected_levels)

    eligible_pdf = risks_pdf[
        risks_pdf.patient_id.isin(mart.core_patients.toPandas().patient_id)
        & (risks_pdf.risk_score >= 0.65)
    ]
    top_risks_pdf = eligible_pdf.sort_values(
        ["risk_score", "admission_id"], ascending=[False, True]
    ).head(100)
    worklist_df = hospital.readmission_followup_worklist(spark, sample_dir)
    expected = zip(range(1, 101), top_risks_pdf.admission_id, top_risks_pdf.risk_score)
    assert_same_rows(
        worklist_df.select("priority", "admission_id", "risk_score"), expected
    )
    assert_same_rows(
        mart.outputs().table("followup_plan_counts"),
        risks_pdf.followup_plan.value_counts().items(),
    )

    importance_pdf = hospital.readmission_feature_importance(
        spark, sample_dir
    ).toPandas()
    assert (
        list(importance_pdf.feature_rank) == list(range(1, 16))
        and importance_pdf.importance.is_monotonic_decreasing
    )


def test_worklist_builds_features_once_per_run_and_trains_only_on_first_run(
    spark, sample_dir, tmp_path, monkeypatch
):
    (data_dir := tmp_path / "sample").symlink_to(sample_dir)
    linear_candidates = {
        "Logistic Regression": partial(
            readmission_model.CANDIDATES["Logistic Regression"], maxIter=10
        )
    }
    train_spy = Mock(
        wraps=partial(readmission_model.train_and_score, candidates=linear_candidates)
    )
    monkeypatch.setattr(readmission_model, "train_and_score", train_spy)
    monkeypatch.setattr(
        readmission_model,
        "features",
        features_spy := Mock(wraps=readmission_model.features),
    )
    first_run_rows = rows_of(
        hospital.readmission_followup_worklist(spark, str(data_dir))
    )
    assert first_run_rows and (train_spy.call_count, features_spy.call_count) == (1, 1)
    assert_same_rows(
        hospital.readmission_followup_worklist(spark, str(data_dir)), first_run_rows
    )
    assert (train_spy.call_count, features_spy.call_count) == (1, 2)
