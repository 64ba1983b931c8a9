"""Tests for binned random forests and boosted trees on large datasets, compared with Spark ML estimators."""

from __future__ import annotations

import random
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from starloom.ml import classification, ensembles
from starloom.ml.classification import BALANCED_WEIGHT, Classifier, Experiment
from starloom.ml.encoding import Features
from starloom.ml.trees import Binning, LeafRouter, TreeEnsemble
from tests.comparison import assert_same_rows, rows_of

SUBSAMPLED_MODELS = {
    "boosted": partial(
        GBTClassifier,
        maxIter=4,
        maxDepth=3,
        subsamplingRate=0.9,
        featureSubsetStrategy="0.9",
    ),
    "forest": partial(
        RandomForestClassifier, numTrees=30, maxDepth=5, weightCol=BALANCED_WEIGHT
    ),
}


@pytest.fixture(scope="module")
def experiment(spark) -> Experiment:
    """Build an experiment whose label depends on `signal` and `kind`, not `noise` or `nothing`. Some values are null."""
    rng, rows = random.Random(3), []
    for key in range(3000):
        signal = rng.randrange(20)
        kind = rng.choice(["calm", "calm", "risky", "odd", "", None])
        outcome = int(signal + 8 * (kind == "risky") + rng.gauss(0, 5) > 15)
        rows.append(
            (
                key,
                None if key % 50 == 0 else signal,
                rng.randrange(9) / 4,
                None,
                kind,
                outcome,
            )
        )
    df = spark.createDataFrame(
        rows, "key int, signal int, noise double, nothing int, kind string, outcome int"
    )
    return Experiment(
        df, "key", "outcome", Features(["signal", "noise", "nothing"], ["kind"])
    )


@pytest.fixture
def as_if_many(monkeypatch) -> None:
    """Force the large-dataset code path regardless of row count."""
    monkeypatch.setattr(classification, "MANY_ROWS", 0)


def fit_spark_and_binned(experiment, monkeypatch, estimator) -> list[Classifier]:
    (spark_trial,) = experiment.compare({"model": estimator})
    monkeypatch.setattr(classification, "MANY_ROWS", 0)
    (binned_trial,) = experiment.compare({"model": estimator})
    assert isinstance(binned_trial.classifier.pipeline.stages[-1], TreeEnsemble)
    return [spark_trial.classifier, binned_trial.classifier]


def score_training_rows(experiment, classifier) -> np.ndarray:
    return (
        classifier.score(experiment.rows.where("data_split = 'train'"), "p")
        .orderBy("key")
        .toPandas()
        .p.to_numpy()
    )


def test_boosting_without_sampling_matches_spark_scores(experiment, monkeypatch):
    estimator = partial(GBTClassifier, maxIter=5, maxDepth=3, minInstancesPerNode=40)
    expected, actual = (
        score_training_rows(experiment, clf)
        for clf in fit_spark_and_binned(experiment, monkeypatch, estimator)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("weighting", [{}, {"weightCol": BALANCED_WEIGHT}])
def test_forest_without_sampling_matches_spark_predictions(
    experiment, monkeypatch, weighting
):
    no_sampling = {
        "bootstrap": False,
        "featureSubsetStrategy": "all",
        "minInstancesPerNode": 20,
    }
    estimator = partial(
        RandomForestClassifier, numTrees=2, maxDepth=5, **no_sampling, **weighting
    )
    expected, actual = (
        score_training_rows(experiment, clf)
        for clf in fit_spark_and_binned(experiment, monkeypatch, estimator)
    )
    assert list(actual > 0.5) == list(expected > 0.5)


def test_can_fit_rejects_unsupported_params(spark):
    assert all(
        ensembles.can_fit(factory(), BALANCED_WEIGHT)
        for factory in SUBSAMPLED_MODELS.values()
    )
    unsupported = [
        {"impurity": "entropy"},
        {"weightCol": "cost"},
        {"maxDepth": 20},
        {"minInfoGain": 0.1},
    ]
    assert not any(
        ensembles.can_fit(RandomForestClassifier(**params), BALANCED_WEIGHT)
        for params in unsupported
    )


def test_bins_are_equal_frequency_and_isolate_frequent_values(spark):
    df = spark.range(3200).selectExpr(
        "id AS even", "IF(id < 1600, id, 9999) AS mostly_last", "7 AS constant"
    )
    binning = Binning.learn(df, df.columns, {}, 32)
    uniform_bins, skewed_bins, constant_bins = binning.apply(df.toPandas().to_numpy().T)
    assert np.bincount(uniform_bins) == pytest.approx([100] * 32, abs=2)
    assert np.bincount(skewed_bins)[-1] == 1600 and set(constant_bins) == {0}


def test_large_dataset_uses_binned_fit_and_learns_rarest_of_301_categories(spark):
    df = spark.range(65_000).selectExpr(
        "id",
        "0 AS x",
        "IF(id < 50, 'rarest', concat('common ', id % 300)) AS kind",
        "int(id < 50) AS outcome",
    )
    candidates = {
        "boosted": partial(GBTClassifier, maxIter=2, maxDepth=2),
        "forest": partial(
            RandomForestClassifier, numTrees=3, maxDepth=2, featureSubsetStrategy="all"
        ),
    }
    for trial in Experiment(df, "id", "outcome", Features(["x"], ["kind"])).compare(
        candidates
    ):
        assert isinstance(trial.classifier.pipeline.stages[-1], TreeEnsemble)
        assert trial.result.roc_auc == trial.result.accuracy == 1


def test_feature_importances_match_spark(spark, experiment, monkeypatch):
    estimator = partial(GBTClassifier, maxIter=3, maxDepth=3, minInstancesPerNode=40)
    classifiers = fit_spark_and_binned(experiment, monkeypatch, estimator)
    expected, actual = (
        classifier.importances(spark).toPandas() for classifier in classifiers
    )
    assert list(actual.feature) == list(expected.feature) and list(
        actual.feature[:2]
    ) == ["signal", "kind=risky"]
    assert list(actual.importance) == pytest.approx(list(expected.importance))


@pytest.mark.usefixtures("as_if_many")
def test_subsampled_ensembles_are_deterministic_and_unchanged_after_reload(
    spark, experiment, warehouse
):
    for trial, rerun in zip(
        experiment.compare(SUBSAMPLED_MODELS), experiment.compare(SUBSAMPLED_MODELS)
    ):
        assert trial.result == rerun.result and trial.result.roc_auc > 0.8
        trial.classifier.save(warehouse, "planted")
        reloaded = Classifier.load(warehouse, "planted")
        assert list(score_training_rows(experiment, reloaded)) == list(
            score_training_rows(experiment, trial.classifier)
        )
        assert_same_rows(
            reloaded.importances(spark), rows_of(trial.classifier.importances(spark))
        )


def test_leaf_router_deduplicates_splits_and_matches_tree_traversal():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 4, (3, 101), np.uint8)
    trees = [
        rng.integers([[0], [0], [-1]], [[3], [2], [2]], (3, 2**depth), np.int32)
        for depth in (0, 1, 4, 10)
    ]

    def find_leaf(splits: np.ndarray, row: np.ndarray) -> int:
        node = 1
        while node < splits.shape[1]:
            feature, first_bin, bin_span = splits[:, node]
            node = 2 * node + (
                not (
                    bin_span == -1 or first_bin <= row[feature] <= first_bin + bin_span
                )
            )
        return node - splits.shape[1]

    router = LeafRouter(trees)
    split_masks = router.sides(bins)
    assert len(split_masks) == 3 * 2 * 3
    for tree_index, splits in enumerate(trees):
        assert list(router.leaves(tree_index, split_masks, 101)) == [
            find_leaf(splits, row) for row in bins.T
        ]


@pytest.mark.usefixtures("as_if_many")
def test_scores_are_independent_of_column_and_block_batching(
    experiment, monkeypatch, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 500)
    candidates = {
        name: partial(factory, minInstancesPerNode=40)
        for name, factory in SUBSAMPLED_MODELS.items()
    }
    batched_scores = [
        score_training_rows(experiment, trial.classifier)
        for trial in experiment.compare(candidates)
    ]
    monkeypatch.setattr(ensembles, "JOINT_BINS", 1)
    monkeypatch.setattr(ensembles, "BLOCKS_AT_ONCE", 1)
    for expected, trial in zip(batched_scores, experiment.compare(candidates)):
        assert score_training_rows(experiment, trial.classifier) == pytest.approx(
            expected, abs=1e-12
        )


@pytest.mark.usefixtures("as_if_many")
def test_cross_validation_bins_each_fold_once_and_unpersists_cached_data(
    spark, monkeypatch
):
    monkeypatch.setattr(classification, "Binning", binning_spy := Mock(wraps=Binning))
    df = spark.range(400).selectExpr(
        "id", "id % 10 AS x", "string(id % 3) AS kind", "int(id % 10 > 6) AS outcome"
    )
    candidates = {
        "boosted": partial(GBTClassifier, maxIter=1, maxDepth=1),
        "forest": partial(RandomForestClassifier, numTrees=1, maxDepth=1),
        "unbinned": partial(
            RandomForestClassifier, numTrees=1, maxDepth=1, impurity="entropy"
        ),
        "linear": partial(LogisticRegression, maxIter=10),
    }
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with Experiment(df, "id", "outcome", Features(["x"], ["kind"])) as experiment:
        assert [row.f1 for row in experiment.cross_validate(candidates).collect()] == [
            1
        ] * 20
    assert binning_spy.learn.call_count == 5
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
