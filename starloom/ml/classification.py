"""Train binary classifiers on a shared train/test split, select the best one, and score with it."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.bands import map_values
from starloom.ml import SEED, encoding, ensembles
from starloom.ml.layout import repartition_for_training
from starloom.ml.metrics import OUTCOMES, Evaluation, compute_confusion_matrix, evaluate
from starloom.ml.splitting import NUM_FOLDS, stratified_split
from starloom.ml.trees import Binning
from starloom.operators.columns import create_literal_df
from starloom.operators.joins import union_tagged
from starloom.plans.warehouse import Warehouse
from starloom.runtime import checkpoint, map_concurrently, run_concurrently
from starloom.sources import filesystem

# Estimator factories by name. Fits run concurrently, so each needs its own instance.
Candidates = Mapping[str, Callable[[], Estimator]]

# Set this as an estimator's weight column to give both classes equal total weight.
BALANCED_WEIGHT = "balanced_weight"

# At or above this many training rows, tree models are fitted by `ensembles` instead of Spark ML's estimators.
MANY_ROWS = 50_000

_LABEL = "_label"
_PROBABILITIES = "_probabilities"
_COUNTS = ", ".join(f"{outcome} bigint" for outcome in OUTCOMES)
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _positive_class_probability() -> Column:
    return vector_to_array(F.col(_PROBABILITIES))[1]


def _get_model_path(warehouse: Warehouse, purpose: str) -> str:
    return warehouse.path(f"models/{purpose}")


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its preprocessing stages."""

    name: str
    pipeline: PipelineModel

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add a `model_name` column and the positive-class probability as column `name`."""
        scored_df = self.pipeline.transform(df)
        return scored_df.select(
            *df.columns,
            F.lit(self.name).alias("model_name"),
            _positive_class_probability().alias(name),
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by descending importance: impurity reduction for trees, absolute coefficient for linear models."""
        model = self.pipeline.stages[-1]
        weights = (
            model.coefficients
            if isinstance(model, LogisticRegressionModel)
            else model.featureImportances
        )
        feature_names = encoding.get_feature_names(self.pipeline)
        ranked = sorted(
            zip(feature_names, abs(weights.toArray()).tolist(), strict=True),
            key=lambda pair: (-pair[1], pair[0]),
        )
        rows = [(self.name, rank, *feature) for rank, feature in enumerate(ranked, 1)]
        return create_literal_df(
            spark,
            rows,
            "model_name string, feature_rank int, feature string, importance double",
        )

    def save(self, warehouse: Warehouse, purpose: str) -> None:
        """Overwrite the saved model for `purpose`. The model name is written last and acts as the commit marker."""
        model_path = _get_model_path(warehouse, purpose)
        self.pipeline.write().overwrite().save(model_path)
        create_literal_df(warehouse.spark, [(self.name,)], "name string").write.parquet(
            f"{model_path}/name"
        )

    @staticmethod
    def is_saved(warehouse: Warehouse, purpose: str) -> bool:
        """Return whether the warehouse has a fully committed model for `purpose`."""
        return filesystem.is_committed(
            warehouse.spark, f"{_get_model_path(warehouse, purpose)}/name"
        )

    @classmethod
    def load(cls, warehouse: Warehouse, purpose: str) -> Classifier:
        """Load the saved model for `purpose`."""
        model_path = _get_model_path(warehouse, purpose)
        name = (
            warehouse.spark.read.schema("name string")
            .parquet(f"{model_path}/name")
            .first()
            .name
        )
        return cls(name, PipelineModel.load(model_path))


@dataclass(frozen=True)
class Trial:
    """A classifier and its evaluation on the test set."""

    classifier: Classifier
    result: Evaluation

    @property
    def merit(self) -> tuple[float, ...]:
        """The sort key for ranking trials: ROC-AUC, then F1, recall, precision and accuracy."""
        positive = self.result.positive
        return (
            self.result.roc_auc or 0.0,
            positive.f1,
            positive.recall,
            positive.precision,
            self.result.accuracy,
        )


def select_best_classifier(trials: Sequence[Trial]) -> Classifier:
    """Return the classifier of the top-ranked trial, according to `Trial.merit`."""
    return max(trials, key=lambda trial: trial.merit).classifier


def build_leaderboard(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its test confusion matrix and metrics; `is_best` flags the selected model."""
    best_classifier = select_best_classifier(trials)
    rows = [
        (
            trial.classifier.name,
            *(getattr(trial.result, outcome) for outcome in OUTCOMES),
            trial.result.accuracy,
            *trial.result.positive[:3],
            trial.result.roc_auc,
            int(trial.classifier is best_classifier),
        )
        for trial in trials
    ]
    metrics_schema = (
        "accuracy double, precision double, recall double, f1 double, roc_auc double"
    )
    return create_literal_df(
        spark, rows, f"model_name string, {_COUNTS}, {metrics_schema}, is_best int"
    )


def build_class_reports(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return per-class precision, recall and support for every trial."""
    return union_tagged(
        {trial.classifier.name: trial.result.class_report(spark) for trial in trials},
        "model_name",
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Eagerly persist the DataFrame to disk. The columnar cache is much faster to read than a checkpoint."""
    df.persist(StorageLevel.DISK_ONLY).count()
    return df


def _filter_training_rows(df: DataFrame, validation_fold: int | None) -> DataFrame:
    return df.filter(
        F.col("fold").isNotNull()
        if validation_fold is None
        else F.col("fold") != validation_fold
    )


class Experiment:
    """A labelled dataset, split and encoded once for reuse across fits. Nothing is fitted on the test set.

    Use it as a context manager to unpersist the encoded data on exit. `rows` and the fitted models remain usable.
    """

    def __init__(
        self, df: DataFrame, key: str, label: str, features: encoding.Features
    ):
        self.spark = df.sparkSession
        self.rows = stratified_split(df, label, key)
        train_df = self.rows.filter("data_split = 'train'")
        class_counts, self._encoder = run_concurrently(
            self.spark,
            lambda: dict(train_df.groupBy(label).count().collect()),
            lambda: encoding.fit_encoder(train_df.drop(label), features),
        )
        self._train_size = sum(class_counts.values())
        if not self._train_size:
            raise ValueError("There are no rows to train on.")
        self._weights = {
            value: self._train_size / (2 * count)
            for value, count in class_counts.items()
        }
        self._numbers, self._codes = encoding.get_compact_columns(
            self._encoder, features
        )
        self._binnings: dict[tuple[int | None, int], Binning] = {}
        self._binning_locks = {
            fold: threading.Lock() for fold in (None, *range(NUM_FOLDS))
        }
        encoded_df = self._encoder.transform(
            repartition_for_training(self.rows, key, self._train_size)
        ).select(
            "fold",
            F.col(label).cast("double").alias(_LABEL, metadata=_TWO_CLASSES),
            map_values(label, self._weights).alias(BALANCED_WEIGHT),
            encoding.LINEAR_FEATURES,
            encoding.TREE_FEATURES,
            *self._numbers,
            *self._codes,
        )
        if self._train_size >= MANY_ROWS:
            # Each model type reads only its own columns. The split is checkpointed, so lost partitions recompute identically.
            self._compact = _materialize(
                encoded_df.drop(encoding.LINEAR_FEATURES, encoding.TREE_FEATURES)
            )
            self._encoded = encoding.with_feature_vectors(self._encoder, self._compact)
            self._linear = _materialize(
                self._encoded.select(
                    "fold", _LABEL, BALANCED_WEIGHT, encoding.LINEAR_FEATURES
                )
            )
        else:
            self._encoded = self._compact = self._linear = checkpoint(encoded_df)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._linear.unpersist()
        self._compact.unpersist()

    def _is_binned(self, estimator: Estimator) -> bool:
        return self._train_size >= MANY_ROWS and ensembles.can_fit(
            estimator, BALANCED_WEIGHT
        )

    def _input(self, estimator: Estimator) -> DataFrame:
        if isinstance(estimator, LogisticRegression):
            return self._linear
        return self._compact if self._is_binned(estimator) else self._encoded

    def _binning(self, validation_fold: int | None, max_bins: int) -> Binning:
        """Return the binning fitted on the training rows outside `validation_fold`, cached for reuse across ensembles."""
        with self._binning_locks[validation_fold]:
            if (validation_fold, max_bins) not in self._binnings:
                train_df = _filter_training_rows(self._compact, validation_fold)
                self._binnings[validation_fold, max_bins] = Binning.learn(
                    train_df, self._numbers, self._codes, max_bins
                )
            return self._binnings[validation_fold, max_bins]

    def _fit(
        self, estimator: Estimator, validation_fold: int | None = None
    ) -> Transformer:
        if isinstance(estimator, LogisticRegression):
            # Spark regularises the mean loss, so 1 / n is equivalent to a unit L2 penalty on the summed loss.
            estimator.setParams(
                labelCol=_LABEL,
                featuresCol=encoding.LINEAR_FEATURES,
                regParam=1 / self._train_size,
            )
        else:
            estimator.setParams(
                labelCol=_LABEL, featuresCol=encoding.TREE_FEATURES, seed=SEED
            )
            # Caching node IDs avoids sending the growing forest to every task at every level.
            estimator.setCacheNodeIds(isinstance(estimator, RandomForestClassifier))
        train_df = _filter_training_rows(self._input(estimator), validation_fold)
        if self._is_binned(estimator):
            model = ensembles.fit(
                estimator,
                train_df,
                self._binning(validation_fold, estimator.getMaxBins()),
                self._weights,
            )
        else:
            model = estimator.fit(train_df)
        return model.setProbabilityCol(_PROBABILITIES)

    def compare(self, candidates: Candidates) -> list[Trial]:
        """Fit the candidates concurrently on the training set and evaluate each on the test set."""

        def run_trial(name: str) -> Trial:
            estimator = candidates[name]()
            model = self._fit(estimator)
            predictions_df = model.transform(
                self._input(estimator).filter("fold IS NULL")
            )
            result = evaluate(
                predictions_df,
                F.col(_LABEL),
                F.col("prediction"),
                _positive_class_probability(),
            )
            return Trial(
                Classifier(name, PipelineModel([*self._encoder.stages, model])), result
            )

        return map_concurrently(self.spark, run_trial, candidates)

    def cross_validate(self, candidates: Candidates) -> DataFrame:
        """Cross-validate on the training set, returning the confusion matrix and `f1` per candidate and `fold`."""

        def evaluate_fold(name_and_fold: tuple[str, int]) -> tuple:
            name, fold = name_and_fold
            estimator = candidates[name]()
            predictions_df = self._fit(estimator, fold).transform(
                self._input(estimator).filter(F.col("fold") == fold)
            )
            result = compute_confusion_matrix(
                predictions_df, F.col(_LABEL), F.col("prediction")
            )
            return (
                name,
                fold,
                *(getattr(result, outcome) for outcome in OUTCOMES),
                result.positive.f1,
            )

        rows = map_concurrently(
            self.spark,
            evaluate_fold,
            [(name, fold) for name in candidates for fold in range(NUM_FOLDS)],
        )
        return create_literal_df(
            self.spark, rows, f"model_name string, fold int, {_COUNTS}, f1 double"
        )
