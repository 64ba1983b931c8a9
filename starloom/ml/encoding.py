"""Feature preprocessing that is fitted on training data, never uses the target, and is saved with the model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN
from starloom.operators.cleaning import compute_modes
from starloom.operators.distributions import argmax_label
from starloom.runtime import run_concurrently

# Both vectors hold the numeric and one-hot encoded features; the linear one is scaled to unit standard deviation.
LINEAR_FEATURES = "linear_features"
TREE_FEATURES = "tree_features"
FREE_TEXT_BUCKETS = 2048


@dataclass(frozen=True)
class Features:
    """A model's input columns, grouped by type.

    `labels` are categorical columns with a fixed set of values; every category is one-hot encoded, however rare.
    `free_text` columns have unbounded cardinality and are hashed into `FREE_TEXT_BUCKETS` buckets to cap model size.
    """

    numbers: Sequence[str]
    labels: Sequence[str]
    free_text: Sequence[str] = ()

    @property
    def texts(self) -> list[str]:
        """The string columns to one-hot encode."""
        return [*self.labels, *self.free_text]


def _fit_imputer(train_df: DataFrame, features: Features) -> SQLTransformer:
    """Impute numeric columns with the median and strings with the mode. Unlike `Imputer`, accepts all-null columns."""
    median_exprs = [
        f"coalesce(percentile_approx({name}, 0.5), 0)" for name in features.numbers
    ]
    medians, modes = run_concurrently(
        train_df.sparkSession,
        lambda: train_df.selectExpr(*median_exprs).first(),
        lambda: compute_modes(train_df, features.texts),
    )
    select_exprs = [
        f"coalesce({name}, {median}D) AS {name}_filled"
        for name, median in zip(features.numbers, medians)
    ]
    for name in features.texts:
        imputed_expr = (
            f"coalesce({name}, string(X'{modes.get(name, UNKNOWN).encode().hex()}'))"
        )
        key_expr = (
            f"pmod(xxhash64({imputed_expr}), {FREE_TEXT_BUCKETS})"
            if name in features.free_text
            else imputed_expr
        )
        # The prefix prevents empty keys, which Spark ML rejects as one-hot attribute names.
        select_exprs += [
            f"{imputed_expr} AS {name}_filled",
            f"concat('=', {key_expr}) AS {name}_key",
        ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )


def _collect_category_keys(
    imputed_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[tuple[str, str]]]:
    """Collect each column's sorted category keys, paired with the most frequent value per key, in a single pass."""
    pairs = (
        F.struct(
            F.col(f"{name}_key").alias("key"), F.col(f"{name}_filled").alias("text")
        )
        for name in columns
    )
    exploded_df = imputed_df.select(
        F.posexplode(F.array(*pairs)).alias("column", "pair")
    ).select("column", "pair.*")
    counts_df = exploded_df.groupBy("column", "key", "text").count()
    categories = sorted(
        counts_df.groupBy("column", "key")
        .agg(argmax_label("text", F.col("count")))
        .collect()
    )
    return {
        name: [row[1:] for row in categories if row.column == column_idx]
        for column_idx, name in enumerate(columns)
    }


def _build_indexers(
    name: str, categories: Sequence[tuple[str, str]]
) -> list[Transformer]:
    """Build the stages that index a column's category keys and map each index back to a readable value."""
    keys, values = zip(*categories or [("=", UNKNOWN)])
    return [
        StringIndexerModel.from_labels(
            list(keys), f"{name}_key", f"{name}_code", handleInvalid="keep"
        ),
        IndexToString(
            inputCol=f"{name}_code",
            outputCol=f"{name}_meaning",
            labels=[*values, UNKNOWN],
        ),
    ]


def fit_encoder(train_df: DataFrame, features: Features) -> PipelineModel:
    """Fit the pipeline that builds both feature vectors. Nulls and unseen categories never drop a row or raise."""
    imputer = _fit_imputer(train_df, features)
    indexers = [
        _build_indexers(name, categories)
        for name, categories in _collect_category_keys(
            imputer.transform(train_df), features.texts
        ).items()
    ]
    numeric_cols = [f"{name}_filled" for name in features.numbers]
    one_hot_cols = [f"{name}_indicators" for name in features.texts]
    stages = [
        imputer,
        *(stage for pair in indexers for stage in pair),
        OneHotEncoder(
            inputCols=[f"{name}_code" for name in features.texts],
            outputCols=one_hot_cols,
        ),
        VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols], outputCol=TREE_FEATURES
        ),
        StandardScaler(inputCol=TREE_FEATURES, outputCol=LINEAR_FEATURES),
    ]
    return Pipeline(stages=stages).fit(train_df)


def get_compact_columns(
    encoder: PipelineModel, features: Features
) -> tuple[list[str], dict[str, int]]:
    """Return the vectors' source columns: imputed numeric columns, and category index columns with their cardinality."""
    decoders = (stage for stage in encoder.stages if isinstance(stage, IndexToString))
    cardinalities = {
        stage.getInputCol(): len(stage.getLabels()) - 1 for stage in decoders
    }
    return [f"{name}_filled" for name in features.numbers], cardinalities


def with_feature_vectors(encoder: PipelineModel, compact_df: DataFrame) -> DataFrame:
    """Add both feature vectors to a DataFrame that has the columns from `get_compact_columns`."""
    one_hot_idx = next(
        i
        for i, stage in enumerate(encoder.stages)
        if isinstance(stage, OneHotEncoderModel)
    )
    return PipelineModel(encoder.stages[one_hot_idx:]).transform(compact_df)


def get_feature_names(pipeline: PipelineModel) -> list[str]:
    """Return the name of each feature vector slot: the column name, or `column=label` for a one-hot feature."""
    labels = {
        stage.getInputCol(): stage.getLabels()
        for stage in pipeline.stages
        if isinstance(stage, IndexToString)
    }
    feature_names = []
    for input_col in next(
        stage.getInputCols()
        for stage in pipeline.stages
        if isinstance(stage, VectorAssembler)
    ):
        name, _, suffix = input_col.rpartition("_")
        feature_names += (
            [f"{name}={label}" for label in labels[f"{name}_code"][:-1]]
            if suffix == "indicators"
            else [name]
        )
    return feature_names
