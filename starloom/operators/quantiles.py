"""Exact, linearly interpolated quantiles.

Spark's `percentile` holds all of a group's distinct values in the memory of a single task. These operators
count occurrences of each value first, then locate the required ranks from the cumulative counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import ColumnLike
from starloom.functions.bands import Bands
from starloom.operators.joins import with_group_aggregates
from starloom.operators.ordering import (
    INDEX_COLUMN,
    SLICE_COLUMN,
    partition_into_sorted_slices,
    with_group_running_counts,
)

QUARTILES = (0.25, 0.5, 0.75)


class _RankLocation(NamedTuple):
    """The slice and offset of a zero-based rank within a measure's sorted values."""

    measure: str
    rank: int
    slice: int
    rank_in_slice: int


def exact_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[float]]
) -> dict[str, list[Decimal | None]]:
    """Compute each column's requested quantiles over the whole table, ignoring nulls.

    The quantiles are None for a column with no non-null values.
    """
    values_df = df.unpivot([], list(probabilities), "measure", "value").filter(
        "value IS NOT NULL"
    )
    sliced_df = partition_into_sorted_slices(
        values_df.groupBy("measure", "value").count(), ["measure", "value"]
    )
    slice_sizes = sorted(
        sliced_df.groupBy("measure", SLICE_COLUMN).agg(F.sum("count")).collect()
    )

    positions, locations = {}, []
    for measure, measure_probabilities in probabilities.items():
        sizes = {
            slice_id: size for name, slice_id, size in slice_sizes if name == measure
        }
        positions[measure] = [
            Decimal(str(p)) * (sum(sizes.values()) - 1) for p in measure_probabilities
        ]
        locations += _locate_ranks(
            measure,
            {rank for pos in positions[measure] for rank in _bounding_ranks(pos)},
            sizes,
        )
    rank_values = _fetch_rank_values(sliced_df, locations) if locations else {}

    def interpolate(measure: str, position: Decimal) -> Decimal | None:
        low, high = (
            rank_values.get((measure, rank)) for rank in _bounding_ranks(position)
        )
        return None if low is None else low + (high - low) * (position % 1)

    return {
        measure: [interpolate(measure, position) for position in positions[measure]]
        for measure in probabilities
    }


def _bounding_ranks(position: Decimal) -> tuple[int, int]:
    return math.floor(position), math.ceil(position)


def _locate_ranks(
    measure: str, ranks: set[int], slice_sizes: Mapping[int, int]
) -> Iterator[_RankLocation]:
    offset = 0
    for slice_id, size in slice_sizes.items():
        yield from (
            _RankLocation(measure, rank, slice_id, rank - offset)
            for rank in ranks
            if offset <= rank < offset + size
        )
        offset += size


def _fetch_rank_values(
    sliced_df: DataFrame, locations: Sequence[_RankLocation]
) -> dict[tuple[str, int], Decimal]:
    """Collect the value at each location, keyed by (measure, rank).

    Cumulative counts are computed only for slices that contain a requested rank.
    """

    def match_rank(loc: _RankLocation) -> Column:
        in_range = F.lit(loc.rank_in_slice).between(
            F.col("stop") - F.col("count"), F.col("stop") - 1
        )
        return F.when(
            (F.col("measure") == loc.measure)
            & (F.col(SLICE_COLUMN) == loc.slice)
            & in_range,
            loc.rank,
        )

    window = (
        Window.partitionBy("measure", SLICE_COLUMN)
        .orderBy(INDEX_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches_df = (
        sliced_df.filter(F.col(SLICE_COLUMN).isin({loc.slice for loc in locations}))
        .withColumn("stop", F.sum("count").over(window))
        .select(
            "measure",
            F.explode(F.array_compact(F.array([match_rank(loc) for loc in locations]))),
            "value",
        )
    )
    return {
        (measure, rank): Decimal(str(value))
        for measure, rank, value in matches_df.collect()
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Decimal | None]:
    """Compute the exact median of each column over the whole table."""
    return {
        name: quantiles[0]
        for name, quantiles in exact_quantiles(
            df, dict.fromkeys(columns, [0.5])
        ).items()
    }


def quantile_band(
    value: ColumnLike,
    edges: Sequence[Decimal | None],
    labels: Sequence[Any],
    closed: Literal["left", "right"] = "right",
) -> Column:
    """Bin a value using its column's quantiles as edges. Unlike `ntile`, ties always fall in the same band."""
    return Bands([None, *edges, None], labels, closed).label(value)


def with_group_quantiles(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its `count` and the group's named quantiles.

    Rows are counted per value and the counts are accumulated over sorted slices of the whole table, so a
    high-cardinality group is spread across many tasks.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*key_cols, value_col).count()
    )
    cumulative_df = with_group_running_counts(
        counts_df, key_cols, [value_col], "count", "_stop"
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_stop") > rank, F.col(value_col).cast("double")))

    def compute_quantile(probability: float) -> Column:
        position = (F.col("_stop_all") - 1) * probability
        low = value_at_rank(F.floor(position))
        high = value_at_rank(F.ceil(position))
        return low + (high - low) * F.min(position % 1)

    quantiles = {
        name: compute_quantile(probability)
        for name, probability in probabilities.items()
    }
    return with_group_aggregates(cumulative_df, key_cols, quantiles).select(
        *counts_df.columns, *probabilities
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute approximate quantiles in a single pass with constant memory.

    Returns one row per column and probability, indexed by a one-based `position`. Each `edge` is a value from
    the data with a rank error of at most 0.01% of `value_count`.
    """
    sketches_df = (
        df.unpivot([], list(columns), "measure", "value")
        .groupBy("measure")
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx(
                F.col("value").cast("double"), list(probabilities), 10_000
            ).alias("edges"),
        )
    )
    edges_df = sketches_df.select(
        "measure", "value_count", F.posexplode("edges").alias("position", "edge")
    )
    return edges_df.withColumn("position", F.col("position") + 1)
