"""Join helpers for facts, dimensions and aggregates.

None of these forces a broadcast. Spark broadcasts a side when its size is below the session's broadcast
threshold; otherwise it shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prepare_for_skew_join(dimension: DataFrame) -> DataFrame:
    """Rebalance a derived dimension before joining it to a fact table that may have skewed keys.

    Spark can split a skewed join only when both sides come directly from a shuffle. A dimension that was just
    grouped by the join key would reuse its partitioning, and one task would get all fact rows for a hot key.
    """
    return dimension.hint("rebalance")


def join_lookup(
    fact: DataFrame, dimension: DataFrame, join_key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one row per join key. Null keys never match."""
    return fact.join(prepare_for_skew_join(dimension), join_key, how)


def semi_join_parent(child: DataFrame, parent: DataFrame, join_key: str) -> DataFrame:
    """Return the child rows whose join key exists in the parent. The parent may contain duplicate keys."""
    return join_lookup(child, parent.select(join_key).distinct(), join_key, "left_semi")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to every row. Null keys form their own group.

    This aggregates first and joins the result back, because a window would move each group into a single task.
    """
    keyed_df = df.withColumn("_group", F.struct(*keys))
    aggregated_df = keyed_df.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_lookup(keyed_df, aggregated_df, "_group", "inner").drop("_group")


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery that any other query can use."""
    return df.agg(aggregate).scalar()


def drill_across(summaries: Sequence[DataFrame], grain: Sequence[str]) -> DataFrame:
    """Full outer join fact tables that are already aggregated to the same grain, which avoids fan-out."""
    return reduce(lambda left, right: left.join(right, list(grain), "full"), summaries)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by name, with a leading column identifying each row's source. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
