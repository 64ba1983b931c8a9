"""Summary statistics for histograms, box plots, percent-of-total breakdowns and heat maps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import percent, ratio, total
from starloom.operators.joins import (
    join_lookup,
    global_aggregate,
    with_group_aggregates,
)
from starloom.operators.quantiles import with_group_quantiles

WHISKER_IQR_MULTIPLIER = 1.5


def histogram(df: DataFrame, group_col: str, value_col: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram over each group's own range, including empty bins.

    The last bin includes its upper edge. A group with a single distinct value uses that value +/- 0.5 as its range.
    `density` is normalized so that each group's histogram has an area of 1.
    """
    value_counts = (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col, F.col(value_col).cast("double").alias("value"))
        .count()
    )
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = value_counts.groupBy(group_col).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") - F.min("value") + 2 * padding).alias("span"),
        F.sum("count").alias("group_size"),
    )
    low = F.col("low")
    span = F.col("span")
    bin_number = F.col("bin_number")
    assigned_bin = F.least(
        F.floor((F.col("value") - low) * bins / span) + 1, F.lit(bins)
    ).cast("int")
    binned = join_lookup(value_counts, ranges, group_col, "inner").groupBy(
        group_col, assigned_bin.alias("bin_number")
    )
    bin_counts = binned.agg(F.sum("count").alias("count"))
    all_bins = ranges.withColumn(
        "bin_number", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    )
    count = F.coalesce("count", F.lit(0))
    return all_bins.join(bin_counts, [group_col, "bin_number"], "left").select(
        group_col,
        bin_number,
        (low + span * (bin_number - 1) / bins).alias("bin_low"),
        (low + span * bin_number / bins).alias("bin_high"),
        count.alias("row_count"),
        (count / (F.col("group_size") * span / bins)).alias("density"),
    )


def box_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers within 1.5 IQR of them, and the outlier count."""
    counts = with_group_quantiles(
        df, keys, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    value = F.col(value_col).cast("double")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = value.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    return counts.groupBy(*keys).agg(
        F.sum("count").alias("record_count"),
        F.min(q1).alias("q1"),
        F.min("median").alias("median"),
        F.min(q3).alias("q3"),
        F.min(F.least(F.when(is_inlier, value), q1)).alias("whisker_low"),
        F.max(F.greatest(F.when(is_inlier, value), q3)).alias("whisker_high"),
        total(F.when(~is_inlier, F.col("count"))).alias("outlier_count"),
    )


def with_percent_of_total(
    df: DataFrame, value_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's value as a percentage of the grand total, or of its group total if `within` is given."""
    if not within:
        return df.withColumn(
            output_col, percent(value_col, global_aggregate(df, F.sum(value_col)))
        )
    return with_group_aggregates(df, within, {output_col: F.sum(value_col)}).withColumn(
        output_col, percent(value_col, output_col)
    )


def minmax_scale(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns min-max scaled to [0, 1]. `columns` maps each output column to its source column."""
    min_max_aggs = (
        F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c)
        for c in set(columns.values())
    )
    bounds = global_aggregate(df, F.struct(*min_max_aggs))

    def scale_column(name: str) -> Column:
        return ratio(
            F.col(name) - bounds[name]["low"],
            bounds[name]["high"] - bounds[name]["low"],
        )

    return df.withColumns(
        {target: scale_column(source) for target, source in columns.items()}
    )


def argmax_label(label_col: str, measure: Column) -> Column:
    """Aggregate to the label with the highest measure, ignoring nulls. Ties resolve to the smallest label."""
    is_valid = measure.isNotNull() & F.col(label_col).isNotNull()
    return F.min(
        F.when(
            is_valid,
            F.struct((-measure).alias("score"), F.col(label_col).alias("label")),
        )
    )["label"]
