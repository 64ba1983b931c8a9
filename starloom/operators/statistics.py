"""Hypothesis tests, linear trends and correlations, each derived from moments computed in one aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import clip, flag, ratio, total
from starloom.operators.columns import create_literal_df
from starloom.operators.ordering import top_k_rows

SIGNIFICANCE_LEVEL = 0.05
SMALLEST_P_VALUE = 1e-300


def _two_sided_p_value(unexplained_ratio: Column, dof: Column) -> Column:
    """Compute P(|T| > t) for Student's t-distribution, given `unexplained_ratio` = dof / (dof + t^2).

    Uses the regularized incomplete beta function from Apache Commons Math, which ships with Spark.
    """
    p_value = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        unexplained_ratio,
        dof / 2,
        F.lit(0.5),
    ).cast("double")
    return F.when(
        unexplained_ratio.isNotNull() & (dof > 0),
        F.when(p_value < SMALLEST_P_VALUE, 0.0).otherwise(p_value),
    )


def t_p_value(t_stat: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t-statistic with `dof` degrees of freedom."""
    return _two_sided_p_value(ratio(dof, dof + t_stat * t_stat), dof)


def correlation_p_value(correlation: Column, pair_count: Column) -> Column:
    """Return the two-sided p-value for the null hypothesis of zero correlation (equivalently, zero slope)."""
    return _two_sided_p_value((1 - correlation) * (1 + correlation), pair_count - 2)


def zero_if_constant(
    dispersion_fn: Callable[[Column], Column], value: Column
) -> Column:
    """Compute a variance or standard deviation that is exactly 0 for a constant column.

    Merging partial aggregates can otherwise leave a small floating-point error.
    """
    return dispersion_fn(value) * flag(F.min(value) < F.max(value))


def _sum_squared_deviations(value: Column) -> Column:
    """Return the sum of squared deviations from the mean."""
    return zero_if_constant(F.var_pop, value) * F.count(value)


def _pad_groups(df: DataFrame, keys: Iterable[Sequence], key_schema: str) -> DataFrame:
    """Add a null placeholder row per key, so that groups with no data still appear in the result."""
    return df.unionByName(
        create_literal_df(df.sparkSession, keys, key_schema), allowMissingColumns=True
    )


def t_tests(
    df: DataFrame, in_first_group: Column, measures: Sequence[str]
) -> DataFrame:
    """Run a two-sided pooled-variance t-test per measure, comparing rows where `in_first_group` is true and false."""
    numeric_df = df.select(
        in_first_group.alias("first"),
        *(F.col(name).cast("double") for name in measures),
    )
    first_sample = F.when(F.col("first"), F.col("value"))
    second_sample = F.when(~F.col("first"), F.col("value"))
    moments_df = (
        _pad_groups(
            numeric_df.unpivot("first", list(measures), "measure", "value"),
            zip(measures),
            "measure string",
        )
        .groupBy("measure")
        .agg(
            F.count(first_sample).alias("first_count"),
            F.count(second_sample).alias("second_count"),
            F.avg(first_sample).alias("first_mean"),
            F.avg(second_sample).alias("second_mean"),
            (F.avg(first_sample) - F.avg(second_sample)).alias("difference"),
            (
                _sum_squared_deviations(first_sample)
                + _sum_squared_deviations(second_sample)
            ).alias("spread"),
        )
    )
    dof = F.col("first_count") + F.col("second_count") - 2
    variance = ratio("spread", dof) * (
        ratio(F.lit(1), "first_count") + ratio(F.lit(1), "second_count")
    )
    return (
        moments_df.withColumn("t_statistic", ratio("difference", F.sqrt(variance)))
        .withColumn("p_value", t_p_value(F.col("t_statistic"), dof))
        .withColumn("significant", flag(F.col("p_value") < SIGNIFICANCE_LEVEL))
        .drop("spread")
    )


def _regression_aggregates() -> list[Column]:
    """Build aggregates over non-null (x, y) pairs: count, least-squares slope and intercept, and Pearson correlation."""
    x, y = F.col("x"), F.col("y")
    co_moment = F.covar_pop(x, y) * F.count(x)
    slope = ratio(co_moment, _sum_squared_deviations(x))
    return [
        F.count(x).alias("pair_count"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        clip(
            ratio(
                co_moment,
                F.sqrt(_sum_squared_deviations(x) * _sum_squared_deviations(y)),
            ),
            -1.0,
            1.0,
        ).alias("correlation"),
    ]


def _with_p_value(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "p_value", correlation_p_value(F.col("correlation"), F.col("pair_count"))
    )


def linear_trend(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Regress `y_col` on `x_col` and return one row with the least-squares fit, correlation and p-value."""
    pairs_df = df.select(
        F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y")
    ).dropna()
    return _with_p_value(pairs_df.agg(*_regression_aggregates()))


def _aggregate_by_null_pattern(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Group by null pattern and compute the row count, per-column moments and min/max, and per-pair product sums.

    Values are mean-centered first, so that a large offset does not cause precision loss in the sums.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    means = numeric_df.agg(*map(F.avg, columns)).first()
    aliases = [f"x{idx}" for idx in range(len(columns))]
    centered_df = numeric_df.select(
        *(F.col(name) - (mean or 0.0) for name, mean in zip(columns, means))
    ).toDF(*aliases)
    null_pattern = " || ".join(f"IF({x} IS NULL, '-', 'x')" for x in aliases)
    moments = (
        f"struct(sum({x}) AS sum, sum({x} * {x}) AS squares, min({x}) AS low, max({x}) AS high)"
        for x in aliases
    )
    products = (
        f"struct({a} AS a, {b} AS b, sum({aliases[a]} * {aliases[b]}) AS products)"
        for a, b in pairs
    )
    return centered_df.groupBy(F.expr(null_pattern)).agg(
        F.count("*").alias("rows"),
        F.expr(f"array({', '.join(moments)}) AS moments"),
        F.expr(f"array({', '.join(products)}) AS pairs"),
    )


def _pairwise_correlations(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the Pearson correlation for each pair of column indices, using rows where both values are non-null."""
    x = F.get("moments", "a")
    y = F.get("moments", "b")
    products = F.col("products")
    pair_stats_df = _aggregate_by_null_pattern(df, columns, pairs).select(
        "rows", "moments", F.inline("pairs")
    )
    complete_pairs_df = pair_stats_df.filter(products.isNotNull())

    def co_moment(products: Column, left: Column, right: Column) -> Column:
        return F.sum(products) - F.sum(left["sum"]) * F.sum(right["sum"]) / F.sum(
            "rows"
        )

    def sum_of_squares(moments: Column) -> Column:
        return co_moment(moments["squares"], moments, moments) * flag(
            F.min(moments["low"]) < F.max(moments["high"])
        )

    correlation = clip(
        ratio(co_moment(products, x, y), F.sqrt(sum_of_squares(x) * sum_of_squares(y))),
        -1.0,
        1.0,
    )
    grouped_pairs = _pad_groups(complete_pairs_df, pairs, "a int, b int").groupBy(
        F.get(F.lit(list(columns)), "a").alias("variable_a"),
        F.get(F.lit(list(columns)), "b").alias("variable_b"),
    )
    return grouped_pairs.agg(
        total("rows").alias("pair_count"), correlation.alias("correlation")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix in long format. Only the upper triangle is computed, then mirrored."""
    triangle_df = _pairwise_correlations(
        df, columns, list(combinations_with_replacement(range(len(columns)), 2))
    )
    a = F.col("variable_a")
    b = F.col("variable_b")
    coefficient = F.col("correlation")
    symmetric_pairs = F.array_distinct(
        F.array(F.struct(a, b), F.struct(b.alias("variable_a"), a.alias("variable_b")))
    )
    exact_diagonal = F.when(a == b, F.round(coefficient)).otherwise(coefficient)
    return triangle_df.withColumn("correlation", exact_diagonal).select(
        F.inline(symmetric_pairs), "pair_count", "correlation"
    )


def point_biserial(
    df: DataFrame, target_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute each measure's point-biserial correlation with a binary (0/1) target, and its p-value."""
    corr_df = _pairwise_correlations(
        df,
        [*measures, target_col],
        [(idx, len(measures)) for idx in range(len(measures))],
    )
    return _with_p_value(
        corr_df.withColumnRenamed("variable_a", "measure").drop("variable_b")
    )


def top_correlated_features(
    df: DataFrame, target_col: str, measures: Sequence[str], k: int
) -> DataFrame:
    """Return the top k measures by absolute correlation with the target, with their rank in `position`."""
    valid_df = point_biserial(df, target_col, measures).filter(
        "pair_count >= 3 AND correlation IS NOT NULL"
    )
    return top_k_rows(valid_df, [F.abs("correlation").desc(), "measure"], k, "position")
