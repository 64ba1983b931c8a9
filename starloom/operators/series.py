"""Operators for time series in long format, with one row per key and period.

Facts are always aggregated by period first, so the size of a window partition is bounded by the number of
calendar periods, regardless of how many fact rows the key has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.bands import map_values
from starloom.functions.dates import period_start
from starloom.functions.numbers import percent, total

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def resample(
    df: DataFrame,
    key_cols: Sequence[str],
    timestamp_col: str,
    grains: Sequence[str],
    measures: Mapping[str, Column],
    label: Callable[[str, str], Column] = period_start,
) -> DataFrame:
    """Aggregate to several time grains in one pass, returning a row per key, `grain` and `period` with data."""
    periods = F.array(
        [
            F.struct(
                F.lit(grain).alias("grain"), label(timestamp_col, grain).alias("period")
            )
            for grain in grains
        ]
    )
    return (
        df.select("*", F.inline(periods))
        .groupBy(*key_cols, "grain", "period")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def fill_gaps(
    df: DataFrame, key_cols: Sequence[str], period_col: str, months_per_step: Column
) -> DataFrame:
    """Insert rows for the missing periods within each key's series, filling all other columns with 0.

    Periods are dates spaced `months_per_step` months apart. No rows are inserted where the step is null.
    """
    next_period = F.lead(period_col).over(
        Window.partitionBy(*key_cols).orderBy(period_col)
    )
    num_steps = F.coalesce(
        F.round(F.months_between(next_period, period_col) / months_per_step).cast(
            "int"
        ),
        F.lit(1),
    )
    exploded_df = df.withColumn("_steps", num_steps).withColumn(
        "_step", F.expr("explode(sequence(0, _steps - 1))")
    )
    is_inserted = F.col("_step") > 0
    fill_values = {
        name: F.lit(0) for name in df.columns if name not in (*key_cols, period_col)
    }
    fill_values[period_col] = F.add_months(period_col, F.col("_step") * months_per_step)
    filled_cols = {
        name: F.when(is_inserted, value).otherwise(F.col(name))
        for name, value in fill_values.items()
    }
    return exploded_df.withColumns(filled_cols).select(*df.columns)


def monthly_totals(
    df: DataFrame, key_cols: Sequence[str], timestamp_col: str, amount_col: str
) -> DataFrame:
    """Sum `amount_col` as `value` per key and `month` (the first day of the month)."""
    dated_df = df.dropna(subset=timestamp_col)
    return dated_df.groupBy(
        *key_cols, period_start(timestamp_col, "month").alias("month")
    ).agg(total(amount_col).alias("value"))


def _with_growth_pct(
    df: DataFrame, value_col: str, previous_value: Column
) -> DataFrame:
    lagged_df = df.withColumn("previous", previous_value)
    return lagged_df.withColumn(
        "growth_pct", percent(F.col(value_col) - F.col("previous"), "previous")
    )


def with_period_growth(
    df: DataFrame, key_cols: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Add `previous` and `growth_pct` relative to the preceding row, even across missing periods."""
    return _with_growth_pct(
        df,
        value_col,
        F.lag(value_col).over(Window.partitionBy(*key_cols).orderBy(period_col)),
    )


def with_calendar_growth(
    resampled_df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `previous` and `growth_pct` relative to the prior calendar period, or null if that period is missing."""
    window = Window.partitionBy(*key_cols, "grain").orderBy("period")
    is_consecutive = F.add_months(
        F.lag("period").over(window), map_values("grain", MONTHS_PER_PERIOD)
    ) == F.col("period")
    return _with_growth_pct(
        resampled_df, value_col, F.when(is_consecutive, F.lag(value_col).over(window))
    )


def with_moving_averages(
    df: DataFrame,
    key_cols: Sequence[str],
    period_col: str,
    value_col: str,
    spans: Sequence[int],
) -> DataFrame:
    """Add a trailing average `avg_<n>` over up to n rows for each span, and the row's zero-based `position`."""
    window = Window.partitionBy(*key_cols).orderBy(period_col)
    averages = {
        f"avg_{span}": F.avg(value_col).over(window.rowsBetween(1 - span, 0))
        for span in spans
    }
    return df.withColumns({"position": F.row_number().over(window) - 1, **averages})
