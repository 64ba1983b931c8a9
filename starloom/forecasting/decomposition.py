"""Classical additive decomposition of monthly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.operators.series import fill_gaps


def decompose(monthly_df: DataFrame, key_cols: Sequence[str], period: int) -> DataFrame:
    """Decompose each key's (month, value) series into `trend`, `seasonal` and `residual`; missing months count as 0.

    The trend is a centred moving average over one period, null where the window extends beyond the series. The
    seasonal component is the mean detrended value of each phase, centred to sum to zero over a period.
    Series shorter than two periods are dropped.
    """
    ordered_window = Window.partitionBy(*key_cols).orderBy("month")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = F.col("value").cast("double")
    radius = period // 2

    def weight(offset: int) -> float:
        is_half_weight = period % 2 == 0 and abs(offset) == radius
        return (0.5 if is_half_weight else 1.0) / period

    trend = sum(
        F.lag(value, offset).over(ordered_window) * weight(offset)
        for offset in range(-radius, radius + 1)
    )
    trend_df = fill_gaps(monthly_df, key_cols, "month", F.lit(1)).withColumn(
        "trend", trend
    )

    phase = month_index("month") % period
    detrended = value - F.col("trend")
    phase_means = [
        F.avg(F.when(phase == i, detrended)).over(full_window) for i in range(period)
    ]
    seasonal = F.get(F.array(phase_means), phase) - sum(phase_means) / period
    return (
        trend_df.withColumns(
            {"seasonal": seasonal, "_months": F.count("*").over(full_window)}
        )
        .filter(F.col("_months") >= 2 * period)
        .withColumn("residual", detrended - F.col("seasonal"))
        .drop("_months")
    )
