"""Product demand metrics computed from order lines. Null quantities and amounts are treated as 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.forecasting import linear
from starloom.functions.bands import classify
from starloom.functions.dates import period_end
from starloom.functions.numbers import MONEY_TOTAL_TYPE, ratio, total
from starloom.operators.cleaning import filter_trailing_period
from starloom.operators.joins import global_aggregate
from starloom.operators.series import fill_gaps, resample
from starloom.runtime import checkpoint

FORECAST_DAYS = 30
MOVEMENT_MONTHS = 3
# Products within this many standard deviations of the mean demand are classified as "Moderate".
MOVEMENT_TOLERANCE = 0.25


def _demand_aggregates() -> dict[str, Column]:
    return {
        "sale_count": F.count("*"),
        "units": total("quantity"),
        "revenue": total("sales_amount").cast(MONEY_TOTAL_TYPE),
    }


def aggregate_daily_units(order_lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sum units sold per non-null key and `sale_date`. Days without order lines are omitted."""
    sale_date = F.col("order_time").cast("date").alias("sale_date")
    return (
        order_lines.dropna(subset=[*key_cols, "order_time"])
        .groupBy(*key_cols, sale_date)
        .agg(total("quantity").alias("units"))
    )


def build_demand_series(order_lines: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Aggregate sales by product, grain and period. Years are gap-filled; weeks and months without sales are omitted."""
    valid_lines = order_lines.dropna(subset=["product_id", "order_time"])
    series = resample(
        valid_lines,
        ["product_id"],
        "order_time",
        grains,
        _demand_aggregates(),
        label=period_end,
    )
    if "year" in grains:
        series = fill_gaps(
            series,
            ["product_id", "grain"],
            "period",
            F.when(F.col("grain") == "year", 12),
        )
    return series.withColumnRenamed("period", "period_end").withColumn(
        "revenue_per_unit", ratio("revenue", "units")
    )


def forecast_product_demand(
    order_lines: DataFrame, days: int = FORECAST_DAYS
) -> DataFrame:
    """Fit a linear demand model per product and return its total forecast for the next `days` days."""
    return linear.forecast(
        aggregate_daily_units(order_lines, ["product_id"]),
        ["product_id"],
        "sale_date",
        "units",
        days,
    ).select(
        "product_id",
        F.col("observations").alias("selling_days"),
        F.col("mean").alias("avg_daily_demand"),
        F.col("forecast_total").alias(f"forecast_{days}_days"),
        "r_squared",
    )


def movement(order_lines: DataFrame, months: int = MOVEMENT_MONTHS) -> DataFrame:
    """Classify products by recent units sold, using the mean and standard deviation across recently sold products."""
    recent_lines = filter_trailing_period(
        order_lines, "order_time", lambda max_date: F.add_months(max_date, -months)
    )
    agg_exprs = (expr.alias(name) for name, expr in _demand_aggregates().items())
    product_demand = checkpoint(
        recent_lines.dropna(subset="product_id").groupBy("product_id").agg(*agg_exprs)
    )

    # Compute the variance from exact sums: the thresholds are truncated, so a rounding error could shift them by one.
    units = F.col("units").cast("decimal(18,0)")
    count = F.count("*")
    variance = ratio(
        count * F.sum(units * units) - F.sum(units) * F.sum(units),
        count.cast("double") * (count - 1),
    )
    mean = ratio(F.sum(units), count)
    margin = MOVEMENT_TOLERANCE * F.sqrt(F.coalesce(variance, F.lit(0.0)))
    thresholds = global_aggregate(
        product_demand,
        F.struct((mean + margin).alias("fast"), (mean - margin).alias("slow")),
    )
    fast_threshold = thresholds["fast"].cast("bigint")
    slow_threshold = thresholds["slow"].cast("bigint")
    movement_class = classify(
        [
            (F.col("units") > fast_threshold, "Fast Moving"),
            (F.col("units") >= slow_threshold, "Moderate"),
        ],
        "Slow Moving",
    )
    return product_demand.withColumns(
        {
            "fast_threshold": fast_threshold,
            "slow_threshold": slow_threshold,
            "movement": movement_class,
        }
    )
