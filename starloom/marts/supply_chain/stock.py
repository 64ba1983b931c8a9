"""Inventory metrics: restock alerts, reorder points and turnover."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.bands import classify
from starloom.functions.numbers import (
    MONEY_TYPE,
    percent,
    ratio,
    rounded_quotient,
    total,
)
from starloom.operators.cleaning import filter_trailing_period
from starloom.operators.joins import (
    join_lookup,
    global_aggregate,
    with_group_aggregates,
)

INVENTORY_KEY = ("product_id", "store_id", "warehouse_id")
DEMAND_LOOKBACK_DAYS = 90
SAFETY_STOCK_RATIO = Decimal("0.10")
# Keep the current reorder level if the recommendation is within this many units of it.
REORDER_LEVEL_TOLERANCE = 10


def _is_low_stock() -> Column:
    return F.col("stock_level") < F.col("reorder_level")


def _is_critical_stock() -> Column:
    return F.col("stock_level") < F.col("reorder_level") / 2


def shortfall() -> Column:
    """Return the reorder level minus the stock level, floored at 0, or null if either is null."""
    deficit = F.col("reorder_level").cast("bigint") - F.col("stock_level")
    return F.when(deficit < 0, 0).otherwise(deficit)


def with_stockout_days(inventory: DataFrame) -> DataFrame:
    """Add `stockout_days`: the days from an out-of-stock snapshot to the next snapshot date for its inventory key.

    Falls back to the latest snapshot date overall if the key has no later snapshot. The value is 0 when in stock, and
    null if the stock level or date is null. The window runs over distinct dates, so each partition has at most one
    row per calendar day.
    """
    snapshot_date = F.col("last_updated")
    next_date = F.lead(snapshot_date).over(
        Window.partitionBy(*INVENTORY_KEY).orderBy(snapshot_date)
    )
    next_date_lookup = (
        inventory.select(*INVENTORY_KEY, snapshot_date)
        .dropna()
        .distinct()
        .withColumn("next_count", next_date)
    )
    stockout_end = F.coalesce(
        "next_count", global_aggregate(inventory, F.max(snapshot_date))
    )
    stockout_days = F.when(F.col("stock_level") > 0, 0).when(
        F.col("stock_level") <= 0, F.datediff(stockout_end, snapshot_date)
    )
    joined_df = join_lookup(
        inventory, next_date_lookup, [*INVENTORY_KEY, "last_updated"]
    )
    return joined_df.select(
        *inventory.columns,
        F.when(snapshot_date.isNotNull(), stockout_days).alias("stockout_days"),
    )


def aggregate_product_shortages(inventory: DataFrame) -> DataFrame:
    """Return the total shortfall and critical alert count for each product in the inventory."""
    return inventory.groupBy("product_id").agg(
        total(shortfall()).alias("shortfall"),
        F.count_if(_is_low_stock() & _is_critical_stock()).alias("critical_alerts"),
    )


def get_restock_alerts(inventory: DataFrame) -> DataFrame:
    """Return the inventory snapshots below their reorder level, with per-product alert counts by severity."""
    alerts = inventory.filter(_is_low_stock()).select(
        "product_id",
        "store_id",
        "warehouse_id",
        "last_updated",
        "stock_level",
        "reorder_level",
        shortfall().alias("reorder_quantity"),
        F.when(_is_critical_stock(), "Critical")
        .otherwise("Low Stock")
        .alias("stock_status"),
    )
    alert_counts = {
        "product_critical_alerts": F.count_if(_is_critical_stock()),
        "product_low_alerts": F.count_if(~_is_critical_stock()),
    }
    return with_group_aggregates(alerts, ["product_id"], alert_counts)


def compute_alert_rate(inventory: DataFrame) -> DataFrame:
    """Return a single row with the count and percentage of inventory snapshots below their reorder level."""
    return inventory.agg(
        F.count("*").alias("records"),
        F.count_if(_is_low_stock()).alias("alerts"),
        F.count_if(_is_low_stock() & _is_critical_stock()).alias("critical_alerts"),
        percent(F.count_if(_is_low_stock()), F.count("*")).alias("alert_pct"),
    )


def _sum_and_count(df: DataFrame, value_col: str, prefix: str) -> DataFrame:
    """Return a column's sum and count per product, so that rounding can be applied to the exact mean."""
    return df.groupBy("product_id").agg(
        F.sum(value_col).alias(f"{prefix}_sum"),
        F.count(value_col).alias(f"{prefix}_count"),
    )


def compute_reorder_points(
    order_lines: DataFrame,
    offers: DataFrame,
    inventory: DataFrame,
    days: int = DEMAND_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute reorder points (recent daily demand * mean lead time + safety stock) and compare to current levels."""
    recent_lines = filter_trailing_period(
        order_lines, "order_time", lambda max_date: F.date_sub(max_date, days)
    )
    daily_demand = (
        rounded_quotient(total("quantity"), F.lit(days), 2)
        .cast(MONEY_TYPE)
        .alias("daily_demand")
    )
    product_demand = (
        recent_lines.dropna(subset="product_id").groupBy("product_id").agg(daily_demand)
    )
    adjustment = F.col("adjustment")
    advice_rules = [
        (adjustment > REORDER_LEVEL_TOLERANCE, "raise"),
        (adjustment < -REORDER_LEVEL_TOLERANCE, "lower"),
        (adjustment.isNotNull(), "keep"),
    ]
    return (
        product_demand.join(
            _sum_and_count(offers, "lead_time_days", "lead"), "product_id", "left"
        )
        .join(_sum_and_count(inventory, "reorder_level", "level"), "product_id", "left")
        .withColumn("avg_lead_days", ratio("lead_sum", "lead_count"))
        .withColumn("current_level", ratio("level_sum", "level_count"))
        .withColumn(
            "reorder_point",
            rounded_quotient(F.expr("daily_demand * lead_sum"), "lead_count"),
        )
        .withColumn(
            "safety_stock",
            F.bround(F.col("reorder_point") * SAFETY_STOCK_RATIO).cast("bigint"),
        )
        .withColumn("final_point", F.expr("reorder_point + safety_stock"))
        .withColumn(
            "adjustment",
            rounded_quotient(
                F.expr("final_point * level_count - level_sum"), "level_count"
            ),
        )
        .withColumn("advice", classify(advice_rules))
        .drop("lead_sum", "lead_count", "level_sum", "level_count")
    )


def compute_inventory_turnover(
    order_lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute units sold divided by average stock for products present in both sales and inventory."""
    units_sold_df = order_lines.groupBy("product_id").agg(
        total("quantity").alias("units_sold")
    )
    avg_stock_df = inventory.groupBy("product_id").agg(
        F.avg("stock_level").alias("avg_stock")
    )
    return units_sold_df.join(avg_stock_df, "product_id").withColumn(
        "turnover_ratio", ratio("units_sold", "avg_stock")
    )
