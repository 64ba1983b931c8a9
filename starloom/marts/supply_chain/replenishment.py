"""Replenishment plan: combines demand, inventory and supplier offers into one recommended action per product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import classify
from starloom.functions.numbers import total
from starloom.marts.supply_chain import demand, stock, suppliers
from starloom.operators.dimensions import get_distinct_members
from starloom.plans.warehouse import Warehouse
from starloom.runtime import map_concurrently

FORECAST_COLUMN = f"forecast_{demand.FORECAST_DAYS}_days"


def build_replenishment_plan(
    order_lines: DataFrame, inventory: DataFrame, offers: DataFrame
) -> DataFrame:
    """Build one row per product in sales or inventory. A critical alert triggers restocking, even for slow movers."""
    metric_dfs = [
        demand.movement(order_lines).select("product_id", "movement"),
        demand.forecast_product_demand(order_lines).select(
            "product_id", FORECAST_COLUMN
        ),
        stock.compute_reorder_points(order_lines, offers, inventory).select(
            "product_id", "final_point", "advice"
        ),
        stock.aggregate_product_shortages(inventory),
        suppliers.get_fastest_offers(offers),
    ]
    products = get_distinct_members(
        order_lines.select("product_id"), inventory.select("product_id")
    )
    product_metrics = reduce(
        lambda acc, df: acc.join(df, "product_id", "left"), metric_dfs, products
    )
    action_rules = [
        (F.col("critical_alerts") > 0, "restock now"),
        (F.col("movement") == "Slow Moving", "reduce orders"),
    ]
    return product_metrics.fillna(0, ["shortfall", "critical_alerts"]).withColumn(
        "action", classify(action_rules, "none")
    )


def write_replenishment_plan(
    order_lines: DataFrame,
    inventory: DataFrame,
    offers: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Overwrite the replenishment plan table and its related reports, and return the plan."""
    plan_df = warehouse.replace(
        "replenishment_plan", build_replenishment_plan(order_lines, inventory, offers)
    )
    slow_suppliers = suppliers.build_supplier_scorecard(offers).filter(
        F.col("avg_quoted_days") > suppliers.HIGH_RISK_LEAD_DAYS
    )
    reports = {
        "movement_classes": plan_df.dropna(subset="movement")
        .groupBy("movement")
        .agg(F.count("*").alias("products")),
        "stock_alert_rate": stock.compute_alert_rate(inventory),
        "total_forecast": plan_df.agg(total(FORECAST_COLUMN).alias(FORECAST_COLUMN)),
        "slow_suppliers": slow_suppliers.select(
            "supplier_id", "products_supplied", "avg_quoted_days"
        ),
    }
    map_concurrently(
        warehouse.spark, lambda name: warehouse.report(name, reports[name]), reports
    )
    return plan_df
