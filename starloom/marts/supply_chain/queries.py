"""Entry points of the supply-chain mart.

The planning reports read raw sales and inventory snapshots; only the warehouse fact tables deduplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.forecasting import linear
from starloom.marts.supply_chain import demand, replenishment, stock, suppliers
from starloom.marts.supply_chain.demand import FORECAST_DAYS
from starloom.marts.supply_chain.tables import InventoryMart, SupplyChainMart
from starloom.ml.clustering import build_elbow_table, fit_clusterings
from starloom.operators.distributions import box_stats
from starloom.operators.series import with_moving_averages
from starloom.runtime import checkpoint, run_concurrently
from starloom.sources.tables import Sources


def supply_chain_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the dimensions, sales fact table and summary tables, and return the fact table."""
    return SupplyChainMart.stored(spark, source_dir).load().fact_sales.drop("sale_year")


def inventory_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the dimensions, supplier bridge and inventory fact table with stockout days, and return the fact table."""
    return (
        InventoryMart.stored(spark, source_dir).load().fact_inventory.drop("count_year")
    )


def replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the replenishment plan with each product's action, shortfall and fastest supplier."""
    mart = SupplyChainMart.over(spark, source_dir)
    mart.sources.require(*mart.source_names)
    offers = mart.sources.distinct("supplier_offers")
    return replenishment.write_replenishment_plan(
        mart.sources["order_lines"], mart.sources["inventory"], offers, mart.outputs()
    )


def product_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products as fast, moderate or slow moving, and report the product count per class."""
    mart = SupplyChainMart.over(spark, source_dir)
    movement_df = demand.movement(mart.sources["order_lines"])
    mart.outputs().report(
        "movement_classes",
        movement_df.groupBy("movement").agg(F.count("*").alias("products")),
    )
    return movement_df


def product_demand_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample each product's sales into weekly, monthly and yearly series."""
    return demand.build_demand_series(
        Sources(spark, source_dir)["order_lines"], ["week", "month", "year"]
    )


def demand_moving_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute moving averages of each product's demand over its last 7 and 30 selling days."""
    daily_units = demand.aggregate_daily_units(
        Sources(spark, source_dir)["order_lines"], ["product_id"]
    )
    moving_averages = with_moving_averages(
        daily_units, ["product_id"], "sale_date", "units", spans=(7, 30)
    )
    return moving_averages.withColumnRenamed("position", "day_number")


def demand_forecast_total(
    spark: SparkSession, source_dir: str, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast total daily demand with a linear model, including its coefficients and fit metrics on every row."""
    daily_units = demand.aggregate_daily_units(
        Sources(spark, source_dir)["order_lines"], []
    )
    model_df = linear.forecast(daily_units, [], "sale_date", "units", days)
    coefficient_cols = ["intercept", "slope_position", "slope_weekday", "slope_month"]
    exploded_forecast = F.inline("forecast").alias("forecast_date", "predicted_units")
    return model_df.select(
        exploded_forecast, *coefficient_cols, "mae", "rmse", "r_squared"
    )


def demand_forecast_by_product(
    spark: SparkSession, source_dir: str, days: int = FORECAST_DAYS
) -> DataFrame:
    """Fit a linear demand model per product and return its total forecast."""
    return demand.forecast_product_demand(
        Sources(spark, source_dir)["order_lines"], days
    )


def restock_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inventory snapshots below their reorder level, and report the overall alert rate."""
    mart = SupplyChainMart.over(spark, source_dir)
    mart.outputs().report(
        "stock_alert_rate", stock.compute_alert_rate(mart.sources["inventory"])
    )
    return stock.get_restock_alerts(mart.sources["inventory"])


def stock_alert_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the percentage of inventory snapshots with low or critical stock."""
    return stock.compute_alert_rate(Sources(spark, source_dir)["inventory"])


def reorder_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend a reorder point for each recently sold product."""
    sources = Sources(spark, source_dir)
    return stock.compute_reorder_points(
        sources["order_lines"],
        sources.distinct("supplier_offers"),
        sources["inventory"],
    )


def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's inventory turnover as units sold divided by average stock."""
    sources = Sources(spark, source_dir)
    return stock.compute_inventory_turnover(
        sources["order_lines"], sources["inventory"]
    )


def stock_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) for each product's stock levels."""
    stats_df = box_stats(
        Sources(spark, source_dir)["inventory"], ["product_id"], "stock_level"
    )
    return stats_df.withColumnsRenamed(
        {"q1": "stock_q1", "median": "stock_median", "q3": "stock_q3"}
    )


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate each supplier on quoted lead time and delivery consistency."""
    return SupplyChainMart.over(spark, source_dir).supplier_performance


def faster_supplier_alternatives(
    spark: SparkSession, source_dir: str, k: int = 15
) -> DataFrame:
    """Return the top k alternative supplier offers by lead time saved."""
    return suppliers.find_faster_alternatives(
        Sources(spark, source_dir).distinct("supplier_offers"), k
    )


def supplier_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster offers into fast, standard and slow; report cluster profiles and the elbow table for k = 2 to 6."""
    mart = SupplyChainMart.over(spark, source_dir)
    features_df = checkpoint(
        suppliers.with_cluster_features(mart.sources.distinct("supplier_offers"))
    )
    clusterings = fit_clusterings(features_df, suppliers.CLUSTER_FEATURES, range(2, 7))
    labelled_df = suppliers.with_cluster_label(
        features_df, clusterings[len(suppliers.CLUSTER_LABELS)]
    )
    warehouse = mart.outputs()
    run_concurrently(
        spark,
        lambda: warehouse.report(
            "supplier_cluster_costs", build_elbow_table(spark, clusterings)
        ),
        lambda: warehouse.report(
            "supplier_cluster_profile", suppliers.summarize_clusters(labelled_df)
        ),
    )
    return labelled_df
