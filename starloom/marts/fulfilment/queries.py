"""Entry points of the fulfilment mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import MONEY_TOTAL_TYPE, flag, total
from starloom.marts.fulfilment import views
from starloom.marts.fulfilment.tables import (
    FulfilmentMart,
    fulfilment_pct,
    with_cycle_times,
)
from starloom.operators import quality
from starloom.operators.joins import prepare_for_skew_join, drill_across
from starloom.operators.ordering import top_k_rows
from starloom.runtime import checkpoint

LINE_KPI_COLUMNS = ("total_shipment_lines", "avg_fulfilment_pct")


def _select_delivery_analytics(mart: FulfilmentMart, *columns: str) -> DataFrame:
    """Build a column-pruned `delivery_analytics`, checkpointed so mean imputation does not compute the orders twice."""
    required_columns = ("order_date", "delivery_date", "processing_days", *columns)
    return with_cycle_times(checkpoint(mart.order_progress.select(*required_columns)))


def fulfilment_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the sources, load and check the star schema, publish its views, and return each order's measures."""
    return (
        FulfilmentMart.stored(spark, source_dir)
        .load()
        .delivery_analytics.select(
            "order_number",
            "buyer_id",
            "order_date",
            "order_value",
            "shipment_number",
            "carrier",
            "processing_days",
            "delivery_days",
            "cycle_days",
            "on_time",
            "delay_reason",
            "fulfilment_pct",
        )
    )


def fulfilment_source_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing, malformed, orphaned and duplicate values in the raw orders, shipments and buyers."""
    return FulfilmentMart.stored(spark, source_dir).build(
        ["source_checks", "source_check_totals"]
    )[0]


def fulfilment_warehouse_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order tables, then check them for orphaned rows, invalid values and mismatched totals."""
    mart = FulfilmentMart.stored(spark, source_dir)
    mart.build(["dim_customer", "fact_orders"])
    return mart.order_checks


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each billing header total with its lines, and report whether the grand totals match."""

    def cast_amount(column: str) -> Column:
        return F.coalesce(F.col(column).try_cast(MONEY_TOTAL_TYPE), F.lit(0)).alias(
            "amount"
        )

    mart = FulfilmentMart.over(spark, source_dir)
    headers = mart.sources["orders"].select(
        F.col("o_orderkey").alias("order_key"), cast_amount("o_totalprice")
    )
    lines = mart.sources["lineitem"].select(
        F.col("l_orderkey").alias("order_key"), cast_amount("l_extendedprice")
    )
    warehouse = mart.outputs()
    reconciliation = warehouse.replace(
        "order_reconciliation", quality.reconcile(headers, lines, "order_key", "amount")
    )
    grand_total_check = quality.check_aggregates(
        reconciliation, {"grand_totals_differ": flag(F.abs(total("difference")) >= 1)}
    )
    warehouse.report(
        "order_reconciliation_check", quality.quality_report(grand_total_check)
    )
    return reconciliation


def carrier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shipment volume, on-time rate and delivery time by carrier and shipping type."""
    return FulfilmentMart.over(spark, source_dir).read(views.CARRIER_SCORECARD)


def carrier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivery metrics by carrier, aggregated across shipping types."""
    return FulfilmentMart.over(spark, source_dir).read(views.CARRIER_PERFORMANCE)


def monthly_delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivery times by shipment month, carrier and shipping type."""
    return FulfilmentMart.over(spark, source_dir).read(views.MONTHLY_DELIVERY_TIMES)


def shipment_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shipment volume by carrier, shipping type and priority."""
    return FulfilmentMart.over(spark, source_dir).read(views.SHIPMENT_VOLUME)


def shipment_line_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join shipped lines to delivery lines on delivery number and product, and compute the delivered value."""
    return FulfilmentMart.over(spark, source_dir).fact_shipment_lines


def shipment_line_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the matched shipment lines with their carrier and customer, for delivery drill-down."""
    mart = FulfilmentMart.over(spark, source_dir)
    return mart.read(
        views.SHIPMENT_LINE_DETAILS,
        delivery_analytics=prepare_for_skew_join(mart.order_progress),
    )


def order_line_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order lines with their order and customer, for order drill-down."""
    mart = FulfilmentMart.over(spark, source_dir)
    orders = _select_delivery_analytics(
        mart, "order_number", "order_status", "buyer_id"
    )
    return mart.read(views.ORDER_LINE_DETAILS, delivery_analytics=orders)


def material_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare ordered, shipped and delivered quantities per product."""
    return FulfilmentMart.over(spark, source_dir).read(views.PRODUCT_FULFILMENT)


def ordered_versus_shipped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare ordered and shipped quantities per order, including unshipped orders and orphaned shipments."""
    mart = FulfilmentMart.over(spark, source_dir)
    ordered_totals = mart.order_totals.select("order_number", "ordered_quantity")
    return drill_across(
        [ordered_totals, mart.shipped_totals], ["order_number"]
    ).withColumn("fulfilment_pct", fulfilment_pct())


def order_fulfilment_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's fulfilment rate with its customer details."""
    return FulfilmentMart.over(spark, source_dir).read(views.FULFILMENT_RATES)


def order_processing_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days from order date to first shipment for each order."""
    mart = FulfilmentMart.over(spark, source_dir)
    orders = _select_delivery_analytics(
        mart, "order_number", "buyer_id", "order_status", "order_value"
    )
    return mart.read(views.ORDER_PROCESSING_TIMES, delivery_analytics=orders)


def fulfilment_cycle_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each order's cycle time into processing and delivery time."""
    mart = FulfilmentMart.over(spark, source_dir)
    orders = _select_delivery_analytics(
        mart,
        "order_number",
        "buyer_id",
        "carrier",
        "shipping_type",
        "delivery_days",
        "order_value",
    )
    return mart.read(views.CYCLE_TIMES, delivery_analytics=orders)


def order_value_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order count, order value and units by buyer."""
    return FulfilmentMart.over(spark, source_dir).read(views.ORDER_VALUE_BY_CUSTOMER)


def top_customers_by_order_value(
    spark: SparkSession, source_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` buyers by total order value."""
    buyer_totals = order_value_by_customer(spark, source_dir).dropna(subset="buyer_id")
    return top_k_rows(
        buyer_totals, [F.desc("total_order_value"), "buyer_id"], k, "sort_position"
    )


def delivery_delay_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate undelivered orders by carrier, shipping type, priority and month."""
    return FulfilmentMart.over(spark, source_dir).read(views.DELAY_ANALYSIS)


def delivery_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by shipment status: delivered, in transit, planned, returned, other and unshipped."""
    return FulfilmentMart.over(spark, source_dir).read(views.DELIVERY_PROGRESS)


def monthly_order_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count, order value, processing time and status counts by month."""
    mart = FulfilmentMart.over(spark, source_dir)
    return mart.read(
        views.MONTHLY_ORDER_TREND,
        delivery_analytics=_select_delivery_analytics(
            mart, "order_value", "order_status"
        ),
    )


def _refresh_kpis(mart: FulfilmentMart) -> DataFrame:
    shipment_columns = ["shipment_number", "carrier", "on_time", "delivery_days"]
    orders = _select_delivery_analytics(
        mart,
        "buyer_id",
        "line_count",
        "order_value",
        "fulfilment_pct",
        *shipment_columns,
    )
    kpis = mart.read(
        views.KPI_SUMMARY,
        delivery_analytics=orders,
        fact_order_lines=mart.sources["order_lines"],
    )
    return mart.outputs().replace("kpi_summary", kpis)


def fulfilment_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the single-row KPI summary table and return the order and shipment KPIs."""
    return _refresh_kpis(FulfilmentMart.over(spark, source_dir)).drop(*LINE_KPI_COLUMNS)


def fulfilment_line_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the KPI summary table and return the shipment line count and mean fulfilment rate."""
    return _refresh_kpis(FulfilmentMart.over(spark, source_dir)).select(
        *LINE_KPI_COLUMNS
    )
