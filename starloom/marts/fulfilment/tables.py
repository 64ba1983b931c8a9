"""The fulfilment star schema.

An order's delivery metrics come from its first shipment, and the order's total shipped quantity is attributed to it.
"On time" means that this shipment has been delivered.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.numbers import MONEY_TYPE, flag, sum_array_field, percent
from starloom.functions.text import concat_non_null
from starloom.marts.buyers import get_earliest_records
from starloom.marts.fulfilment import checks, views
from starloom.operators.cleaning import impute_mean
from starloom.operators.dedup import deduplicate_by_key, first_per_key
from starloom.operators.dimensions import build_observed_calendar
from starloom.operators.quality import quality_report, summarize_quality_report
from starloom.plans.mart import Mart, report, table
from starloom.plans.view import get_module_views

DELIVERED = "Delivered"
DELAY_REASON = "In Transit / Not Yet Delivered"
MINUTES_PER_DAY = 1440


def fulfilment_pct(default: float = 100.0) -> Column:
    """Return shipped quantity as a percentage of ordered quantity.

    An undefined percentage falls back to `default`, which is 100 so that such orders do not lower the rate.
    """
    return F.coalesce(percent("shipped_quantity", "ordered_quantity"), F.lit(default))


def delivery_measure_columns() -> dict[str, Column]:
    """Return the delivery measure expressions. Unshipped orders get 0 delivery days and are not on time."""
    is_delivered = F.col("shipment_status") == DELIVERED
    delivery_days = F.coalesce(F.datediff("delivery_date", "shipment_date"), F.lit(0))
    return {
        "delivery_days": delivery_days,
        "delivery_minutes": delivery_days.cast("bigint") * MINUTES_PER_DAY,
        "on_time": flag(is_delivered),
        "delay_reason": F.when(is_delivered, None).otherwise(DELAY_REASON),
    }


class FulfilmentMart(Mart):
    """Data mart for orders, order lines, first shipments and deliveries."""

    name = "fulfilment"
    source_names = ("order_lines", "shipments", "buyers")
    views = get_module_views(views)

    @report
    def source_checks(self) -> DataFrame:
        """Data quality results for the source tables."""
        return checks.source_checks(
            self.sources["order_lines"],
            self.sources["shipments"],
            self.sources["buyers"],
        )

    @report
    def source_check_totals(self) -> DataFrame:
        """Counts of passed and failed source checks."""
        return summarize_quality_report(self.source_checks)

    @table
    def dim_customer(self) -> DataFrame:
        """One row per buyer."""
        customer_name = F.coalesce(
            concat_non_null("first_name", "last_name"), "reseller_name"
        ).alias("customer_name")
        buyers = get_earliest_records(self.sources["buyers"])
        return buyers.select(
            "buyer_id", customer_name, "buyer_type", "city", "country", "territory"
        )

    @table
    def dim_carrier(self) -> DataFrame:
        """One row per carrier name, with its first and last shipment dates."""
        date_range_aggs = [
            F.min("shipment_date").alias("first_used"),
            F.max("shipment_date").alias("last_used"),
        ]
        return (
            self.sources["shipments"]
            .dropna(subset="carrier")
            .groupBy("carrier")
            .agg(*date_range_aggs)
        )

    @table
    def dim_date(self) -> DataFrame:
        """One row per date with an order, a shipment or a delivery."""
        return build_observed_calendar(
            self.sources["order_lines"].select("order_time"),
            self.sources["shipments"].select("shipment_date", "delivery_date"),
        )

    @table
    def fact_order_lines(self) -> DataFrame:
        """One row per order line, with its value and denormalized order header columns."""
        quantity = F.coalesce("quantity", F.lit(0))
        price = F.coalesce("unit_price", F.lit(0)).cast(MONEY_TYPE)
        return self.sources.distinct("order_lines").select(
            "sale_id",
            "order_number",
            "line_number",
            "buyer_id",
            F.col("order_time").cast("date").alias("order_date"),
            "order_status",
            "due_date",
            "product_id",
            quantity.alias("quantity"),
            price.alias("unit_price"),
            (quantity * price).cast(MONEY_TYPE).alias("line_value"),
        )

    @cached_property
    def shipped_totals(self) -> DataFrame:
        """Total quantity across all shipments per order number, excluding orders with no shipped lines."""
        shipments = self.sources["shipments"].withColumn(
            "quantity", sum_array_field("shipped_lines", "shipped_quantity")
        )
        deduplicated = deduplicate_by_key(
            shipments.dropna(subset="order_number"), ["shipment_number"]
        )
        totals = deduplicated.groupBy("order_number").agg(
            F.sum("quantity").alias("shipped_quantity")
        )
        return totals.dropna(subset="shipped_quantity")

    @cached_property
    def order_totals(self) -> DataFrame:
        """Line totals per order. Header conflicts resolve to the earliest line (lowest `sale_id`)."""
        return self.fact_order_lines.groupBy("order_number").agg(
            *(
                F.min_by(column, "sale_id").alias(column)
                for column in ("buyer_id", "order_date", "order_status")
            ),
            F.count("*").alias("line_count"),
            F.sum("line_value").alias("order_value"),
            F.sum("quantity").alias("ordered_quantity"),
        )

    @table
    def fact_orders(self) -> DataFrame:
        """One row per order, with ordered and shipped totals."""
        orders = self.order_totals.join(self.shipped_totals, "order_number", "left")
        return orders.withColumns(
            {
                "order_date_key": date_key("order_date"),
                "fulfilment_pct": fulfilment_pct(),
            }
        )

    @cached_property
    def _earliest_shipments(self) -> DataFrame:
        shipments = self.sources["shipments"].dropna(subset="order_number")
        return first_per_key(
            shipments,
            ["order_number"],
            [F.asc_nulls_last("shipment_date"), "shipment_number"],
        )

    @table
    def stg_first_shipments(self) -> DataFrame:
        """The first shipment of each loaded order, including its nested line arrays."""
        orders = self.stored_or(
            "fact_orders", self.sources["order_lines"].select("order_number").distinct()
        )
        return self._earliest_shipments.join(
            orders, "order_number", "left_semi"
        ).withColumns(delivery_measure_columns())

    @table
    def fact_shipments(self) -> DataFrame:
        """One row per first shipment."""
        shipped_quantities = self.stored_or("fact_orders", self.shipped_totals).select(
            "order_number", "shipped_quantity"
        )
        shipments = self.stg_first_shipments.drop("shipped_lines", "delivered_lines")
        return shipments.join(shipped_quantities, "order_number", "left").withColumns(
            {
                "shipped_quantity": F.coalesce("shipped_quantity", F.lit(0)),
                "shipment_date_key": date_key("shipment_date"),
                "delivery_date_key": date_key("delivery_date"),
            }
        )

    @table
    def fact_shipment_lines(self) -> DataFrame:
        """First-shipment lines left-joined to all delivery lines with the same delivery number and product."""
        shipped_lines = self.stg_first_shipments.select(
            "shipment_number",
            "order_number",
            "delivery_number",
            F.inline("shipped_lines"),
        )
        delivered_lines = self.sources.distinct("shipments").select(
            "delivery_number", F.inline("delivered_lines")
        )
        joined = shipped_lines.join(
            delivered_lines, ["delivery_number", "product_id"], "left"
        )
        return joined.fillna(
            0, ["shipped_quantity", "delivered_quantity", "net_price"]
        ).select(
            *shipped_lines.columns,
            "delivered_quantity",
            F.col("net_price").cast(MONEY_TYPE),
            (F.col("delivered_quantity") * F.col("net_price"))
            .cast(MONEY_TYPE)
            .alias("line_value"),
        )

    @table
    def fact_goods_movements(self) -> DataFrame:
        """Shipped and delivered lines of first shipments, unioned rather than joined to avoid double counting."""

        def build_movements(movement_type: str) -> Column:
            return F.transform(
                F.coalesce(f"{movement_type}_lines", F.array()),
                lambda line: F.struct(
                    F.lit(movement_type).alias("movement"),
                    line["product_id"].alias("product_id"),
                    line[f"{movement_type}_quantity"].alias("quantity"),
                ),
            )

        movements = F.concat(build_movements("shipped"), build_movements("delivered"))
        return self.stg_first_shipments.select(
            "shipment_number", "on_time", F.inline(movements)
        )

    @table
    def delivery_status(self) -> DataFrame:
        """The current status and status date of each first shipment."""
        status_date = F.coalesce("delivery_date", "shipment_date").alias("status_date")
        return self.stg_first_shipments.select(
            "shipment_number",
            "order_number",
            "delivery_number",
            "shipment_status",
            status_date,
            "on_time",
            "delay_reason",
        )

    @cached_property
    def order_progress(self) -> DataFrame:
        """Orders left-joined to their first shipment. `processing_days` is null until the order has shipped."""
        first_shipments = self.stored_or(
            "stg_first_shipments", self._earliest_shipments
        ).drop("shipped_lines", "delivered_lines")
        progress = self.fact_orders.join(
            first_shipments, "order_number", "left"
        ).withColumns(delivery_measure_columns())
        return progress.withColumn(
            "processing_days", F.datediff("shipment_date", "order_date")
        )

    @table
    def delivery_analytics(self) -> DataFrame:
        """One row per order with its processing, delivery and cycle time."""
        return with_cycle_times(self.order_progress)

    @table
    def kpi_summary(self) -> DataFrame:
        """Single-row KPI summary for the dashboard."""
        return self.read(views.KPI_SUMMARY)

    @cached_property
    def order_checks(self) -> DataFrame:
        """Data quality results for the order and order-line tables."""
        customers = self.stored_or("dim_customer", self.sources["buyers"])
        return checks.order_checks(self.fact_orders, self.fact_order_lines, customers)

    @report
    def warehouse_checks(self) -> DataFrame:
        """Combined data quality results for the loaded tables."""
        shipment_checks = checks.check_shipments(
            self.fact_orders,
            self.fact_shipments,
            self.fact_shipment_lines,
            self.delivery_analytics,
        )
        return quality_report(
            self.order_checks, shipment_checks, checks.check_kpis(self.kpi_summary)
        )


def with_cycle_times(order_progress: DataFrame) -> DataFrame:
    """Impute missing `processing_days` with the mean and add `cycle_days`.

    Orders without a delivery date use their processing time as the cycle time.
    """
    cycle_days = F.coalesce(
        F.datediff("delivery_date", "order_date"), "processing_days"
    )
    return impute_mean(order_progress, "processing_days").withColumn(
        "cycle_days", cycle_days
    )
