"""Data quality checks run before and after the fulfilment load. Failures do not block the load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import quality

PRODUCT_ID_PATTERN = "P[0-9]+"
REQUIRED_LINE_COLUMNS = (
    "order_time",
    "buyer_id",
    "order_status",
    "product_id",
    "quantity",
    "unit_price",
)
REQUIRED_SHIPMENT_COLUMNS = (
    "order_number",
    "shipment_date",
    "carrier",
    "delivery_number",
    "delivery_date",
)


def source_checks(
    lines: DataFrame, shipments: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Check the source data for completeness, format, range, referential integrity and uniqueness."""
    line_rules = {
        **quality.build_null_rules(REQUIRED_LINE_COLUMNS),
        "product_format": quality.violates_pattern("product_id", PRODUCT_ID_PATTERN),
        "quantity_not_positive": F.col("quantity") <= 0,
        "price_negative": F.col("unit_price") < 0,
    }
    return quality.quality_report(
        quality.check_rows(lines, line_rules),
        quality.check_rows(
            shipments, quality.build_null_rules(REQUIRED_SHIPMENT_COLUMNS)
        ),
        quality.check_foreign_key(
            "orphan_buyers", lines, buyers, "buyer_id", count_keys=True
        ),
        quality.check_foreign_key(
            "orphan_orders", shipments, lines, "order_number", count_keys=True
        ),
        quality.check_unique(
            "repeated_shipment_number", shipments, ["shipment_number"]
        ),
        quality.check_unique(
            "repeated_delivery_number", shipments, ["delivery_number"]
        ),
        quality.check_unique("repeated_buyer_id", buyers, ["buyer_id"]),
    )


def order_checks(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Check the order tables for orphaned rows, invalid values and header totals that do not match the lines."""
    order_rules = {
        "order_without_date": F.col("order_date").isNull(),
        "negative_order_value": F.col("order_value") < 0,
        "fulfilment_out_of_range": quality.is_out_of_range("fulfilment_pct", 0, 100),
    }
    line_rules = {
        "negative_line_quantity": F.col("quantity") < 0,
        "negative_line_value": F.col("line_value") < 0,
        "line_without_product": quality.is_blank("product_id"),
    }
    header_to_line_columns = {
        "order_value": "line_value",
        "ordered_quantity": "quantity",
    }
    return quality.quality_report(
        quality.check_foreign_key(
            "order_without_customer", orders, customers, "buyer_id", nulls_pass=False
        ),
        quality.check_rows(orders, order_rules),
        quality.check_rows(lines, line_rules),
        quality.check_foreign_key("line_without_order", lines, orders, "order_number"),
        quality.check_totals_match(
            "totals_differ", orders, lines, header_to_line_columns
        ),
        quality.check_not_empty("empty_tables", [orders, lines]),
    )


def check_shipments(
    orders: DataFrame, shipments: DataFrame, lines: DataFrame, analytics: DataFrame
) -> DataFrame:
    """Check the shipment and delivery analytics tables for orphaned rows and invalid values."""
    shipment_rules = {
        "negative_shipped_quantity": F.col("shipped_quantity") < 0,
        "on_time_not_a_flag": ~F.col("on_time").isin(0, 1),
    }
    line_rules = {
        "negative_shipment_line_quantity": F.least(
            "shipped_quantity", "delivered_quantity"
        )
        < 0,
        "shipment_line_without_product": quality.is_blank("product_id"),
    }
    return quality.quality_report(
        quality.check_foreign_key(
            "shipment_without_order", shipments, orders, "order_number"
        ),
        quality.check_foreign_key(
            "shipment_line_without_shipment", lines, shipments, "shipment_number"
        ),
        quality.check_foreign_key(
            "analytics_without_order", analytics, orders, "order_number"
        ),
        quality.check_rows(shipments, shipment_rules),
        quality.check_rows(lines, line_rules),
        quality.check_rows(analytics, quality.build_null_rules(["processing_days"])),
        quality.check_not_empty("empty_shipment_tables", [shipments, lines, analytics]),
    )


def check_kpis(kpis: DataFrame) -> DataFrame:
    """Check that the KPI summary has exactly one row, with a valid on-time rate and processing time."""
    return quality.check_aggregates(
        kpis,
        {
            "kpi_rows_not_one": F.abs(F.count("*") - 1),
            "on_time_rate_out_of_range": F.count_if(
                quality.is_out_of_range("on_time_pct", 0, 100)
            ),
            "negative_processing_time": F.count_if(F.col("avg_processing_days") < 0),
        },
    )
