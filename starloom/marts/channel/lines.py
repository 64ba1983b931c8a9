"""Order line deduplication, validation and derived measures for the channel mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.numbers import MONEY_TYPE, percent
from starloom.marts.prices import billed_unit_price
from starloom.operators.dedup import first_per_key

IS_INTERNET = "sales_channel = 'Internet'"
IS_RESELLER = "sales_channel = 'Reseller'"
IS_COMPLETE = f"""
    sales_amount IS NOT NULL AND (
        ({IS_INTERNET} AND product_cost IS NOT NULL AND order_time IS NOT NULL)
        OR ({IS_RESELLER} AND product_id IS NOT NULL AND buyer_id IS NOT NULL)
    )
"""


def get_valid_sales_lines(order_lines_df: DataFrame) -> DataFrame:
    """Deduplicate order lines, drop incomplete records and add derived measures.

    A later duplicate never replaces the first record received, even if the first is incomplete.
    """
    deduped_df = first_per_key(
        order_lines_df, ["order_number", "line_number", "sales_channel"], ["sale_id"]
    )
    valid_df = deduped_df.filter(IS_COMPLETE).select(
        "sales_channel",
        "order_number",
        "line_number",
        "buyer_id",
        "product_id",
        "territory",
        F.col("order_time").cast("date").alias("order_date"),
        "ship_date",
        "due_date",
        "quantity",
        F.col("sales_amount").cast(MONEY_TYPE).alias("revenue"),
        F.col("product_cost").cast(MONEY_TYPE).alias("cost"),
        (F.col("sales_amount") - F.col("product_cost"))
        .cast(MONEY_TYPE)
        .alias("profit"),
        F.col("discount_amount").cast(MONEY_TYPE).alias("discount"),
        "freight",
    )
    return valid_df.withColumns(derived_measure_columns())


def derived_measure_columns() -> dict[str, Column]:
    """Return the date key and derived measure expressions for valid sales lines, keyed by column name."""
    return {
        **{
            f"{date_col}_key": date_key(date_col)
            for date_col in ("order_date", "ship_date", "due_date")
        },
        "margin_pct": percent("profit", "revenue"),
        "discount_pct": F.coalesce(percent("discount", "revenue"), F.lit(0.0)),
        "unit_price": billed_unit_price("revenue"),
        "reseller_margin_pct": F.when(F.expr(IS_RESELLER), percent("profit", "cost")),
        "days_to_ship": F.datediff("ship_date", "order_date"),
        "days_to_due": F.datediff("due_date", "order_date"),
        "order_year": F.year("order_date"),
    }
