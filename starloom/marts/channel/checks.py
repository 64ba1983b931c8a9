"""Data quality checks on the channel mart's raw sources. Failures do not block the load."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_iso_date
from starloom.marts.buyers import REPORTING_DATE
from starloom.marts.channel.lines import IS_INTERNET, IS_RESELLER
from starloom.operators import quality


def source_checks(
    lines_df: DataFrame,
    buyers_df: DataFrame,
    products_df: DataFrame,
    as_of: datetime.date = REPORTING_DATE,
) -> DataFrame:
    """Count the raw rows that fail each business rule, foreign key, date and uniqueness check."""
    is_internet = F.expr(IS_INTERNET)
    is_reseller = F.expr(IS_RESELLER)
    order_date = F.col("order_time").cast("date")
    is_negative_amount = F.col("sales_amount") < 0
    line_rules = {
        "internet_negative_amount": is_internet & is_negative_amount,
        "internet_negative_cost": is_internet & (F.col("product_cost") < 0),
        "internet_future_order": is_internet & (order_date > as_of),
        "internet_null_order_time": is_internet & order_date.isNull(),
        "internet_ship_before_order": is_internet
        & F.coalesce(F.col("ship_date") < order_date, F.lit(True)),
        "reseller_negative_amount": is_reseller & is_negative_amount,
        "reseller_future_order": is_reseller & (order_date > as_of),
    }
    buyer_rules = {
        "income_not_positive": F.col("yearly_income") <= 0,
        "bad_birth_date": F.col("birth_date").isNotNull()
        & parse_iso_date("birth_date").isNull(),
    }
    internet_df = lines_df.filter(is_internet)
    return quality.quality_report(
        quality.check_rows(lines_df, line_rules),
        quality.check_rows(buyers_df, buyer_rules),
        quality.check_foreign_key(
            "internet_unknown_product",
            internet_df,
            products_df,
            "product_id",
            nulls_pass=False,
        ),
        quality.check_foreign_key(
            "internet_unknown_buyer",
            internet_df,
            buyers_df,
            "buyer_id",
            nulls_pass=False,
        ),
        quality.check_foreign_key(
            "reseller_unknown_buyer",
            lines_df.filter(is_reseller),
            buyers_df,
            "buyer_id",
        ),
        quality.check_unique(
            "internet_repeated_line", internet_df, ["order_number", "line_number"]
        ),
        quality.check_unique("repeated_buyer", buyers_df, ["buyer_id"]),
        quality.check_unique("repeated_product", products_df, ["product_id"]),
    )
