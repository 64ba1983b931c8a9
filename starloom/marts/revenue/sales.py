"""Sale validation rules and amount calculations, shared by the batch mart and the revenue stream."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import Bands
from starloom.functions.numbers import MONEY_TYPE, round_to_cents, flag
from starloom.operators.dedup import deduplicate_by_key

IS_VALID_SALE = "buyer_id IS NOT NULL AND sales_amount > 0"
# Margins are planning estimates: cost is assumed to be this fraction of the gross amount.
COST_RATE = Decimal("0.6")
# Day part buckets, applied to the hour of the sale.
DAY_PARTS = Bands(
    [None, 5, 11, 16, 20, None],
    [
        "Night (0-5)",
        "Morning (6-11)",
        "Afternoon (12-16)",
        "Evening (17-20)",
        "Night (21-23)",
    ],
)


def compute_sale_amounts(
    order_lines: DataFrame, cost_rate: Decimal = COST_RATE
) -> DataFrame:
    """Deduplicate order lines that have a buyer and a positive amount, and compute discount, net amount and profits."""
    sales = deduplicate_by_key(order_lines.filter(IS_VALID_SALE), ["sale_id"])
    gross, net = F.col("gross"), F.col("net")
    return (
        sales.select(
            "sale_id",
            "buyer_id",
            "product_id",
            "store_id",
            "payment_method",
            "order_time",
            F.col("order_time").cast("date").alias("sale_date"),
            F.hour("order_time").alias("sale_hour"),
            "quantity",
            "unit_price",
            "discount_rate",
            flag(F.col("discount_rate") > 0).alias("promotion_flag"),
            (F.col("unit_price") * F.col("quantity")).cast(MONEY_TYPE).alias("gross"),
        )
        .withColumn("time_of_day", DAY_PARTS.label("sale_hour"))
        .withColumn(
            "discount",
            round_to_cents(gross * F.coalesce("discount_rate", F.lit(Decimal(0)))),
        )
        .withColumn("net", (gross - F.col("discount")).cast(MONEY_TYPE))
        .withColumns(
            {
                "gross_profit": round_to_cents(gross - gross * cost_rate),
                "net_profit": round_to_cents(net - gross * cost_rate),
            }
        )
    )
