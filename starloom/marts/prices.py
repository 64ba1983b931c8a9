"""Derive product prices from billed amounts for the sales marts, since the catalogue has no list prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import round_to_cents, ratio
from starloom.operators.cleaning import impute_median
from starloom.runtime import checkpoint


def billed_unit_price(amount_col: str) -> Column:
    """Return a line item's unit price rounded to cents, or null if the quantity is null or zero."""
    return round_to_cents(F.try_divide(amount_col, "quantity"))


def with_observed_price(
    products: DataFrame, line_items: DataFrame, amount_col: str, output_col: str
) -> DataFrame:
    """Add each product's mean billed unit price, imputing the median across products for those never billed."""
    unit_prices = line_items.select(
        "product_id", billed_unit_price(amount_col).alias("price")
    )
    mean_prices = unit_prices.groupBy("product_id").agg(
        ratio(F.sum("price"), F.count("price")).alias(output_col)
    )
    return impute_median(
        checkpoint(products.join(mean_prices, "product_id", "left")),
        {output_col: "double"},
    )
