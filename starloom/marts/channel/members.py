"""Cleaning and segmentation for the customer, reseller and product dimensions."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import Bands
from starloom.functions.dates import years_between
from starloom.functions.text import (
    UNKNOWN,
    decode_letter_code,
    concat_non_null,
    title_case,
)
from starloom.marts.buyers import REPORTING_DATE, buyer_age
from starloom.marts.prices import with_observed_price
from starloom.operators.cleaning import impute_median

BILLION = 1_000_000_000

# Customer bands by yearly income, age and tenure (years since first purchase).
INCOME_BIN_EDGES = (0, 40_000, 80_000, 120_000, BILLION)
CUSTOMER_SEGMENTS = Bands(INCOME_BIN_EDGES, ["Budget", "Standard", "Premium", "Luxury"])
INCOME_BANDS = Bands(
    INCOME_BIN_EDGES,
    ["Low (<40K)", "Mid (40K-80K)", "High (80K-120K)", "Very High (120K+)"],
)
AGE_GROUPS = Bands(
    [0, 25, 35, 45, 55, 150], ["18-25", "26-35", "36-45", "46-55", "55+"]
)
LOYALTY_SEGMENTS = Bands(
    [-1, 2, 5, 100], ["New (<2 Yr)", "Regular (2-5 Yr)", "Loyal (5+ Yr)"]
)

# Product bands by average unit price.
PRICE_BANDS = Bands(
    [0, 200, 1000, BILLION], ["Low (<$200)", "Mid ($200-$1000)", "High (>$1000)"]
)
PRODUCT_TIERS = Bands(
    [0, 200, 500, 1000, BILLION], ["Entry", "Standard", "Premium", "Flagship"]
)
PRODUCT_SEGMENTS = Bands(
    [0, 100, 500, BILLION],
    ["Low Value (<$100)", "Mid Value ($100-$500)", "High Value (>$500)"],
)


def customers(buyers_df: DataFrame, as_of: datetime.date = REPORTING_DATE) -> DataFrame:
    """Return individual customers with age, income and loyalty segments. Expects one row per buyer."""
    customers_df = buyers_df.filter("buyer_type = 'Customer'").select(
        "buyer_id",
        concat_non_null("first_name", "last_name").alias("customer_name"),
        decode_letter_code("gender", {"M": "Male", "F": "Female"}, UNKNOWN).alias(
            "gender"
        ),
        decode_letter_code(
            "marital_status", {"M": "Married", "S": "Single"}, UNKNOWN
        ).alias("marital_status"),
        "yearly_income",
        "first_purchase_date",
        buyer_age(as_of).alias("age"),
        F.round(years_between("first_purchase_date", F.lit(as_of)), 1).alias(
            "tenure_years"
        ),
    )
    return impute_median(customers_df, {"yearly_income": "double"}).withColumns(
        {
            "customer_segment": CUSTOMER_SEGMENTS.label("yearly_income"),
            "income_band": INCOME_BANDS.label("yearly_income"),
            "age_group": AGE_GROUPS.label("age"),
            "loyalty_segment": LOYALTY_SEGMENTS.label("tenure_years"),
        }
    )


def resellers(buyers_df: DataFrame) -> DataFrame:
    """Return resellers with name and business type trimmed. Expects one row per buyer."""
    trimmed_cols = (
        F.trim(col_name).alias(col_name)
        for col_name in ("reseller_name", "business_type")
    )
    return buyers_df.filter("buyer_type = 'Reseller'").select("buyer_id", *trimmed_cols)


def standardize_products(products_df: DataFrame) -> DataFrame:
    """Normalize case and whitespace in product text columns so that variants group together."""
    text_cols = ("product_name", "category", "subcategory", "color")
    return products_df.withColumns(
        {col_name: title_case(col_name) for col_name in text_cols}
    ).fillna({"color": "NA"})


def priced_products(products_df: DataFrame, internet_lines_df: DataFrame) -> DataFrame:
    """Add each product's average internet unit price and its price band, tier and segment.

    Reseller sales are excluded because resellers pay wholesale prices.
    """
    return with_observed_price(
        products_df, internet_lines_df, "revenue", "avg_unit_price"
    ).withColumns(
        {
            "price_band": PRICE_BANDS.label("avg_unit_price"),
            "product_tier": PRODUCT_TIERS.label("avg_unit_price"),
            "product_segment": PRODUCT_SEGMENTS.label("avg_unit_price"),
        }
    )
