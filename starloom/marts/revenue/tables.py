"""The revenue star schema and its analysis tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import Bands
from starloom.functions.dates import date_key
from starloom.functions.text import composite_key, concat_non_null
from starloom.marts.buyers import buyer_age, get_earliest_records
from starloom.marts.revenue import reports, views
from starloom.marts.revenue.sales import IS_VALID_SALE, compute_sale_amounts
from starloom.operators import customers
from starloom.operators.dimensions import (
    get_distinct_members,
    build_observed_calendar,
    with_surrogate_key,
)
from starloom.operators.joins import join_lookup
from starloom.operators.profiling import null_counts
from starloom.operators.quantiles import with_group_quantiles
from starloom.plans.mart import Mart, partitioned_table, report, table
from starloom.plans.view import get_module_views

# Age group buckets, applied to age in years.
GENERATIONS = Bands(
    [0, 25, 35, 50, 100],
    ["Gen-Z (<=25)", "Millennial (26-35)", "Gen-X (36-50)", "Boomer (50+)"],
)


class RevenueMart(Mart):
    """Data mart of sales at list price less discounts. Sales with an unmatched buyer or product are kept."""

    name = "revenue"
    source_names = ("order_lines", "buyers", "products")
    views = get_module_views(views)
    shortcuts = {"vw_sales": "sales", "fact_sales": "categorised_sales"}

    @cached_property
    def sales(self) -> DataFrame:
        """Valid sales with computed amounts, before any dimension joins."""
        return compute_sale_amounts(self.sources["order_lines"])

    @cached_property
    def categorised_sales(self) -> DataFrame:
        """Sales with their category and a composite product key (name, category), which several product IDs may share."""
        product_key = composite_key("product_name", "category").alias("product_key")
        return join_lookup(
            self.sales,
            self.sources.distinct("products").select(
                "product_id", product_key, "category"
            ),
            "product_id",
        )

    @table
    def dim_customer(self) -> DataFrame:
        """One row per buyer."""
        customer_name = concat_non_null("first_name", "last_name").alias(
            "customer_name"
        )
        buyers = get_earliest_records(self.sources["buyers"]).withColumn(
            "age", buyer_age()
        )
        return buyers.select(
            "buyer_id",
            customer_name,
            "age",
            GENERATIONS.label("age").alias("age_group"),
            "gender",
            "city",
        )

    @table
    def dim_payment(self) -> DataFrame:
        """One row per payment method, with a surrogate key starting at 0."""
        payment_methods = get_distinct_members(
            self.sources["order_lines"].filter(IS_VALID_SALE).select("payment_method")
        )
        return with_surrogate_key(
            payment_methods, ["payment_method"], "payment_id", start=0
        )

    @partitioned_table("sale_year")
    def fact_sales(self) -> DataFrame:
        """One row per sale."""
        sales_with_payment_id = self.categorised_sales.join(
            self.dim_payment, "payment_method", "left"
        )
        return sales_with_payment_id.withColumns(
            {"date_key": date_key("sale_date"), "sale_year": F.year("sale_date")}
        )

    @table
    def dim_product(self) -> DataFrame:
        """One row per product key with at least one sale, including its median unit price."""
        product_sales = self.fact_sales.dropna(subset="product_key")
        prices = with_group_quantiles(
            product_sales, ["product_key"], "unit_price", {"median_price": 0.5}
        )
        min_product_ids = product_sales.groupBy("product_key").agg(
            F.min("product_id").alias("product_id")
        )
        return (
            min_product_ids.join(self.sources.distinct("products"), "product_id")
            .join(
                prices.select("product_key", "median_price").distinct(),
                "product_key",
                "left",
            )
            .select("product_key", "product_name", "category", "median_price")
        )

    @table
    def dim_date(self) -> DataFrame:
        """One row per date with at least one sale."""
        return build_observed_calendar(self.fact_sales.select("sale_date"))

    @report
    def cleaned_nulls(self) -> DataFrame:
        """Null counts per column of the sales fact after cleaning."""
        return null_counts(self.fact_sales)

    @report
    def cleaned_extent(self) -> DataFrame:
        """Date range and distinct counts after cleaning."""
        return self.read(views.EXTENT)

    @table
    def monthly_summary(self) -> DataFrame:
        """Revenue by month."""
        return self.read(views.MONTHLY_SUMMARY)

    @table
    def customer_segments(self) -> DataFrame:
        """RFM measures, segment and lifetime value per buyer."""
        return reports.customer_segments(self.stored_or("fact_sales", self.sales))

    @table
    def cohort_retention(self) -> DataFrame:
        """The cohort retention matrix in long format."""
        return customers.cohort_retention(
            self.fact_sales.dropna(subset="sale_date"), "buyer_id", "sale_date"
        )

    @table
    def sales_forecast(self) -> DataFrame:
        """Three-month net revenue forecast per store."""
        return reports.forecast_revenue_by_store(
            self.stored_or("fact_sales", self.sales)
        )
