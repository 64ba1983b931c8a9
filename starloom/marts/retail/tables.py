"""The retail star schema. Null quantities and amounts are imputed with the median rather than dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import Bands
from starloom.functions.dates import date_key
from starloom.functions.numbers import MONEY_TYPE
from starloom.functions.text import UNKNOWN, decode_letter_code, concat_non_null
from starloom.marts.buyers import get_earliest_records
from starloom.marts.prices import with_observed_price
from starloom.marts.retail import views
from starloom.operators.cleaning import impute_median
from starloom.operators.dimensions import build_observed_calendar
from starloom.operators.joins import semi_join_parent
from starloom.operators.ordering import rank_descending
from starloom.plans.mart import Mart, partitioned_table, table
from starloom.plans.view import get_module_views
from starloom.runtime import checkpoint

# Price buckets, applied to a product's average billed price.
PRICE_RANGES = Bands(
    [0, 50, 100, 200, None], ["Budget", "Standard", "Premium", "Luxury"]
)
# Maps each foreign key in the sales fact to its (dimension table, source table).
FOREIGN_KEYS = {
    "product_id": ("dim_product", "products"),
    "buyer_id": ("dim_customer", "buyers"),
}


def customer_attribute_columns() -> dict[str, Column]:
    """Return column expressions for a customer's name, segment and age group.

    The segment is derived from the first letter of the gender. Age group is always unknown, as retail does not record it.
    """
    return {
        "customer_name": concat_non_null("first_name", "last_name"),
        "segment": decode_letter_code(
            F.substring("gender", 1, 1), {"M": "Male", "F": "Female"}, "Other"
        ),
        "age_group": F.lit(UNKNOWN),
    }


class RetailMart(Mart):
    """Data mart of sales that have both a matching product and a matching buyer."""

    name = "retail"
    source_names = ("order_lines", "buyers", "products")
    views = get_module_views(views)

    @table
    def stg_sales(self) -> DataFrame:
        """Deduplicated order lines, with null quantities and amounts imputed with the median."""
        order_lines = self.sources.distinct("order_lines")
        sales = order_lines.select(
            "sale_id",
            "buyer_id",
            "product_id",
            "order_time",
            "quantity",
            "sales_amount",
        )
        return impute_median(
            checkpoint(sales), {"quantity": "int", "sales_amount": MONEY_TYPE}
        )

    @table
    def stg_customers(self) -> DataFrame:
        """The earliest record per buyer. Sensitive columns such as the social security number are never read."""
        buyers = get_earliest_records(self.sources["buyers"])
        return buyers.select(
            "buyer_id", "first_name", "last_name", "gender", "territory"
        )

    @table
    def stg_products(self) -> DataFrame:
        """Deduplicated products."""
        return self.sources.distinct("products").select(
            "product_id", "product_name", "category"
        )

    @table
    def dim_customer(self) -> DataFrame:
        """One row per buyer."""
        return self.stg_customers.withColumns(customer_attribute_columns()).drop(
            "gender"
        )

    @table
    def dim_product(self) -> DataFrame:
        """One row per product, with its average billed price and price range."""
        priced_products = with_observed_price(
            self.stg_products, self.stg_sales, "sales_amount", "avg_price"
        )
        return priced_products.withColumn(
            "price_range", PRICE_RANGES.label("avg_price")
        )

    @table
    def dim_date(self) -> DataFrame:
        """One row per date with at least one order line."""
        return build_observed_calendar(
            self.stg_sales.select("order_time")
        ).withColumnRenamed("date_key", "date_id")

    def sales_known_by(self, *foreign_keys: str) -> DataFrame:
        """Return sales with a non-null order time, a positive quantity and a parent row for each given foreign key.

        A report that aggregates by buyer or product and then joins that dimension can omit the corresponding key.
        """
        sales = self.stg_sales.filter("quantity > 0 AND order_time IS NOT NULL")
        for key in foreign_keys:
            dimension_name, source_name = FOREIGN_KEYS[key]
            sales = semi_join_parent(
                sales, self.stored_or(dimension_name, self.sources[source_name]), key
            )
        return sales.select(
            "sale_id",
            "buyer_id",
            "product_id",
            date_key("order_time").alias("date_id"),
            F.col("order_time").cast("date").alias("sale_date"),
            "quantity",
            "sales_amount",
            F.round(F.try_divide("sales_amount", "quantity"), 2)
            .cast(MONEY_TYPE)
            .alias("unit_price"),
            F.year("order_time").alias("sale_year"),
        )

    @partitioned_table("sale_year")
    def fact_sales(self) -> DataFrame:
        """One row per sale. Every sale has a matching row in all three dimensions."""
        self.after("dim_date", "dim_product", "dim_customer")
        return self.sales_known_by("product_id", "buyer_id")

    @table
    def product_ranking(self) -> DataFrame:
        """Product performance with a sales rank.

        This is a table because a view would have to rank all products in a single task.
        """
        sales = self.stored_or("fact_sales", self.sales_known_by("buyer_id"))
        performance = self.read(views.PRODUCT_PERFORMANCE, fact_sales=sales)
        return rank_descending(
            performance, "total_sales", ["product_id"], "sales_rank", dense=False
        )

    @table
    def kpi_summary(self) -> DataFrame:
        """Summary KPIs for the dashboard."""
        return self.read(views.KPI_SUMMARY)
