"""Entry points of the retail mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.marts.retail import views
from starloom.marts.retail.tables import RetailMart
from starloom.operators.ordering import top_k_rows
from starloom.operators.series import with_calendar_growth, with_period_growth, resample
from starloom.plans.view import View

GROWTH_GRAINS = ("month", "year")
GROWTH_COLUMNS = {"period": "period_start", "previous": "previous_sales"}


def _read_customer_view(spark: SparkSession, source_dir: str, view: View) -> DataFrame:
    mart = RetailMart.over(spark, source_dir)
    insights = mart.read(
        views.CUSTOMER_INSIGHTS, fact_sales=mart.sales_known_by("product_id")
    )
    return (
        insights
        if view is views.CUSTOMER_INSIGHTS
        else mart.read(view, vw_customer_insights=insights)
    )


def _read_product_view(spark: SparkSession, source_dir: str, view: View) -> DataFrame:
    mart = RetailMart.over(spark, source_dir)
    return mart.read(view, fact_sales=mart.sales_known_by("buyer_id"))


def retail_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and load the retail star schema, publish its views and KPIs, and return the denormalized sales overview."""
    overview = RetailMart.stored(spark, source_dir).load().read(views.SALES_OVERVIEW)
    sale_columns = [
        "sale_id",
        "buyer_id",
        "product_id",
        "date_id",
        "quantity",
        "sales_amount",
        "unit_price",
    ]
    return overview.select(
        *sale_columns, "customer_name", "segment", "territory", "category"
    )


def retail_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the observed price, price range, sales totals and sales rank for every product."""
    return RetailMart.over(spark, source_dir).product_ranking.drop(
        "product_name", "category"
    )


def retail_top_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by total sales amount."""
    products = _read_product_view(spark, source_dir, views.PRODUCT_SALES)
    return top_k_rows(
        products, [F.desc("total_sales"), "product_id"], k, "sort_position"
    )


def retail_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly and yearly sales with growth relative to the previous period that had sales."""
    measures = {"sale_count": F.count("*"), "total_sales": F.sum("sales_amount")}
    period_totals = resample(
        RetailMart.over(spark, source_dir).fact_sales,
        [],
        "sale_date",
        GROWTH_GRAINS,
        measures,
    )
    return with_period_growth(
        period_totals, ["grain"], "period", "total_sales"
    ).withColumnsRenamed(GROWTH_COLUMNS)


def product_calendar_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year sales growth per product, using consecutive calendar periods."""
    sales = RetailMart.over(spark, source_dir).fact_sales
    period_totals = resample(
        sales,
        ["product_id"],
        "sale_date",
        GROWTH_GRAINS,
        {"total_sales": F.sum("sales_amount")},
    )
    return with_calendar_growth(
        period_totals, ["product_id"], "total_sales"
    ).withColumnsRenamed(GROWTH_COLUMNS)


def retail_customer_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sale count and spend per customer."""
    return _read_customer_view(spark, source_dir, views.CUSTOMER_INSIGHTS)


def retail_regional_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales and customer counts by the customer's home territory."""
    return _read_customer_view(spark, source_dir, views.REGIONAL_SALES)


def retail_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product category's sales and share of total sales."""
    return _read_product_view(spark, source_dir, views.CATEGORY_SALES)


def retail_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single-row summary of retail KPIs."""
    return _read_customer_view(spark, source_dir, views.KPI_SUMMARY)
