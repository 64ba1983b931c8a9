"""Entry points of the revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.forecasting.decomposition import decompose
from starloom.marts.revenue import reports, views
from starloom.marts.revenue.sales import IS_VALID_SALE
from starloom.marts.revenue.tables import RevenueMart
from starloom.ml.clustering import build_elbow_table, fit_clusterings
from starloom.operators import customers
from starloom.operators.ordering import top_k_rows
from starloom.operators.series import monthly_totals
from starloom.sources.tables import Sources


def revenue_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the revenue star schema with its segment, retention and forecast tables, and return the sales fact."""
    fact_sales = RevenueMart.stored(spark, source_dir).load().fact_sales
    amount_columns = ["gross", "discount", "net", "gross_profit", "net_profit"]
    return fact_sales.select(
        "sale_id",
        "buyer_id",
        "sale_date",
        "time_of_day",
        "product_key",
        *amount_columns,
        "promotion_flag",
    )


def revenue_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue KPIs: order value, discounts, revenue per customer and repeat purchase rate."""
    return RevenueMart.over(spark, source_dir).read(views.KPI_SUMMARY)


def revenue_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly net revenue with its month-over-month change and a partial-month flag."""
    return RevenueMart.over(spark, source_dir).monthly_summary


def revenue_by_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break net revenue down by category, city, gender, age group and payment method."""
    mart = RevenueMart.over(spark, source_dir)
    return reports.aggregate_by_attribute(
        mart.sales, mart.sources.distinct("products"), mart.dim_customer
    )


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, order value and units per product category, flagging the highest and lowest by revenue."""
    return RevenueMart.over(spark, source_dir).read(views.BY_CATEGORY)


def promotion_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare promoted and non-promoted sales."""
    return RevenueMart.over(spark, source_dir).read(views.PROMOTION_IMPACT)


def promotion_margin_erosion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total discount and the reduction in average profit on promoted sales, per category."""
    return RevenueMart.over(spark, source_dir).read(views.MARGIN_EROSION)


def revenue_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by hour and day part, and flag the peak hours."""
    return RevenueMart.over(spark, source_dir).read(views.BY_HOUR)


def peak_shopping_hours(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` hours by sale count, for staffing and campaign scheduling."""
    hourly_sales = revenue_by_hour(spark, source_dir).select(
        "sale_hour", "sale_count", "revenue", "avg_order"
    )
    return top_k_rows(
        hourly_sales, [F.desc("sale_count"), "sale_hour"], k, "sort_position"
    )


def revenue_day_part_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sale count, net revenue and average order value per day part."""
    return RevenueMart.over(spark, source_dir).read(views.DAY_PART_TOTALS)


def revenue_by_day_part(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by day part and product category."""
    return RevenueMart.over(spark, source_dir).read(views.BY_DAY_PART)


def product_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by net revenue and flag those within the first 80% of cumulative revenue."""
    return customers.compute_pareto(
        RevenueMart.over(spark, source_dir).sales, "product_id", "net"
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly retention rates for customer cohorts defined by first purchase month."""
    # Deduplication is unnecessary: duplicate rows do not affect which customers were active in a month.
    sales = (
        Sources(spark, source_dir)["order_lines"]
        .filter(IS_VALID_SALE)
        .dropna(subset="order_time")
    )
    return customers.cohort_retention(sales, "buyer_id", "order_time")


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, monetary value (RFM) and estimated lifetime value."""
    return customers.lifetime_value(
        reports.customer_measures(RevenueMart.over(spark, source_dir).sales)
    )


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into three named segments, store them, and report each segment's profile."""
    mart = RevenueMart.over(spark, source_dir)
    warehouse = mart.outputs()
    segments = warehouse.replace("customer_segments", mart.customer_segments)
    warehouse.report(
        "segment_profile", mart.read(views.SEGMENT_PROFILE, customer_segments=segments)
    )
    return segments.select("buyer_id", *reports.RFM_MEASURES, "segment")


def customer_segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the three customer segments by size, spend and lifetime value."""
    return RevenueMart.over(spark, source_dir).read(views.SEGMENT_PROFILE)


def customer_kmeans_elbow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the k-means cost for k from 2 to 7, for choosing the number of segments with the elbow method."""
    rfm = reports.customer_measures(
        RevenueMart.over(spark, source_dir).sales.dropna(subset="order_time")
    )
    clusterings = fit_clusterings(rfm, reports.RFM_MEASURES, range(2, 8))
    return build_elbow_table(spark, clusterings).withColumnRenamed(
        "row_count", "customer_count"
    )


def revenue_seasonal_decomposition(
    spark: SparkSession, source_dir: str, period: int = 2
) -> DataFrame:
    """Decompose each store's monthly net revenue into trend, seasonal and residual components."""
    sales = RevenueMart.over(spark, source_dir).sales.dropna(subset="store_id")
    components = decompose(
        monthly_totals(sales, ["store_id"], "sale_date", "net"), ["store_id"], period
    )
    return components.withColumnsRenamed({"month": "sale_month", "value": "observed"})


def revenue_arima_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast three months of net revenue per store, write the forecast, and report each series' MAPE."""
    mart = RevenueMart.over(spark, source_dir)
    warehouse = mart.outputs()
    forecast = warehouse.replace("sales_forecast", mart.sales_forecast)
    warehouse.report(
        "sales_forecast_errors",
        forecast.select("store_id", "status", "mape").distinct(),
    )
    return forecast.drop("mape", "aic")
