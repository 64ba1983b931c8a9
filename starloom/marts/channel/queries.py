"""Entry points for the sales channel mart (internet and reseller)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.forecasting import arima
from starloom.functions.dates import period_start
from starloom.marts.channel import dictionary, members, reporting, views
from starloom.marts.channel.lines import IS_INTERNET
from starloom.marts.channel.tables import ChannelMart
from starloom.operators.joins import prepare_for_skew_join
from starloom.operators.ordering import top_k_with_ties
from starloom.operators.quantiles import QUARTILES, approximate_quantiles
from starloom.operators.series import monthly_totals
from starloom.plans.view import View
from starloom.runtime import checkpoint, run_concurrently
from starloom.sources.files import read_csv
from starloom.sources.tables import Sources

LINE_KEY = ("sales_channel", "order_number", "line_number")
# 2^15 registers give a standard error of 0.6%, so a 5% error is about eight standard deviations.
HLL_LG_CONFIG_K = 15


def channel_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the sources, load and export the dimensions and both fact tables, and return the sales lines."""
    lines_df = ChannelMart.stored(spark, source_dir).load().read(views.SALES)
    key_cols = ["order_date_key", "ship_date_key", "buyer_sk", "product_sk"]
    measure_cols = [
        "revenue",
        "profit",
        "margin_pct",
        "discount_pct",
        "unit_price",
        "reseller_margin_pct",
        "days_to_ship",
    ]
    return lines_df.select(*LINE_KEY, *key_cols, *measure_cols)


def channel_reporting_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load any missing warehouse tables, publish the reporting layer, and return the quarterly sales summary."""
    mart = ChannelMart.stored(spark, source_dir, keep_stored=True)
    reporting.publish(mart)
    return mart.warehouse.table(views.SALES_SUMMARY.name)


def warehouse_data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the warehouse tables and views with their row counts, column descriptions and column lineage."""
    mart = ChannelMart.stored(spark, source_dir, keep_stored=True)
    reporting.publish_views(mart)
    return mart.warehouse.report("data_dictionary", dictionary.data_dictionary(mart))


def channel_source_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run business rule, foreign key, date and uniqueness checks on the raw sales, buyers and products."""
    return ChannelMart.stored(spark, source_dir).build(
        ["source_checks", "source_check_totals"]
    )[0]


def fiscal_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh and return the dense date dimension with fiscal periods, holidays and seasons."""
    mart = ChannelMart.over(spark, source_dir)
    calendar_cols = [
        "full_date",
        "date_key",
        "month_name",
        "day_name",
        "iso_week",
        "day_of_week",
        "is_weekend",
    ]
    fiscal_cols = ["fiscal_year", "fiscal_quarter", "is_holiday", "season"]
    return (
        mart.outputs()
        .replace("dim_date", mart.calendar)
        .select(*calendar_cols, *fiscal_cols, "has_orders")
    )


def executive_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the denormalized sales lines of both channels to CSV for dashboards, then read the export back."""
    mart = ChannelMart.over(spark, source_dir)
    attribute_cols = [
        "order_date",
        "fiscal_year",
        "territory",
        "category",
        "revenue",
        "profit",
        "occupation",
    ]
    lines_df = mart.read(views.EXECUTIVE_LINES).select(*LINE_KEY, *attribute_cols)
    return read_csv(
        spark, mart.outputs().export_csv("executive_lines", lines_df), lines_df.schema
    )


def channel_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the individual customer records and derive their age, income and loyalty segments."""
    segment_cols = [
        "yearly_income",
        "customer_segment",
        "age",
        "age_group",
        "tenure_years",
        "loyalty_segment",
    ]
    return ChannelMart.over(spark, source_dir).customers.select(
        "buyer_id", "gender", "marital_status", *segment_cols
    )


def channel_product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardize the product text columns and derive price bands and tiers from internet sales."""
    return ChannelMart.over(spark, source_dir).priced_products.drop(
        "subcategory", "product_segment"
    )


def geography_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the territory, country and city hierarchy of buyer locations for drill-down maps."""
    return ChannelMart.over(spark, source_dir).read(views.GEOGRAPHY_HIERARCHY)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign RFM segments to internet customers, write the segment summary and export the assignments to CSV."""
    mart = ChannelMart.over(spark, source_dir)
    warehouse = mart.outputs()
    run_concurrently(
        spark,
        lambda: warehouse.report("rfm_summary", mart.read(views.RFM_SUMMARY)),
        lambda: warehouse.export_csv("rfm_segments", mart.rfm_segments),
    )
    return mart.rfm_segments


def rfm_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer count and revenue for each RFM segment."""
    return ChannelMart.over(spark, source_dir).read(views.RFM_SUMMARY)


def _get_distinct_customer_ids(mart: ChannelMart) -> DataFrame:
    return (
        mart.sources["buyers"]
        .filter("buyer_type = 'Customer'")
        .select("buyer_id")
        .distinct()
    )


def customer_value_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lifetime totals, value tier and overall rank for all customers, including those with no orders."""
    mart = ChannelMart.over(spark, source_dir)
    return reporting.CUSTOMER_RANKING.of(
        mart, vw_customers=_get_distinct_customer_ids(mart)
    )


def top_value_customers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Return the top k customers by lifetime revenue, including ties."""
    mart = ChannelMart.over(spark, source_dir)
    customers_df = mart.read(
        views.CUSTOMER_VALUE, vw_customers=_get_distinct_customer_ids(mart)
    )
    return top_k_with_ties(customers_df, "revenue", k, "value_rank")


def customer_segment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's demographic segments and lifetime totals."""
    return ChannelMart.over(spark, source_dir).read(views.CUSTOMER_SEGMENTS)


def channel_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return customer demographics, location, RFM segment, recommended action and lifetime totals."""
    return _read_published_view(spark, source_dir, views.CUSTOMER_PROFILE)


def channel_product_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return each internet product's color, price, tier, sales totals and category revenue."""
    return _read_published_view(spark, source_dir, views.PRODUCT_PROFILE)


def _read_published_view(spark: SparkSession, source_dir: str, view: View) -> DataFrame:
    """Publish and read a warehouse view, first loading any missing tables it depends on."""
    mart = ChannelMart.stored(spark, source_dir, keep_stored=True)
    mart.publish([view])
    return mart.warehouse.table(view.name)


def customer_age_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return internet revenue by customer age group."""
    return ChannelMart.over(spark, source_dir).read(views.AGE_GROUPS)


def territory_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by channel and margin for each sales territory, flagging low-margin territories."""
    return ChannelMart.over(spark, source_dir).read(views.TERRITORY_PERFORMANCE)


def channel_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue across both channels, including ties."""
    revenue_cols = ["internet_revenue", "reseller_revenue", "total_revenue"]
    top_products_df = reporting.top_products(ChannelMart.over(spark, source_dir))
    return top_products_df.select(
        "product_id",
        "revenue_rank",
        *revenue_cols,
        "profit",
        "line_count",
        "margin_pct",
    )


def channel_product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all products with sales by revenue across both channels."""
    return reporting.PRODUCT_RANKING.of(ChannelMart.over(spark, source_dir))


def internet_product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by internet revenue, with order counts, margin and discounts."""
    return reporting.INTERNET_RANKING.of(ChannelMart.over(spark, source_dir))


def channel_yearly_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare internet and reseller sales by year, with year-over-year growth in combined revenue."""
    return ChannelMart.over(spark, source_dir).read(views.YEARLY_COMPARISON)


def channel_tier_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return profit by channel, year and product tier, along with each channel's yearly total."""
    mart = ChannelMart.over(spark, source_dir)
    key_cols = ["sales_channel", "order_number", "order_year", "buyer_id", "product_id"]
    lines_df = checkpoint(
        mart.stg_lines.select(*key_cols, "quantity", "revenue", "cost", "profit")
    )
    product_tiers_df = members.priced_products(
        mart.products, lines_df.filter(IS_INTERNET)
    )
    return mart.read(
        views.TIER_PROFIT,
        vw_homed_sales=mart.at_home(lines_df),
        vw_products=prepare_for_skew_join(product_tiers_df),
    )


def channel_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue, margin, order count and average unit price for each channel."""
    return ChannelMart.over(spark, source_dir).read(views.MONTHLY_TREND)


def channel_months_side_by_side(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot monthly revenue into one column per channel."""
    return ChannelMart.over(spark, source_dir).read(views.MONTHS_SIDE_BY_SIDE)


def channel_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return summary KPIs across both channels."""
    return ChannelMart.over(spark, source_dir).read(views.KPI_SUMMARY)


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return internet discounts and margin per subcategory, flagging high discount rates."""
    return ChannelMart.over(spark, source_dir).read(views.DISCOUNT_IMPACT)


def product_sales_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by average monthly internet revenue, with peak, standard deviation and velocity tier."""
    return reporting.VELOCITY_RANKING.of(ChannelMart.over(spark, source_dir))


def reseller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank reseller and sales territory pairs by revenue."""
    return reporting.RESELLER_RANKING.of(ChannelMart.over(spark, source_dir))


def internet_seasonal_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast twelve months of internet revenue per territory using seasonal ARIMA, with 95% intervals."""
    internet_lines_df = ChannelMart.over(spark, source_dir).stg_lines.filter(
        IS_INTERNET
    )
    monthly_df = monthly_totals(
        internet_lines_df, ["territory"], "order_date", "revenue"
    )
    forecast_df = arima.forecast(
        monthly_df, ["territory"], horizon=12, min_history=36, season=12
    )
    return forecast_df.drop("ar_coefficient", "mae", "rmse", "mape")


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders per territory and month, using HLL sketches to avoid shuffling IDs."""

    def estimate_distinct_count(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col_name, HLL_LG_CONFIG_K))

    lines_df = Sources(spark, source_dir)["order_lines"].dropna(subset="order_time")
    return lines_df.groupBy(
        "territory", period_start("order_time", "month").alias("sale_month")
    ).agg(
        F.count("*").alias("line_count"),
        estimate_distinct_count("buyer_id").alias("approx_buyers"),
        estimate_distinct_count("order_number").alias("approx_orders"),
    )


def approx_spend_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartile boundaries of recency, frequency and monetary value without a global sort."""
    rfm_df = ChannelMart.over(spark, source_dir).customer_measures.withColumnRenamed(
        "recency_days", "recency"
    )
    quartiles_df = approximate_quantiles(
        rfm_df, ["recency", "frequency", "monetary"], QUARTILES
    )
    return quartiles_df.selectExpr(
        "measure", "position AS quartile", "value_count AS customer_count", "edge"
    )
