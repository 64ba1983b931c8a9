"""Customer analytics and forecasts. Each function takes sales with the amounts from ``compute_sale_amounts``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.forecasting import arima
from starloom.functions.dates import elapsed_days
from starloom.functions.numbers import MONEY_TOTAL_TYPE, total
from starloom.ml.clustering import fit_clusterings
from starloom.operators import customers
from starloom.operators.distributions import with_percent_of_total
from starloom.operators.joins import join_lookup
from starloom.operators.series import monthly_totals
from starloom.runtime import checkpoint

RFM_MEASURES = ("recency_days", "frequency", "monetary")
# Labels for the three customer clusters, in descending order of average spend.
SEGMENT_NAMES = ("High-Value", "Frequent Buyer", "Occasional Buyer")
BREAKDOWN_ATTRIBUTES = ("payment_method", "category", "city", "gender", "age_group")


def customer_measures(sales: DataFrame) -> DataFrame:
    """Compute RFM measures per buyer: recency in elapsed days, sale count and net spend."""
    return customers.compute_rfm(
        sales, "buyer_id", "order_time", "net", F.count("*"), elapsed_days
    )


def customer_segments(sales: DataFrame) -> DataFrame:
    """Cluster buyers into three k-means segments and add lifetime value, ignoring sales with a null order time."""
    rfm = customer_measures(sales.dropna(subset="order_time"))
    num_clusters = len(SEGMENT_NAMES)
    clustering = fit_clusterings(rfm, RFM_MEASURES, [num_clusters])[num_clusters]
    segment = clustering.label(SEGMENT_NAMES, by="monetary", descending=True)
    return customers.lifetime_value(rfm.withColumn("segment", segment))


def forecast_revenue_by_store(sales: DataFrame) -> DataFrame:
    """Forecast three months of net revenue per store, starting with the latest month, which is still incomplete."""
    monthly_revenue = monthly_totals(sales, ["store_id"], "sale_date", "net")
    return arima.forecast(
        monthly_revenue, ["store_id"], horizon=3, min_history=12, drop_latest_month=True
    )


def aggregate_by_attribute(
    sales: DataFrame, products: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Aggregate sale count, customer count and net revenue by attribute value, counting each sale once per attribute."""
    sales_with_category = join_lookup(
        sales, products.select("product_id", "category"), "product_id"
    )
    buyer_totals = sales_with_category.groupBy(
        "buyer_id", "payment_method", "category"
    ).agg(F.count("*").alias("sales"), F.sum("net").alias("net"))
    attribute_totals = (
        join_lookup(buyer_totals, buyers, "buyer_id")
        .unpivot(
            ["buyer_id", "sales", "net"],
            list(BREAKDOWN_ATTRIBUTES),
            "attribute",
            "label",
        )
        .groupBy("attribute", "label")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.count_distinct("buyer_id").alias("customer_count"),
            total("net").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )
    return with_percent_of_total(
        checkpoint(attribute_totals), "revenue", "share_pct", within=["attribute"]
    )
