"""Supplier ratings, alternatives and clusters. Each function takes offers with one row per supplier and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import map_values
from starloom.functions.numbers import total
from starloom.ml.clustering import Clustering
from starloom.operators.joins import join_lookup, global_aggregate
from starloom.operators.ordering import top_k_rows
from starloom.operators.statistics import zero_if_constant

HIGH_RISK_LEAD_DAYS = 7
# A standard deviation up to this value rounds to 0.00 days.
CONSISTENCY_THRESHOLD = 0.005
# Number of orders per year for each order frequency.
ORDERS_PER_YEAR = {"Weekly": 52, "Biweekly": 26, "Monthly": 12}
CLUSTER_FEATURES = ("lead_time_days", "orders_per_year")
# Labels for the three clusters, in ascending order of lead time.
CLUSTER_LABELS = ("Fast (Low Lead Time)", "Standard", "Slow (High Lead Time)")


def build_supplier_scorecard(offers: DataFrame) -> DataFrame:
    """Summarize each supplier's quoted lead time and the mean and standard deviation of its actual lead times."""
    purchase_orders = offers.select(
        "supplier_id",
        "lead_time_days",
        F.posexplode_outer("purchase_orders").alias("slot", "po"),
    )
    is_first_offer_row = F.coalesce("slot", F.lit(0)) == 0
    avg_quoted_days = F.avg(F.when(is_first_offer_row, F.col("lead_time_days")))
    actual_days = F.datediff("po.arrival_date", "po.order_date")
    stddev_actual_days = zero_if_constant(F.stddev_samp, actual_days)
    return purchase_orders.groupBy("supplier_id").agg(
        F.count_if(is_first_offer_row).alias("products_supplied"),
        avg_quoted_days.alias("avg_quoted_days"),
        F.when(avg_quoted_days > HIGH_RISK_LEAD_DAYS, "High Risk")
        .otherwise("Efficient")
        .alias("supplier_category"),
        F.count("slot").alias("order_count"),
        total("po.quantity").alias("total_quantity"),
        F.avg(actual_days).alias("avg_actual_days"),
        stddev_actual_days.alias("stddev_actual_days"),
        F.when(stddev_actual_days > CONSISTENCY_THRESHOLD, "Variable")
        .otherwise("Consistent")
        .alias("reliability"),
    )


def get_fastest_offers(offers: DataFrame) -> DataFrame:
    """Return each product's supplier with the shortest quoted lead time, breaking ties by lowest supplier ID."""
    fastest_offer = F.min(F.struct("lead_time_days", "supplier_id"))
    offers_by_product = offers.dropna(subset="lead_time_days").groupBy("product_id")
    return offers_by_product.agg(
        fastest_offer["supplier_id"].alias("fastest_supplier"),
        fastest_offer["lead_time_days"].alias("fastest_days"),
    )


def find_faster_alternatives(offers: DataFrame, k: int) -> DataFrame:
    """Return the top k pairs of a slower-than-average offer and a faster one for the same product, by days saved.

    Avoids a full self-join per product. A slow offer's best alternative is its product's fastest offer, so only the
    k slow offers with the largest such saving can appear in the result; only those are joined to alternatives.
    """
    quoted_offers = offers.dropna(subset="lead_time_days").select(
        "product_id", "supplier_id", "lead_time_days"
    )
    slow_offers = quoted_offers.filter(
        F.col("lead_time_days")
        > global_aggregate(quoted_offers, F.avg("lead_time_days"))
    )
    min_lead_times = quoted_offers.groupBy("product_id").agg(
        F.min("lead_time_days").alias("fastest")
    )
    top_slow_offers = (
        join_lookup(slow_offers, min_lead_times, "product_id", "inner")
        .orderBy(
            F.desc(F.col("lead_time_days") - F.col("fastest")),
            "product_id",
            "supplier_id",
        )
        .limit(k)
        .selectExpr(
            "product_id", "supplier_id AS slow_supplier", "lead_time_days AS slow_days"
        )
    )
    alternatives = (
        quoted_offers.toDF("product_id", "fast_supplier", "fast_days")
        .join(F.broadcast(top_slow_offers), "product_id")
        .filter("fast_days < slow_days")
        .select(
            "product_id", "slow_supplier", "fast_supplier", "slow_days", "fast_days"
        )
        .withColumn("days_saved", F.col("slow_days") - F.col("fast_days"))
    )
    sort_order = [F.desc("days_saved"), "product_id", "slow_supplier", "fast_supplier"]
    return top_k_rows(alternatives, sort_order, k, "sort_position")


def with_cluster_features(offers: DataFrame) -> DataFrame:
    """Return each offer's keys and its two clustering features: lead time and orders per year."""
    orders_per_year = map_values("order_frequency", ORDERS_PER_YEAR).alias(
        "orders_per_year"
    )
    return offers.select("supplier_id", "product_id", "lead_time_days", orders_per_year)


def with_cluster_label(features_df: DataFrame, clustering: Clustering) -> DataFrame:
    """Label the three clusters by ascending lead time. With fewer clusters, all are labelled "Standard"."""
    labels = (
        CLUSTER_LABELS
        if clustering.size == len(CLUSTER_LABELS)
        else ["Standard"] * clustering.size
    )
    return features_df.withColumn(
        "cluster_label", clustering.label(labels, by="lead_time_days")
    )


def summarize_clusters(labelled_df: DataFrame) -> DataFrame:
    """Return each cluster's size, lead-time range and centroid."""
    clustered_df = labelled_df.dropna(subset="cluster_label")
    return clustered_df.groupBy("cluster_label").agg(
        F.count("*").alias("offers"),
        F.min("lead_time_days").alias("min_lead_days"),
        F.max("lead_time_days").alias("max_lead_days"),
        F.avg("lead_time_days").alias("centre_lead_days"),
        F.avg("orders_per_year").alias("centre_orders_per_year"),
    )
