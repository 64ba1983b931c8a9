"""Customer analytics over sales data: RFM segmentation, lifetime value, cohort retention and Pareto analysis."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import Bands, map_values
from starloom.functions.dates import month_index, period_start
from starloom.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    flag,
    percent,
    rounded_quotient,
    total,
)
from starloom.operators.joins import global_aggregate
from starloom.operators.ordering import with_row_number, with_running_totals
from starloom.operators.quantiles import QUARTILES, exact_quantiles, quantile_band
from starloom.runtime import checkpoint, run_concurrently

# Segments based on the sum of the three quartile scores, and the recommended action for each.
RFM_SEGMENTS = Bands(
    [None, 4, 6, 8, 10, None],
    ["Lost", "At Risk", "Potential Loyalist", "Loyal", "Champions"],
)
RFM_ACTIONS = {
    "Lost": "Re-activation or accept churn",
    "At Risk": "Win-back campaign",
    "Potential Loyalist": "Engage & nurture",
    "Loyal": "Loyalty program",
    "Champions": "Reward & upsell",
}


def compute_rfm(
    sales: DataFrame,
    customer_col: str,
    timestamp_col: str,
    amount_col: str,
    frequency: Column,
    days_between: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute `recency_days` (1 for the most recent buyers in the data), `frequency` and `monetary` per customer.

    `frequency` is an aggregate expression over a customer's sales, such as a row count or distinct order count.
    Sales with a null customer only contribute to the latest timestamp, from which recency is measured.
    """
    aggregates = [
        F.max(timestamp_col).alias("last_sale"),
        frequency.alias("frequency"),
        total(amount_col).alias("monetary"),
    ]
    customers = checkpoint(sales.groupBy(customer_col).agg(*aggregates))
    recency = (
        days_between(
            F.col("last_sale"), global_aggregate(customers, F.max("last_sale"))
        )
        + 1
    )
    return customers.dropna(subset=customer_col).select(
        customer_col, recency.alias("recency_days"), "frequency", "monetary"
    )


def rfm_segments(rfm_df: DataFrame, customer_col: str) -> DataFrame:
    """Score each `compute_rfm` metric from 1 (worst quartile) to 4, and segment customers by the total score.

    Most customers share a few frequency values, so frequency is scored by row number, with ties broken by customer.
    """
    edges, numbered_df, customer_count = run_concurrently(
        rfm_df.sparkSession,
        lambda: exact_quantiles(
            rfm_df, {"recency_days": QUARTILES, "monetary": QUARTILES}
        ),
        lambda: with_row_number(
            rfm_df, ["frequency", customer_col], "position", start=0
        ),
        rfm_df.count,
    )
    position_edges = [
        Decimal(str(fraction)) * (customer_count - 1) for fraction in QUARTILES
    ]
    scored_df = numbered_df.withColumns(
        {
            "r_score": quantile_band(
                "recency_days", edges["recency_days"], [4, 3, 2, 1]
            ),
            "f_score": quantile_band("position", position_edges, [1, 2, 3, 4]),
            "m_score": quantile_band("monetary", edges["monetary"], [1, 2, 3, 4]),
        }
    )
    segmented_df = scored_df.withColumn(
        "segment", RFM_SEGMENTS.label(F.expr("r_score + f_score + m_score"))
    )
    return segmented_df.withColumn(
        "recommended_action", map_values("segment", RFM_ACTIONS)
    ).drop("position")


def lifetime_value(
    rfm_df: DataFrame,
    margin: Decimal = Decimal("0.30"),
    interest: Decimal = Decimal("0.10"),
    churn: Decimal = Decimal("0.20"),
) -> DataFrame:
    """Add `avg_order_value` and `lifetime_value`, the latter computed as spend * margin / (interest + churn)."""
    avg_order_value = rounded_quotient("monetary", "frequency", 2).cast(
        MONEY_TOTAL_TYPE
    )
    spend = (F.col("avg_order_value").cast(MONEY_TYPE) * F.col("frequency")).cast(
        MONEY_TOTAL_TYPE
    )
    ltv = rounded_quotient(spend * margin, F.lit(interest + churn), 2).cast(
        MONEY_TOTAL_TYPE
    )
    return rfm_df.withColumn("avg_order_value", avg_order_value).withColumn(
        "lifetime_value", ltv
    )


def cohort_retention(
    sales: DataFrame, customer_col: str, timestamp_col: str
) -> DataFrame:
    """Compute active customers and retention by cohort (first purchase month) and months since first purchase.

    Every cohort has a row for every offset observed in any cohort. Cells with no active customers are null.
    """
    # The collected months, cohort cells and offsets stay small: each is bounded by the number of months in the data.
    customer_months = sales.groupBy(customer_col).agg(
        F.collect_set(period_start(timestamp_col, "month")).alias("months")
    )
    activity_df = customer_months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    offset = (month_index("month") - month_index("cohort_month")).alias("month_offset")
    cohort_counts = checkpoint(activity_df.groupBy("cohort_month", offset).count())
    counts_by_offset = F.map_from_entries(
        F.collect_list(F.struct("month_offset", "count"))
    )
    cohorts = cohort_counts.groupBy("cohort_month").agg(
        counts_by_offset.alias("buyers"),
        global_aggregate(cohort_counts, F.collect_set("month_offset")).alias("offsets"),
    )
    retention_df = cohorts.withColumn("month_offset", F.explode("offsets")).selectExpr(
        "cohort_month",
        "month_offset",
        "buyers[0] AS cohort_size",
        "buyers[month_offset] AS active_customers",
    )
    return retention_df.withColumn(
        "retention_pct", percent("active_customers", "cohort_size")
    )


def compute_pareto(
    sales: DataFrame, item_col: str, amount_col: str, cutoff_pct: int = 80
) -> DataFrame:
    """Rank items by descending revenue with cumulative shares. `is_core` excludes the item that crosses the cutoff."""
    aggregates = [total(amount_col).alias("revenue"), F.count("*").alias("sale_count")]
    ranked_df = with_running_totals(
        sales.dropna(subset=item_col).groupBy(item_col).agg(*aggregates),
        [F.desc("revenue"), item_col],
        {"sort_position": F.lit(1), "cumulative_revenue": F.col("revenue")},
    )
    cumulative_revenue = F.col("cumulative_revenue").cast(MONEY_TOTAL_TYPE)
    total_revenue = F.col("cumulative_revenue_all").cast(MONEY_TOTAL_TYPE)
    share_columns = {
        "cumulative_revenue": cumulative_revenue,
        "share_pct": percent("revenue", total_revenue),
        "cumulative_pct": percent(cumulative_revenue, total_revenue),
        "is_core": flag(
            rounded_quotient(cumulative_revenue * 100, total_revenue, 2) <= cutoff_pct
        ),
    }
    return ranked_df.withColumns(share_columns).select(
        item_col, "revenue", "sale_count", "sort_position", *share_columns
    )
