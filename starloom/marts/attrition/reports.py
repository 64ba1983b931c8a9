"""Attrition reports that need more than one SQL statement. Each takes a DataFrame of employees with derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import flag, percent
from starloom.marts.attrition import features
from starloom.operators.columns import create_literal_df
from starloom.operators.distributions import argmax_label, minmax_scale
from starloom.operators.joins import global_aggregate, with_group_aggregates
from starloom.operators.ordering import with_row_number
from starloom.runtime import checkpoint

DEPARTMENT_MEANS = {
    "avg_performance": "performance_rating",
    "avg_satisfaction": "job_satisfaction",
    "avg_balance": "work_life_balance",
    "avg_training_hours": "training_hours",
    "avg_tenure": "job_tenure",
    "avg_promotion_gap": "promotion_gap",
}
FACTOR_BANDS = {
    "job_satisfaction": features.RATING_BANDS,
    "work_life_balance": features.RATING_BANDS,
    "performance_rating": features.RATING_BANDS,
    "job_tenure": features.TENURE_BUCKETS,
    "age": features.AGE_GROUPS,
    "distance_from_home": features.DISTANCE_BANDS,
    "promotion_gap": features.PROMOTION_GAP_BUCKETS,
}


def _aggregate_by_department(staff: DataFrame) -> DataFrame:
    attrition_pct = percent(F.sum("attrition_flag"), F.count("*"))
    departments_df = (
        staff.dropna(subset="department")
        .groupBy("department")
        .agg(
            F.count("*").alias("headcount"),
            F.sum("attrition_flag").alias("leavers"),
            attrition_pct.alias("attrition_pct"),
            (100 - attrition_pct).alias("retention_pct"),
            *(F.avg(measure).alias(name) for name, measure in DEPARTMENT_MEANS.items()),
        )
    )
    return checkpoint(departments_df)


def department_summary(staff: DataFrame) -> DataFrame:
    """Return attrition and mean measures per department, with the rate min-max scaled and the highest rate flagged."""
    departments_df = _aggregate_by_department(staff)
    worst_department = global_aggregate(
        departments_df, argmax_label("department", F.col("attrition_pct"))
    )
    scaled_df = minmax_scale(departments_df, {"attrition_scaled": "attrition_pct"})
    return scaled_df.withColumn(
        "is_worst", flag(F.col("department") == worst_department)
    )


def department_heat_map(staff: DataFrame) -> DataFrame:
    """Min-max scale each measure across departments, from 0 (lowest) to 1 (highest)."""
    measures = {f"{name}_scaled": name for name in ("attrition_pct", *DEPARTMENT_MEANS)}
    return minmax_scale(_aggregate_by_department(staff), measures).select(
        "department", *measures
    )


def attrition_by_factor(staff: DataFrame) -> DataFrame:
    """Aggregate attrition by factor and band in a single pass over the employees. Empty bands are included."""
    banded_df = staff.select(
        "attrition_flag",
        *(bands.number(name).alias(name) for name, bands in FACTOR_BANDS.items()),
    )
    counts_df = (
        banded_df.unpivot("attrition_flag", list(FACTOR_BANDS), "factor", "band")
        .groupBy("factor", "band")
        .agg(F.count("*").alias("headcount"), F.sum("attrition_flag").alias("leavers"))
    )
    band_keys = [
        (name, band + 1)
        for name, bands in FACTOR_BANDS.items()
        for band in range(len(bands.labels))
    ]
    all_bands_df = create_literal_df(
        staff.sparkSession, band_keys, "factor string, band int"
    )
    rates = {
        "attrition_pct": percent("leavers", "headcount"),
        "share_pct": percent("headcount", global_aggregate(staff, F.count("*"))),
    }
    return (
        all_bands_df.join(counts_df, ["factor", "band"], "left")
        .fillna(0)
        .withColumns(rates)
    )


def attrition_matrix(staff: DataFrame) -> DataFrame:
    """Pivot attrition rates into one row per job satisfaction rating and one column per work-life balance rating."""
    ratings = features.RATING_BANDS.labels
    rated_df = staff.filter(
        F.col("job_satisfaction").isNotNull() & F.col("work_life_balance").isin(ratings)
    )
    rates = (
        100
        * F.avg(F.when(F.col("work_life_balance") == rating, F.col("attrition_flag")))
        for rating in ratings
    )
    return rated_df.groupBy("job_satisfaction").agg(
        F.count("*").alias("headcount"),
        *(rate.alias(f"balance_{rating}") for rating, rate in zip(ratings, rates)),
    )


def high_risk_list(segmented_df: DataFrame) -> DataFrame:
    """Return retained employees in the high risk segment, ranked by descending risk score."""
    at_risk_df = segmented_df.filter(
        "risk_segment = 'High Risk' AND attrition_flag = 0"
    ).select(
        "employee_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "department",
        "job_role",
        "risk_score",
    )
    ranked_df = with_row_number(
        at_risk_df, [F.desc("risk_score"), "employee_id"], "priority"
    )
    return with_group_aggregates(
        ranked_df, ["department"], {"department_total": F.count("*")}
    )
