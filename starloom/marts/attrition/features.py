"""Derived employee features: attrition outcome, bands and risk score."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import Bands, classify
from starloom.functions.numbers import flag
from starloom.functions.text import standardize_category
from starloom.operators.quantiles import QUARTILES, exact_quantiles, quantile_band

REVIEW_YEAR = 2024

# Risk score weights: per rating point below 6, per year since the last promotion and per kilometre from home.
RATING_WEIGHTS = {
    "job_satisfaction": Decimal("0.30"),
    "work_life_balance": Decimal("0.25"),
    "performance_rating": Decimal("0.20"),
}
PROMOTION_GAP_WEIGHT = Decimal("0.05")
DISTANCE_WEIGHT = Decimal("0.002")

# Risk score quantiles at which the medium and high risk segments start.
RISK_CUTOFFS = (0.33, 0.66)
RISK_SEGMENTS = ("Low Risk", "Medium Risk", "High Risk")

# Reporting bands, with edges in years or kilometres.
TENURE_BUCKETS = Bands(
    [0, 2, 5, 10, 20, 100],
    ["0-2 yrs", "3-5 yrs", "6-10 yrs", "11-20 yrs", "20+ yrs"],
    include_lowest=True,
)
AGE_GROUPS = Bands(
    [18, 25, 35, 45, 55, 100],
    ["18-25", "26-35", "36-45", "46-55", "55+"],
    include_lowest=True,
)
DISTANCE_BANDS = Bands(
    [0, 10, 25, 50, 500],
    ["Near (≤10 km)", "Medium (11-25 km)", "Far (26-50 km)", "Very Far (50+ km)"],
    include_lowest=True,
)
PROMOTION_GAP_BUCKETS = Bands(
    [0, 2, 5, 8, 12, 100],
    ["0-2 yrs", "3-5 yrs", "6-8 yrs", "9-12 yrs", "12+ yrs"],
    include_lowest=True,
)
RATING_BANDS = Bands([0, 1, 2, 3, 4, 5], [1, 2, 3, 4, 5])


def _risk_score() -> Column:
    """Compute the weighted risk score in integer thousandths, which is as exact as decimals and several times faster."""
    terms = [(6 - F.col(rating), weight) for rating, weight in RATING_WEIGHTS.items()]
    terms += [
        (F.col("promotion_gap"), PROMOTION_GAP_WEIGHT),
        (F.col("distance_from_home"), DISTANCE_WEIGHT),
    ]
    thousandths = sum(
        value.cast("bigint") * int(weight * 1000) for value, weight in terms
    )
    return (thousandths * Decimal("0.001")).cast("decimal(18,3)")


def with_features(employees: DataFrame, review_year: int = REVIEW_YEAR) -> DataFrame:
    """Add the row-level features for each employee.

    Exit records may conflict. Records with `attrition` set take precedence over the rest, and `exit_score` is the
    highest interview score among the selected records. Employees with no exit records are treated as retained.
    """
    attrition_records = F.filter("exit_records", lambda record: record["attrition"])
    has_left = F.array_contains(F.col("exit_records.attrition"), True)
    selected_records = F.when(has_left, attrition_records).otherwise(
        F.col("exit_records")
    )
    resolved_df = employees.withColumns(
        {
            "attrition_flag": flag(has_left),
            "exit_score": F.array_max(selected_records["exit_interview_score"]),
            "promotion_gap": review_year - F.col("last_promotion_year"),
        }
    )
    exit_score = F.col("exit_score")
    exit_categories = [
        (exit_score.isNull() & (F.col("attrition_flag") == 0), "N/A (Still Employed)"),
        (exit_score.isNull(), "No Exit Interview"),
        (exit_score <= 2, "High Dissatisfaction"),
        (exit_score == 3, "Moderate Dissatisfaction"),
    ]
    return resolved_df.drop("exit_records").withColumns(
        {
            "gender_clean": standardize_category(
                "gender", ("Male", "Female"), "Non-Binary / Other"
            ),
            "tenure_bucket": TENURE_BUCKETS.label("job_tenure"),
            "age_group": AGE_GROUPS.label("age"),
            "distance_band": DISTANCE_BANDS.label("distance_from_home"),
            "promotion_gap_bucket": PROMOTION_GAP_BUCKETS.label("promotion_gap"),
            "exit_score_category": classify(exit_categories, "Low Dissatisfaction"),
            "risk_score": _risk_score(),
        }
    )


def with_risk_segment(staff: DataFrame) -> DataFrame:
    """Add `risk_segment` by bucketing employees into risk score tertiles."""
    edges = exact_quantiles(staff, {"risk_score": RISK_CUTOFFS})["risk_score"]
    return staff.withColumn(
        "risk_segment", quantile_band("risk_score", edges, RISK_SEGMENTS, closed="left")
    )


def with_salary_band(staff: DataFrame) -> DataFrame:
    """Add `salary_band` from quartiles of a weighted sum of rating and tenure, a proxy as the source has no salaries."""
    salary_proxy = F.col("performance_rating") * Decimal("0.6") + F.col(
        "job_tenure"
    ) * Decimal("0.4")
    edges = exact_quantiles(
        staff.select(salary_proxy.alias("blend")), {"blend": QUARTILES}
    )["blend"]
    return staff.withColumn(
        "salary_band", quantile_band(salary_proxy, edges, [1, 2, 3, 4])
    )
