"""Identify the highest-risk location, vehicle type and weather condition, and the most congested location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import first_per_key

# Maps each finding to the accident column whose values are ranked.
ACCIDENT_FINDINGS = {
    "dangerous_location": "location_name",
    "riskiest_vehicle": "vehicle_type",
    "riskiest_weather": "weather_condition",
}
# Floating-point sums depend on summation order, so round scores before ranking to keep tie-breaking deterministic.
TIE_DIGITS = 10


def get_highest_risk_findings(readings: DataFrame, accidents: DataFrame) -> DataFrame:
    """Return the top label per finding, if any. `dangerous_location` ranks by total risk, the rest by mean score."""
    label_columns = [
        F.col(column).alias(finding) for finding, column in ACCIDENT_FINDINGS.items()
    ]
    risk_agg = F.when(
        F.col("finding") == "dangerous_location", F.sum("risk_score")
    ).otherwise(F.avg("risk_score"))
    risk_df = (
        accidents.unpivot("risk_score", label_columns, "finding", "label")
        .groupBy("finding", "label")
        .agg(risk_agg)
    )
    congestion_df = readings.groupBy(F.lit("congestion_hotspot"), "location_name").agg(
        F.avg("congestion_index")
    )
    candidates_df = (
        risk_df.union(congestion_df).toDF("finding", "label", "score").dropna()
    )
    return first_per_key(
        candidates_df, ["finding"], [F.round("score", TIE_DIGITS).desc(), "label"]
    )
