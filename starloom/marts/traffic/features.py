"""Feature engineering for sensor readings and accidents. Labels must match exactly; other spellings score null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import Bands, classify, map_values
from starloom.functions.numbers import flag, ratio
from starloom.operators.joins import global_aggregate

# Weights of the traffic volume and slowness terms in the congestion index.
VOLUME_WEIGHT, SLOWNESS_WEIGHT = 0.6, 0.4
# Inclusive hour range of each time-of-day bucket.
MORNING_PEAK = (7, 10)
MIDDAY = (11, 13)
EVENING_PEAK = (17, 20)
DAYTIME = (6, 20)

# Bands for speed (km/h), vehicle count per reading and accident risk score.
SPEED_CATEGORIES = Bands(
    [None, 20, 40, 60, 80, None],
    [
        "Very Slow (<20 kmh)",
        "Slow (20-39 kmh)",
        "Moderate (40-59 kmh)",
        "Fast (60-79 kmh)",
        "Very Fast (80+ kmh)",
    ],
    closed="left",
)
VOLUME_BANDS = Bands(
    [None, 100, 200, 300, 400, None],
    [
        "Very Low (0-100)",
        "Low (101-200)",
        "Medium (201-300)",
        "High (301-400)",
        "Very High (400+)",
    ],
)
HAZARD_LEVELS = Bands(
    [None, 5, 15, 30, None],
    ["Low Hazard", "Moderate Hazard", "High Hazard", "Critical Hazard"],
)

# Mappings and groupings for the categorical values in both sources.
CONGESTION_LEVELS = {"Low": 1, "Moderate": 2, "High": 3}
SEVERITY_SCORES = {"Minor": 1, "Moderate": 2, "Severe": 3, "Fatal": 4}
HIGH_SEVERITIES = ("Fatal", "Severe")
ADVERSE_WEATHER = ("Fog", "Snow", "Storm")
HAZARDOUS_ROADS = ("Icy", "Under Construction")
VEHICLE_CLASSES = {
    "Bicycle": "Non-Motorised",
    "Motorcycle": "Two-Wheeler",
    "Car": "Light Motor",
    "Bus": "Heavy Motor",
    "Truck": "Heavy Motor",
}
ZONE_TYPES = {
    "Downtown": "Urban Core",
    "Highway": "Highway",
    "Residential Zone": "Residential",
    "Industrial Area": "Industrial",
    "Suburbs": "Suburban",
}


def zone_type() -> Column:
    """Map `location_name` to its zone type, defaulting to "Other"."""
    return map_values("location_name", ZONE_TYPES, "Other")


def vehicle_class() -> Column:
    """Map `vehicle_type` to its vehicle class, defaulting to "Other"."""
    return map_values("vehicle_type", VEHICLE_CLASSES, "Other")


def adverse_weather() -> Column:
    """Return a 0/1 flag for weather conditions that impair driving."""
    return flag(F.col("weather_condition").isin(*ADVERSE_WEATHER))


def with_time_of_day(df: DataFrame) -> DataFrame:
    """Add `hour`, `time_of_day` and `is_peak_hour` columns derived from `date_time`."""
    hour = F.col("hour")
    time_of_day_rules = [
        (hour.between(*MORNING_PEAK), "Morning Peak"),
        (hour.between(*MIDDAY), "Midday"),
        (hour.between(*EVENING_PEAK), "Evening Peak"),
        (hour.between(*DAYTIME), "Off-Peak Day"),
    ]
    return df.withColumn("hour", F.hour("date_time")).withColumns(
        {
            "time_of_day": classify(time_of_day_rules, "Off-Peak Night"),
            "is_peak_hour": flag(
                hour.between(*MORNING_PEAK) | hour.between(*EVENING_PEAK)
            ),
        }
    )


def score_readings(readings: DataFrame) -> DataFrame:
    """Add bands and a congestion index, which is 1 at the maximum observed vehicle count and zero speed."""
    maxima = global_aggregate(
        readings,
        F.struct(
            F.max("vehicle_count").alias("count"), F.max("average_speed").alias("speed")
        ),
    )
    volume = ratio("vehicle_count", maxima["count"])
    slowness = 1 - ratio("average_speed", maxima["speed"])
    return with_time_of_day(readings).withColumns(
        {
            "zone_type": zone_type(),
            "congestion_index": VOLUME_WEIGHT * volume + SLOWNESS_WEIGHT * slowness,
            "speed_category": SPEED_CATEGORIES.label("average_speed"),
            "volume_band": VOLUME_BANDS.label("vehicle_count"),
            "level_number": map_values("congestion_level", CONGESTION_LEVELS),
        }
    )


def score_accidents(accidents: DataFrame) -> DataFrame:
    """Add flags and a risk score. The log dampens large casualty counts, and the + 2 offset keeps it positive."""
    risk_score = (
        F.col("severity_score")
        * F.log(F.col("casualties") + 2.0)
        * F.col("number_of_vehicles")
    )
    return (
        with_time_of_day(accidents)
        .withColumn("severity_score", map_values("accident_severity", SEVERITY_SCORES))
        .withColumn("risk_score", risk_score)
        .withColumns(
            {
                "hazard_level": HAZARD_LEVELS.label("risk_score"),
                "zone_type": zone_type(),
                "vehicle_class": vehicle_class(),
                "adverse_weather": adverse_weather(),
                "hazardous_road": flag(F.col("road_condition").isin(*HAZARDOUS_ROADS)),
                "is_fatal_or_severe": flag(
                    F.col("accident_severity").isin(*HIGH_SEVERITIES)
                ),
            }
        )
    )
