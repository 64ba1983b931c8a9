"""Traffic reporting views. Views over both fact tables aggregate each to a common grain before joining."""

from starloom.plans.view import View

_FLOW = """
    count(*) AS readings, avg(vehicle_count) AS avg_vehicles, avg(average_speed) AS avg_speed,
    avg(congestion_index) AS avg_congestion, count_if(congestion_level = 'High') AS high_readings
"""
_HARM = """
    count(*) AS accidents, coalesce(sum(casualties), 0) AS casualties, avg(severity_score) AS avg_severity,
    avg(risk_score) AS avg_risk, count_if(accident_severity = 'Fatal') AS fatal_count,
    100 * avg(is_fatal_or_severe) AS fatal_severe_pct
"""
_TIME_SLOTS = {
    "hour": "hour(date_time)",
    "weekday": "weekday(date_time) + 1",
    "month": "year(date_time) * 100 + month(date_time)",
}

READINGS = View(
    "vw_readings",
    "Each reading with its location.",
    "SELECT * FROM {fact_traffic} JOIN {dim_location} USING (location_id)",
)

ACCIDENTS = View(
    "vw_accidents",
    "Each accident with its location, vehicle and weather.",
    """
    SELECT a.*, location_name, zone_type, vehicle_type, weather_condition
    FROM {fact_accident} a
    JOIN {dim_location} l ON l.location_id = a.location_id
    LEFT JOIN {dim_vehicle} v ON v.vehicle_id = a.vehicle_id
    LEFT JOIN {dim_weather} w ON w.weather_id = a.weather_id
    """,
)

LOCATION_TRAFFIC = View(
    "vw_location_traffic",
    "Volume, speed and congestion per location with sensors.",
    f"""
    SELECT location_name, zone_type, {_FLOW}, count(DISTINCT sensor_id) AS sensors,
           coalesce(sum(vehicle_count), 0) AS total_vehicles, max(vehicle_count) AS peak_vehicles,
           min(average_speed) AS min_speed, max(congestion_index) AS max_congestion
    FROM {{vw_readings}}
    GROUP BY location_name, zone_type
    """,
)

LOCATION_ACCIDENTS = View(
    "vw_location_accidents",
    "Harm and total risk per location with accidents.",
    f"""
    SELECT location_name, zone_type, {_HARM}, count_if(accident_severity = 'Severe') AS severe_count,
           coalesce(sum(risk_score), 0) AS total_risk
    FROM {{vw_accidents}}
    GROUP BY location_name, zone_type
    """,
)

LOCATION_SUMMARY = View(
    "vw_location_summary",
    "Traffic and accidents side by side for every location.",
    """
    SELECT location_name, zone_type, coalesce(readings, 0) AS readings, coalesce(sensors, 0) AS sensors,
           coalesce(total_vehicles, 0) AS total_vehicles, avg_congestion, coalesce(accidents, 0) AS accidents,
           coalesce(casualties, 0) AS casualties, fatal_severe_pct, coalesce(total_risk, 0) AS total_risk,
           try_divide(1000d * coalesce(accidents, 0), total_vehicles) AS accidents_per_1000_vehicles
    FROM {vw_location_traffic} FULL JOIN {vw_location_accidents} USING (location_name, zone_type)
    """,
)

CONGESTION_MIX = View(
    "vw_congestion_mix",
    "How each location's readings spread over the levels the sensors report.",
    """
    SELECT location_name, congestion_level, level_number, count(*) AS readings,
           100d * count(*) / sum(count(*)) OVER (PARTITION BY location_name) AS share_pct
    FROM {vw_readings}
    GROUP BY location_name, congestion_level, level_number
    """,
)

HOTSPOTS = View(
    "vw_hotspots",
    "Congestion per location and part of the day.",
    """
    SELECT location_name, time_of_day, count(*) AS readings, avg(vehicle_count) AS avg_vehicles,
           avg(congestion_index) AS avg_congestion, 100d * count_if(level_number = 1) / count(*) AS low_pct,
           100d * count_if(level_number = 2) / count(*) AS moderate_pct,
           100d * count_if(level_number = 3) / count(*) AS high_pct, max(is_peak_hour) AS is_peak_hour
    FROM {vw_readings}
    GROUP BY location_name, time_of_day
    """,
)


def _build_time_profile_sql(*grains: str) -> str:
    """Build SQL that aggregates both fact tables by time bucket, exploding each row once per requested grain."""
    grain_structs = ", ".join(f"('{grain}', {_TIME_SLOTS[grain]})" for grain in grains)
    lateral_view = f"LATERAL VIEW inline(array({grain_structs})) slots AS grain, slot"
    return f"""
    WITH flow AS (SELECT grain, slot, {_FLOW} FROM {{vw_readings}} {lateral_view} GROUP BY grain, slot),
         harm AS (SELECT grain, slot, {_HARM} FROM {{vw_accidents}} {lateral_view} GROUP BY grain, slot)
    SELECT grain, slot, coalesce(readings, 0) AS readings, avg_vehicles, avg_speed, avg_congestion,
           coalesce(high_readings, 0) AS high_readings, coalesce(accidents, 0) AS accidents,
           coalesce(casualties, 0) AS casualties, coalesce(fatal_count, 0) AS fatal_count,
           coalesce(avg_risk, 0) AS avg_risk
    FROM flow FULL JOIN harm USING (grain, slot)
    """


TIME_PROFILE = View(
    "vw_time_profile",
    "Traffic and accidents side by side per hour of the day, weekday (Monday is 1) and month (yyyyMM).",
    _build_time_profile_sql(*_TIME_SLOTS),
)

HOURLY_PROFILE = View(
    "vw_hourly_profile",
    "The 24 hours of the day.",
    f"SELECT slot AS hour, * EXCEPT (grain, slot) FROM ({_build_time_profile_sql('hour')})",
)

WEEKDAY_PATTERN = View(
    "vw_weekday_pattern",
    "The seven days of the week.",
    f"""
    SELECT slot AS day_of_week, int(slot >= 6) AS is_weekend, * EXCEPT (grain, slot)
    FROM ({_build_time_profile_sql("weekday")})
    """,
)

MONTHLY_TREND = View(
    "vw_monthly_trend",
    "Accidents per month. A month with readings but no accident shows zeros.",
    f"""
    WITH harm AS (
        SELECT trunc(date(date_time), 'month') AS month, {_HARM},
               count_if(accident_severity = 'Severe') AS severe_count, sum(adverse_weather) AS adverse_weather_count
        FROM {{vw_accidents}}
        GROUP BY ALL
    ), observed AS (SELECT DISTINCT trunc(date(date_time), 'month') AS month FROM {{vw_readings}})
    SELECT month, coalesce(accidents, 0) AS accidents, coalesce(casualties, 0) AS casualties,
           coalesce(avg_risk, 0) AS avg_risk, coalesce(fatal_count, 0) AS fatal_count,
           coalesce(severe_count, 0) AS severe_count, coalesce(adverse_weather_count, 0) AS adverse_weather_count
    FROM harm FULL JOIN observed USING (month)
    """,
)

WEATHER_RISK = View(
    "vw_weather_risk",
    "Harm per combination of weather and road condition.",
    f"SELECT weather_condition, road_condition, {_HARM} FROM {{vw_accidents}} GROUP BY ALL",
)

ROAD_RISK = View(
    "vw_road_risk",
    "Harm per road condition.",
    f"SELECT road_condition, hazardous_road, {_HARM} FROM {{vw_accidents}} GROUP BY ALL",
)

VEHICLE_RISK = View(
    "vw_vehicle_risk",
    "Harm per vehicle type.",
    f"""
    SELECT vehicle_type, vehicle_class, {_HARM}, avg(number_of_vehicles) AS avg_vehicles_involved
    FROM {{vw_accidents}}
    GROUP BY ALL
    """,
)

SEVERITY_MIX = View(
    "vw_severity_mix",
    "How each location's accidents spread over the severities.",
    """
    SELECT location_name, accident_severity, severity_score, count(*) AS accidents,
           coalesce(sum(casualties), 0) AS casualties, avg(risk_score) AS avg_risk,
           100d * count(*) / sum(count(*)) OVER (PARTITION BY location_name) AS share_pct
    FROM {vw_accidents}
    GROUP BY location_name, accident_severity, severity_score
    """,
)

TRAFFIC_KPIS = View(
    "vw_traffic_kpis",
    "One row of headline traffic figures.",
    f"""
    SELECT {_FLOW}, count(DISTINCT sensor_id) AS sensors, coalesce(sum(vehicle_count), 0) AS total_vehicles,
           max(vehicle_count) AS peak_vehicles,
           try_divide(100d * count_if(congestion_level = 'High'), count(*)) AS high_pct
    FROM {{vw_readings}}
    """,
)

ACCIDENT_KPIS = View(
    "vw_accident_kpis",
    "One row of headline accident figures.",
    f"""
    SELECT {_HARM}, count_if(accident_severity = 'Severe') AS severe_count, max(risk_score) AS max_risk,
           100 * avg(adverse_weather) AS adverse_weather_pct, 100 * avg(hazardous_road) AS hazardous_road_pct,
           100 * avg(is_peak_hour) AS peak_hour_pct, avg(casualties) AS avg_casualties
    FROM {{vw_accidents}}
    """,
)
