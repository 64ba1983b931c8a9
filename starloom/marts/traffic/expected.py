"""Reference DuckDB SQL that computes the expected traffic results for the tests."""

from starloom.marts.expected import month_start, pct

_CONTEXT_COLUMNS = f"""
CASE location_name WHEN 'Downtown' THEN 'Urban Core' WHEN 'Highway' THEN 'Highway'
     WHEN 'Residential Zone' THEN 'Residential' WHEN 'Industrial Area' THEN 'Industrial'
     WHEN 'Suburbs' THEN 'Suburban' ELSE 'Other' END AS zone_type,
hour(date_time) AS hour, isodow(date_time) AS weekday, {month_start("date_time")} AS month,
CASE WHEN hour BETWEEN 7 AND 10 THEN 'Morning Peak' WHEN hour BETWEEN 11 AND 13 THEN 'Midday'
     WHEN hour BETWEEN 17 AND 20 THEN 'Evening Peak' WHEN hour >= 21 OR hour <= 5 THEN 'Off-Peak Night'
     ELSE 'Off-Peak Day' END AS time_of_day,
IF(time_of_day IN ('Morning Peak', 'Evening Peak'), 1, 0) AS is_peak_hour
"""
_SCORED_CTE = f"""
WITH flow AS (
    SELECT *, {_CONTEXT_COLUMNS},
           0.6 * vehicle_count / nullif(max(vehicle_count) OVER (), 0)
               + 0.4 * (1 - average_speed / nullif(max(average_speed) OVER (), 0)) AS congestion_index,
           list_position(['Low', 'Moderate', 'High'], congestion_level) AS level_number
    FROM sensor_readings
),
harm AS (
    SELECT *, {_CONTEXT_COLUMNS}, list_position(['Minor', 'Moderate', 'Severe', 'Fatal'], accident_severity) AS severity_score,
           severity_score * ln(IF(casualties > -2, casualties + 2.0, NULL)) * number_of_vehicles AS risk_score,
           CASE vehicle_type WHEN 'Bicycle' THEN 'Non-Motorised' WHEN 'Motorcycle' THEN 'Two-Wheeler'
                WHEN 'Car' THEN 'Light Motor' WHEN 'Bus' THEN 'Heavy Motor' WHEN 'Truck' THEN 'Heavy Motor'
                ELSE 'Other' END AS vehicle_class,
           IF(weather_condition IN ('Fog', 'Snow', 'Storm'), 1, 0) AS adverse_weather,
           IF(road_condition IN ('Icy', 'Under Construction'), 1, 0) AS hazardous_road,
           IF(severity_score >= 3, 1, 0) AS is_fatal_or_severe
    FROM (SELECT DISTINCT * FROM accidents)
)
"""
_FLOW_AGGREGATES = """
count(*) AS readings, avg(vehicle_count) AS avg_vehicles, avg(average_speed) AS avg_speed,
avg(congestion_index) AS avg_congestion, count(*) FILTER (level_number = 3) AS high_readings
"""
_SENSOR_AGGREGATES = """
count(DISTINCT sensor_id) AS sensors, coalesce(sum(vehicle_count), 0) AS total_vehicles,
max(vehicle_count) AS peak_vehicles
"""
_ACCIDENT_AGGREGATES = """
count(*) AS accidents, coalesce(sum(casualties), 0) AS casualties, avg(severity_score) AS avg_severity,
avg(risk_score) AS avg_risk, count(*) FILTER (severity_score = 4) AS fatal_count,
100 * avg(is_fatal_or_severe) AS fatal_severe_pct
"""
_SEVERE_COUNT = "count(*) FILTER (severity_score = 3) AS severe_count"


def _traffic_and_accidents_sql(slot_expr: str) -> str:
    return f"""(
        SELECT slot, coalesce(readings, 0) AS readings, avg_vehicles, avg_speed, avg_congestion,
               coalesce(high_readings, 0) AS high_readings, coalesce(accidents, 0) AS accidents,
               coalesce(casualties, 0) AS casualties, coalesce(fatal_count, 0) AS fatal_count,
               coalesce(avg_risk, 0) AS avg_risk
        FROM (SELECT {slot_expr} AS slot, {_FLOW_AGGREGATES} FROM flow GROUP BY ALL)
        FULL JOIN (SELECT {slot_expr} AS slot, {_ACCIDENT_AGGREGATES} FROM harm GROUP BY ALL) USING (slot)
    )"""


def _worst_case_sql(
    finding: str, table: str, label_column: str, score_expr: str
) -> str:
    return f"""(
        SELECT '{finding}' AS finding, {label_column} AS label, {score_expr} AS score
        FROM {table} WHERE {label_column} IS NOT NULL GROUP BY ALL HAVING score IS NOT NULL
        ORDER BY round(score, 10) DESC, label LIMIT 1
    )"""


def _value_distribution_sql(table: str, *columns: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS label, count(*) AS row_count,
               {pct("row_count", "sum(row_count) OVER ()")} AS share_pct, min(date_time) AS first_seen,
               max(date_time) AS last_seen
        FROM {table} GROUP BY {column}
        """ for column in columns)


TRAFFIC_WAREHOUSE_LOAD_SQL = f"""{_SCORED_CTE}
SELECT location_name, zone_type, count(sensor_id) AS readings, count(DISTINCT sensor_id) AS sensors,
       coalesce(sum(vehicle_count), 0) AS total_vehicles, avg(congestion_index) AS avg_congestion,
       count(accident_id) AS accidents, coalesce(sum(casualties), 0) AS casualties,
       100 * avg(is_fatal_or_severe) AS fatal_severe_pct, coalesce(sum(risk_score), 0) AS total_risk,
       1000 * count(accident_id) / nullif(total_vehicles, 0) AS accidents_per_1000_vehicles
FROM (SELECT * FROM flow UNION ALL BY NAME SELECT * FROM harm) GROUP BY location_name, zone_type
"""

TRAFFIC_VALUE_DOMAINS_SQL = f"""
{_value_distribution_sql("sensor_readings", "location_name", "congestion_level")}
UNION ALL {_value_distribution_sql("accidents", "location_name", "weather_condition", "road_condition")}
UNION ALL {_value_distribution_sql("accidents", "vehicle_type", "accident_severity", "traffic_density")}
"""

SENSOR_CONGESTION_FEATURES_SQL = f"""{_SCORED_CTE}
SELECT sensor_id, location_name, date_time, congestion_index,
       CASE WHEN average_speed >= 80 THEN 'Very Fast (80+ kmh)' WHEN average_speed >= 60 THEN 'Fast (60-79 kmh)'
            WHEN average_speed >= 40 THEN 'Moderate (40-59 kmh)' WHEN average_speed >= 20 THEN 'Slow (20-39 kmh)'
            WHEN average_speed < 20 THEN 'Very Slow (<20 kmh)' END AS speed_category,
       CASE WHEN vehicle_count > 400 THEN 'Very High (400+)' WHEN vehicle_count > 300 THEN 'High (301-400)'
            WHEN vehicle_count > 200 THEN 'Medium (201-300)' WHEN vehicle_count > 100 THEN 'Low (101-200)'
            WHEN vehicle_count <= 100 THEN 'Very Low (0-100)' END AS volume_band,
       level_number, time_of_day, is_peak_hour
FROM flow
"""

ACCIDENT_RISK_FEATURES_SQL = f"""{_SCORED_CTE}
SELECT accident_id, severity_score, risk_score,
       CASE WHEN risk_score > 30 THEN 'Critical Hazard' WHEN risk_score > 15 THEN 'High Hazard'
            WHEN risk_score > 5 THEN 'Moderate Hazard' WHEN risk_score <= 5 THEN 'Low Hazard' END AS hazard_level,
       vehicle_class, adverse_weather, hazardous_road, is_fatal_or_severe
FROM harm
"""

TRAFFIC_BY_LOCATION_SQL = f"""{_SCORED_CTE}
SELECT location_name, zone_type, {_FLOW_AGGREGATES}, {_SENSOR_AGGREGATES}, min(average_speed) AS min_speed,
       max(congestion_index) AS max_congestion
FROM flow GROUP BY ALL
"""

CONGESTION_LEVEL_MIX_SQL = f"""{_SCORED_CTE}
SELECT location_name, congestion_level, level_number, count(*) AS readings,
       {pct("readings", "sum(readings) OVER (PARTITION BY location_name)")} AS share_pct
FROM flow GROUP BY location_name, congestion_level, level_number
"""

CONGESTION_HOTSPOTS_SQL = f"""{_SCORED_CTE}
SELECT location_name, time_of_day, count(*) AS readings, avg(vehicle_count) AS avg_vehicles,
       avg(congestion_index) AS avg_congestion, avg(IF(congestion_level = 'Low', 100, 0)) AS low_pct,
       avg(IF(congestion_level = 'Moderate', 100, 0)) AS moderate_pct,
       avg(IF(congestion_level = 'High', 100, 0)) AS high_pct
FROM flow GROUP BY ALL
"""

PEAK_HOUR_HOTSPOTS_SQL = f"""
SELECT * FROM ({CONGESTION_HOTSPOTS_SQL}) WHERE time_of_day IN ('Morning Peak', 'Evening Peak')
"""

TRAFFIC_TIME_PROFILE_SQL = f"""{_SCORED_CTE}
SELECT * EXCLUDE (avg_congestion, high_readings) FROM (
    SELECT 'hour' AS grain, * FROM {_traffic_and_accidents_sql("hour")}
    UNION ALL SELECT 'weekday', * FROM {_traffic_and_accidents_sql("weekday")}
    UNION ALL SELECT 'month', * FROM {_traffic_and_accidents_sql("CAST(strftime(month, '%Y%m') AS INT)")}
)
"""

TRAFFIC_HOURLY_PROFILE_SQL = f"{_SCORED_CTE} SELECT slot AS hour, * EXCLUDE (slot) FROM {_traffic_and_accidents_sql('hour')}"

TRAFFIC_WEEKDAY_PATTERN_SQL = f"""{_SCORED_CTE}
SELECT slot AS day_of_week, IF(slot IN (6, 7), 1, 0) AS is_weekend, * EXCLUDE (slot) FROM {_traffic_and_accidents_sql("weekday")}
"""

TRAFFIC_KPI_SUMMARY_SQL = f"""{_SCORED_CTE}
SELECT {_FLOW_AGGREGATES}, {_SENSOR_AGGREGATES}, avg(IF(congestion_level = 'High', 100, 0)) AS high_pct FROM flow
"""

ACCIDENT_KPI_SUMMARY_SQL = f"""{_SCORED_CTE}
SELECT {_ACCIDENT_AGGREGATES}, {_SEVERE_COUNT}, max(risk_score) AS max_risk, 100 * avg(adverse_weather) AS adverse_weather_pct,
       100 * avg(hazardous_road) AS hazardous_road_pct, 100 * avg(is_peak_hour) AS peak_hour_pct,
       avg(casualties) AS avg_casualties
FROM harm
"""

ACCIDENT_PRONE_AREAS_SQL = f"""{_SCORED_CTE}
SELECT location_name, zone_type, {_ACCIDENT_AGGREGATES}, {_SEVERE_COUNT}, coalesce(sum(risk_score), 0) AS total_risk FROM harm GROUP BY ALL
"""

ACCIDENT_MONTHLY_TREND_SQL = f"""{_SCORED_CTE}
SELECT month, count(accident_id) AS accidents, coalesce(sum(casualties), 0) AS casualties,
       coalesce(avg(risk_score), 0) AS avg_risk, count(*) FILTER (severity_score = 4) AS fatal_count, {_SEVERE_COUNT},
       count(*) FILTER (adverse_weather = 1) AS adverse_weather_count
FROM (SELECT month FROM flow UNION SELECT month FROM harm) LEFT JOIN harm USING (month) GROUP BY month
"""

ACCIDENT_SEVERITY_MIX_SQL = f"""{_SCORED_CTE}
SELECT location_name, accident_severity, severity_score, count(*) AS accidents,
       coalesce(sum(casualties), 0) AS casualties, avg(risk_score) AS avg_risk,
       {pct("count(*)", "sum(count(*)) OVER (PARTITION BY location_name)")} AS share_pct
FROM harm GROUP BY location_name, accident_severity, severity_score
"""

WEATHER_ROAD_RISK_SQL = f"{_SCORED_CTE} SELECT weather_condition, road_condition, {_ACCIDENT_AGGREGATES} FROM harm GROUP BY ALL"

ROAD_CONDITION_RISK_SQL = f"{_SCORED_CTE} SELECT road_condition, hazardous_road, {_ACCIDENT_AGGREGATES} FROM harm GROUP BY ALL"

VEHICLE_RISK_PROFILE_SQL = f"""{_SCORED_CTE}
SELECT vehicle_type, vehicle_class, {_ACCIDENT_AGGREGATES}, avg(number_of_vehicles) AS avg_vehicles_involved FROM harm GROUP BY ALL
"""

TRAFFIC_WORST_CASES_SQL = f"""{_SCORED_CTE}
{_worst_case_sql("dangerous_location", "harm", "location_name", "sum(risk_score)")}
UNION ALL {_worst_case_sql("congestion_hotspot", "flow", "location_name", "avg(congestion_index)")}
UNION ALL {_worst_case_sql("riskiest_vehicle", "harm", "vehicle_type", "avg(risk_score)")}
UNION ALL {_worst_case_sql("riskiest_weather", "harm", "weather_condition", "avg(risk_score)")}
"""

ACCIDENT_TRAINING_TABLE_SQL = """
SELECT accident_id, dense_rank() OVER (ORDER BY location_name NULLS LAST) - 1 AS location_code,
       dense_rank() OVER (ORDER BY weather_condition NULLS LAST) - 1 AS weather_code,
       dense_rank() OVER (ORDER BY road_condition NULLS LAST) - 1 AS road_code,
       dense_rank() OVER (ORDER BY vehicle_type NULLS LAST) - 1 AS vehicle_code, hour(date_time) AS accident_hour,
       IF(accident_hour IN (7, 8, 9, 10, 17, 18, 19, 20), 1, 0) AS is_peak_hour,
       IF(isodow(date_time) > 5, 1, 0) AS is_weekend, month(date_time) AS accident_month,
       quarter(date_time) AS accident_quarter, number_of_vehicles,
       CASE traffic_density WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 END AS density_level,
       IF(weather_condition IN ('Fog', 'Snow', 'Storm'), 1, 0) AS adverse_weather,
       IF(road_condition IN ('Icy', 'Under Construction'), 1, 0) AS hazardous_road,
       IF(accident_severity IN ('Fatal', 'Severe'), 1, 0) AS is_fatal_or_severe
FROM (SELECT DISTINCT * FROM accidents)
"""
