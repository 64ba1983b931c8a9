"""DuckDB reference queries for the attrition tests. P-values are omitted because DuckDB has no t-distribution."""

from starloom.marts.expected import pct

STAFF_CTE = """
WITH resolved AS (
    SELECT *, 2024 - last_promotion_year AS promotion_gap,
           list_filter(exit_records, lambda record: record.attrition) AS exits,
           CAST(coalesce(len(exits), 0) > 0 AS INT) AS attrition_flag,
           0.30 * (6 - job_satisfaction) + 0.25 * (6 - work_life_balance) + 0.20 * (6 - performance_rating)
               + 0.05 * promotion_gap + 0.002 * distance_from_home AS risk_score,
           0.6 * performance_rating + 0.4 * job_tenure AS blend
    FROM employees
),
edges AS (
    SELECT CAST(quantile_cont(CAST(risk_score AS DOUBLE), [0.33, 0.66]) AS DECIMAL(18, 6)[]) AS cuts,
           CAST(quantile_cont(CAST(blend AS DOUBLE), [0.25, 0.5, 0.75]) AS DECIMAL(18, 6)[]) AS fourths
    FROM resolved
),
staff AS (
    SELECT resolved.*,
           list_max(list_transform(IF(attrition_flag = 1, exits, exit_records), lambda r: r.exit_interview_score))
               AS exit_score,
           CASE lower(trim(gender, ' ')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female'
                ELSE 'Non-Binary / Other' END AS gender_clean,
           CASE WHEN job_tenure BETWEEN 0 AND 2 THEN '0-2 yrs' WHEN job_tenure BETWEEN 3 AND 5 THEN '3-5 yrs'
                WHEN job_tenure BETWEEN 6 AND 10 THEN '6-10 yrs' WHEN job_tenure BETWEEN 11 AND 20 THEN '11-20 yrs'
                WHEN job_tenure BETWEEN 21 AND 100 THEN '20+ yrs' END AS tenure_bucket,
           1 + (blend > fourths[1])::INT + (blend > fourths[2])::INT + (blend > fourths[3])::INT AS salary_band,
           CASE WHEN risk_score >= cuts[2] THEN 'High Risk' WHEN risk_score >= cuts[1] THEN 'Medium Risk'
                WHEN risk_score IS NOT NULL THEN 'Low Risk' END AS risk_segment,
           IF(attrition_flag = 1, 'Left', 'Retained') AS status
    FROM resolved, edges
)
"""
_ATTRITION_AGGREGATES = """
count(*) AS headcount, coalesce(sum(attrition_flag), 0) AS leavers, 100 * avg(attrition_flag) AS attrition_pct
"""
_MEAN_AGGREGATES = """
avg(job_tenure) AS avg_tenure, avg(performance_rating) AS avg_performance, avg(job_satisfaction) AS avg_satisfaction,
avg(work_life_balance) AS avg_balance, avg(training_hours) AS avg_training_hours,
avg(promotion_gap) AS avg_promotion_gap
"""
_DEPARTMENT_MEAN_COLUMNS = (
    "avg_performance",
    "avg_satisfaction",
    "avg_balance",
    "avg_training_hours",
    "avg_tenure",
    "avg_promotion_gap",
)
_DEPARTMENT_SUBQUERY = f"(SELECT department, {_ATTRITION_AGGREGATES}, {_MEAN_AGGREGATES} FROM staff WHERE department IS NOT NULL GROUP BY ALL)"


def _scaled(name: str) -> str:
    return f"({name} - min({name}) OVER ()) / nullif(max({name}) OVER () - min({name}) OVER (), 0)"


ATTRITION_WAREHOUSE_LOAD_SQL = f"""{STAFF_CTE}
SELECT employee_id, attrition_flag, exit_score, gender_clean, tenure_bucket, salary_band, risk_score, risk_segment
FROM staff
"""

ATTRITION_KPI_SUMMARY_SQL = f"""{STAFF_CTE}
SELECT {_ATTRITION_AGGREGATES}, 100 - attrition_pct AS retention_pct, {_MEAN_AGGREGATES},
       avg(exit_score) FILTER (status = 'Left') AS avg_exit_score,
       count(*) FILTER (risk_segment = 'High Risk' AND status = 'Retained') AS high_risk_retained
FROM staff
"""

ATTRITION_DEPARTMENT_SUMMARY_SQL = f"""{STAFF_CTE}
SELECT department, headcount, leavers, attrition_pct, 100 - attrition_pct AS retention_pct,
       {", ".join(_DEPARTMENT_MEAN_COLUMNS)}, {_scaled("attrition_pct")} AS attrition_scaled,
       CAST(row_number() OVER (ORDER BY attrition_pct DESC, department) = 1 AS INT) AS is_worst
FROM {_DEPARTMENT_SUBQUERY}
"""

DEPARTMENT_HEAT_MAP_SQL = f"""{STAFF_CTE}
SELECT department, {", ".join(f"{_scaled(name)} AS {name}_scaled" for name in ("attrition_pct", *_DEPARTMENT_MEAN_COLUMNS))}
FROM {_DEPARTMENT_SUBQUERY}
"""

ATTRITION_BY_FACTOR_SQL = f"""{STAFF_CTE},
factors(factor, edges) AS (VALUES
    ('job_satisfaction', [0, 1, 2, 3, 4, 5]), ('work_life_balance', [0, 1, 2, 3, 4, 5]),
    ('performance_rating', [0, 1, 2, 3, 4, 5]), ('job_tenure', [-1, 2, 5, 10, 20, 100]),
    ('age', [17, 25, 35, 45, 55, 100]), ('distance_from_home', [-1, 10, 25, 50, 500]),
    ('promotion_gap', [-1, 2, 5, 8, 12, 100])
),
bands AS (SELECT factor, edges, unnest(range(1, len(edges))) AS band FROM factors),
levels AS (
    UNPIVOT staff
    ON job_satisfaction, work_life_balance, performance_rating, job_tenure, age, distance_from_home, promotion_gap
    INTO NAME measure VALUE level
)
SELECT factor, band, count(level) AS headcount, coalesce(sum(attrition_flag), 0) AS leavers,
       100 * avg(attrition_flag) AS attrition_pct, {pct("headcount", "(SELECT count(*) FROM staff)")} AS share_pct
FROM bands LEFT JOIN levels ON measure = factor AND level > edges[band] AND level <= edges[band + 1]
GROUP BY factor, band
"""

ATTRITION_MATRIX_SQL = f"""{STAFF_CTE}
SELECT job_satisfaction, count(*) AS headcount,
       {", ".join(f"100 * avg(attrition_flag) FILTER (work_life_balance = {n}) AS balance_{n}" for n in range(1, 6))}
FROM staff WHERE job_satisfaction IS NOT NULL AND work_life_balance BETWEEN 1 AND 5 GROUP BY ALL
"""

LEAVERS_VERSUS_STAYERS_SQL = f"{STAFF_CTE} SELECT status, count(*) AS headcount, {_MEAN_AGGREGATES} FROM staff GROUP BY ALL"

PERFORMANCE_RATING_MIX_SQL = f"""{STAFF_CTE}
SELECT performance_rating,
       ['Needs Improvement', 'Below Average', 'Average', 'Good', 'Outstanding'][performance_rating]
           AS performance_label,
       {_ATTRITION_AGGREGATES}, {pct("headcount", "(SELECT count(*) FROM staff)")} AS share_pct
FROM staff WHERE performance_rating BETWEEN 1 AND 5 GROUP BY performance_rating
"""

PERFORMANCE_EXTREMES_ATTRITION_SQL = f"""
SELECT avg(attrition_pct) FILTER (performance_rating IN (1, 2)) AS low_performer_pct,
       avg(attrition_pct) FILTER (performance_rating IN (4, 5)) AS high_performer_pct
FROM ({PERFORMANCE_RATING_MIX_SQL})
"""


def _attrition_by_rating_sql(factor: str, labels: list[str]) -> str:
    return f"""
        SELECT '{factor}' AS factor, {factor} AS rating, {labels}[rating] AS label,
               ['Negative', 'Neutral', 'Positive'][sign(rating - 3) + 2] AS sentiment, {_ATTRITION_AGGREGATES}
        FROM staff WHERE rating BETWEEN 1 AND 5 GROUP BY rating
    """


WELLBEING_ATTRITION_SQL = f"""{STAFF_CTE}
{_attrition_by_rating_sql("job_satisfaction", ["Very Low", "Low", "Neutral", "High", "Very High"])}
UNION ALL {_attrition_by_rating_sql("work_life_balance", ["Very Poor", "Poor", "Fair", "Good", "Excellent"])}
"""

DEPARTMENT_RATING_MIX_SQL = f"""{STAFF_CTE}
SELECT department, performance_rating, count(*) AS headcount,
       {pct("headcount", "sum(headcount) OVER (PARTITION BY department)")} AS share_pct
FROM staff WHERE department IS NOT NULL AND performance_rating BETWEEN 1 AND 5
GROUP BY department, performance_rating
"""

_EXIT_AGGREGATES = "count(*) AS leavers, avg(exit_score) AS avg_exit_score, avg(job_tenure) AS avg_tenure FROM gone GROUP BY ALL"

EXIT_SCORE_ANALYSIS_SQL = f"""{STAFF_CTE},
gone AS (
    SELECT *, CASE WHEN exit_score > 3 THEN 'Low Dissatisfaction' WHEN exit_score = 3 THEN 'Moderate Dissatisfaction'
                   WHEN exit_score < 3 THEN 'High Dissatisfaction' ELSE 'No Exit Interview'
              END AS exit_score_category
    FROM staff WHERE status = 'Left'
)
SELECT 'department_and_category' AS breakdown, department, exit_score_category, NULL AS tenure_bucket, {_EXIT_AGGREGATES}
UNION ALL SELECT 'department', department, NULL, NULL, {_EXIT_AGGREGATES}
UNION ALL SELECT 'tenure_bucket', NULL, NULL, tenure_bucket, {_EXIT_AGGREGATES}
"""

PROMOTION_GAP_ATTRITION_SQL = f"""{STAFF_CTE}
SELECT CASE WHEN promotion_gap BETWEEN 0 AND 2 THEN '0-2 yrs' WHEN promotion_gap BETWEEN 3 AND 5 THEN '3-5 yrs'
            WHEN promotion_gap BETWEEN 6 AND 8 THEN '6-8 yrs' WHEN promotion_gap BETWEEN 9 AND 12 THEN '9-12 yrs'
            WHEN promotion_gap BETWEEN 13 AND 100 THEN '12+ yrs' END AS promotion_gap_bucket,
       {_ATTRITION_AGGREGATES}, avg(promotion_gap) AS avg_promotion_gap
FROM staff GROUP BY ALL
"""

RISK_SEGMENT_ATTRITION_SQL = f"""{STAFF_CTE}
SELECT risk_segment, {_ATTRITION_AGGREGATES}, avg(risk_score) AS avg_risk_score FROM staff GROUP BY ALL
"""

_SATISFACTION_AGGREGATES = f"{_ATTRITION_AGGREGATES}, avg(job_satisfaction) AS avg_satisfaction FROM staff GROUP BY ALL"

GENDER_SALARY_ATTRITION_SQL = f"""{STAFF_CTE}
SELECT 'gender' AS factor, gender_clean AS label, {_SATISFACTION_AGGREGATES}
UNION ALL SELECT 'salary_band', CAST(salary_band AS VARCHAR), {_SATISFACTION_AGGREGATES}
"""

COMMUTE_ATTRITION_SQL = f"""{STAFF_CTE}
SELECT department,
       CASE WHEN distance_from_home <= 10 THEN 'Near (≤10 km)' WHEN distance_from_home <= 25 THEN 'Medium (11-25 km)'
            WHEN distance_from_home <= 50 THEN 'Far (26-50 km)' ELSE 'Very Far (50+ km)' END AS distance_band,
       {_ATTRITION_AGGREGATES}
FROM staff WHERE department IS NOT NULL AND distance_from_home BETWEEN 0 AND 500 GROUP BY ALL
"""

HIGH_RISK_EMPLOYEES_SQL = f"""{STAFF_CTE}
SELECT employee_id, first_name || ' ' || last_name AS full_name, department, job_role, risk_score,
       row_number() OVER (ORDER BY risk_score DESC, employee_id) AS priority,
       count(*) OVER (PARTITION BY department) AS department_total
FROM staff WHERE risk_segment = 'High Risk' AND status = 'Retained'
"""

_CORRELATION_COLUMNS = (
    "age",
    "job_tenure",
    "performance_rating",
    "training_hours",
    "work_life_balance",
    "job_satisfaction",
    "distance_from_home",
    "promotion_gap",
    "attrition",
    "risk_score",
)

ATTRITION_CORRELATIONS_SQL = f"""{STAFF_CTE},
cells AS (
    SELECT employee_id, unnest({list(_CORRELATION_COLUMNS)}) AS variable, unnest([{", ".join(_CORRELATION_COLUMNS)}]::DOUBLE[]) AS value
    FROM (SELECT *, attrition_flag AS attrition FROM staff)
),
variables AS (SELECT unnest({list(_CORRELATION_COLUMNS)}) AS name),
measured AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS pairs,
           IF(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b USING (employee_id)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY ALL
)
SELECT variable_a, variable_b, coalesce(pairs, 0) AS pair_count, correlation
FROM (SELECT a.name AS variable_a, b.name AS variable_b FROM variables a, variables b)
LEFT JOIN measured USING (variable_a, variable_b)
"""

TENURE_HISTOGRAM_SQL = f"""{STAFF_CTE},
ranges AS (
    SELECT status, count(*) AS n, IF(min(job_tenure) = max(job_tenure), 0.5, 0) AS pad,
           min(job_tenure) - pad AS low, (max(job_tenure) + pad - low) * 0.05 AS width
    FROM staff WHERE job_tenure IS NOT NULL GROUP BY status
),
bins AS (
    SELECT *, low + width * (bin_number - 1) AS bin_low, low + width * bin_number AS bin_high
    FROM ranges, range(1, 21) numbers(bin_number)
)
SELECT bins.status, bin_number, CAST(bin_low AS DOUBLE) AS bin_low, CAST(bin_high AS DOUBLE) AS bin_high,
       count(job_tenure) AS headcount, headcount / (n * width) AS density
FROM bins LEFT JOIN staff
    ON staff.status = bins.status AND job_tenure >= bin_low AND (job_tenure < bin_high OR bin_number = 20)
GROUP BY bins.status, bin_number, bin_low, bin_high, n, width
"""

RISK_SCORE_EVALUATION_SQL = f"""{STAFF_CTE},
scored AS (
    SELECT risk_score, attrition_flag AS actual, CAST(risk_segment = 'High Risk' AS INT) AS predicted
    FROM staff WHERE risk_score IS NOT NULL
),
classes AS (
    SELECT class, count(*) FILTER (actual = class) AS support, count(*) FILTER (predicted = class) AS called,
           count(*) FILTER (actual = class AND predicted = class) AS found,
           coalesce(found / nullif(called, 0), 0) AS p, coalesce(found / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM range(2) labels(class) LEFT JOIN scored ON true GROUP BY class
),
report(report_row, precision_score, recall_score, f1_score, support) AS (
    SELECT CAST(class AS VARCHAR), p, r, f, support FROM classes
    UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(support) FROM classes
    UNION ALL SELECT 'weighted', {", ".join(f"sum({metric} * support) / greatest(sum(support), 1)" for metric in "prf")},
                     sum(support)
              FROM classes
)
SELECT *, (SELECT coalesce(avg(CAST(actual = predicted AS INT)), 0) FROM scored) AS accuracy,
       (SELECT avg((sign(a.risk_score - b.risk_score) + 1) / 2) FROM scored a, scored b
        WHERE a.actual = 1 AND b.actual = 0) AS roc_auc
FROM report
"""
