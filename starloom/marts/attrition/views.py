"""Attrition reporting views over the denormalized employee fact table."""

from starloom.plans.view import View

_OUTCOME = "count(*) AS headcount, count_if(attrition_flag = 1) AS leavers, 100 * avg(attrition_flag) AS attrition_pct"
_MEANS = """
    avg(job_tenure) AS avg_tenure, avg(performance_rating) AS avg_performance,
    avg(job_satisfaction) AS avg_satisfaction, avg(work_life_balance) AS avg_balance,
    avg(training_hours) AS avg_training_hours, avg(promotion_gap) AS avg_promotion_gap
"""

EMPLOYEES = View(
    "vw_employees",
    "The employee fact with the names of its department and role.",
    """
    SELECT *
    FROM {fact_employee}
    LEFT JOIN {dim_department} USING (department_id)
    LEFT JOIN {dim_job_role} USING (role_id)
    """,
)

KPI_SUMMARY = View(
    "vw_kpi_summary",
    "One row of company-wide figures. Leavers are not counted among those at high risk.",
    f"""
    SELECT {_OUTCOME}, 100 - 100 * avg(attrition_flag) AS retention_pct, {_MEANS},
           avg(exit_score) FILTER (WHERE attrition_flag = 1) AS avg_exit_score,
           count_if(risk_segment = 'High Risk' AND attrition_flag = 0) AS high_risk_retained
    FROM {{vw_employees}}
    """,
)

LEAVERS_VERSUS_STAYERS = View(
    "vw_leavers_versus_stayers",
    "The mean measures of those who left and those who stayed.",
    f"""
    SELECT IF(attrition_flag = 1, 'Left', 'Retained') AS status, count(*) AS headcount, {_MEANS}
    FROM {{vw_employees}}
    GROUP BY ALL
    """,
)

RATING_MIX = View(
    "vw_rating_mix",
    "Each performance rating's share of all employees and its attrition.",
    f"""
    WITH rated AS (SELECT performance_rating, {_OUTCOME} FROM {{vw_employees}} GROUP BY performance_rating)
    SELECT performance_rating, performance_label, headcount, leavers, attrition_pct,
           100d * headcount / (SELECT count(*) FROM {{vw_employees}}) AS share_pct
    FROM rated JOIN {{dim_rating}} ON rating = performance_rating
    """,
)

RATING_EXTREMES = View(
    "vw_rating_extremes",
    "One row: the mean attrition rate of the two lowest performance ratings and of the two highest.",
    """
    SELECT avg(attrition_pct) FILTER (WHERE performance_rating <= 2) AS low_performer_pct,
           avg(attrition_pct) FILTER (WHERE performance_rating >= 4) AS high_performer_pct
    FROM {vw_rating_mix}
    """,
)

WELLBEING = View(
    "vw_wellbeing",
    "Attrition at each named level of job satisfaction and of work-life balance.",
    f"""
    WITH rated AS (
        SELECT factor, rating, {_OUTCOME}
        FROM {{vw_employees}} UNPIVOT (rating FOR factor IN (job_satisfaction, work_life_balance))
        GROUP BY factor, rating
    )
    SELECT factor, rating, IF(factor = 'job_satisfaction', satisfaction_label, balance_label) AS label, sentiment,
           headcount, leavers, attrition_pct
    FROM rated JOIN {{dim_rating}} USING (rating)
    """,
)

DEPARTMENT_RATING_MIX = View(
    "vw_department_rating_mix",
    "How each department's rated employees spread over the performance ratings.",
    """
    SELECT department, performance_rating, count(*) AS headcount,
           100d * count(*) / sum(count(*)) OVER (PARTITION BY department) AS share_pct
    FROM {vw_employees}
    WHERE department IS NOT NULL AND performance_rating BETWEEN 1 AND 5
    GROUP BY department, performance_rating
    """,
)

EXIT_SCORES = View(
    "vw_exit_scores",
    "Leavers' interview scores by department and score category, by department alone, and by tenure.",
    """
    SELECT CASE WHEN grouping(exit_score_category) = 0 THEN 'department_and_category'
                WHEN grouping(department) = 0 THEN 'department'
                ELSE 'tenure_bucket' END AS breakdown,
           department, exit_score_category, tenure_bucket,
           count(*) AS leavers, avg(exit_score) AS avg_exit_score, avg(job_tenure) AS avg_tenure
    FROM {vw_employees}
    WHERE attrition_flag = 1
    GROUP BY GROUPING SETS ((department, exit_score_category), (department), (tenure_bucket))
    """,
)

PROMOTION_GAP = View(
    "vw_promotion_gap",
    "Attrition by the years since the last promotion.",
    f"""
    SELECT promotion_gap_bucket, {_OUTCOME}, avg(promotion_gap) AS avg_promotion_gap
    FROM {{vw_employees}}
    GROUP BY promotion_gap_bucket
    """,
)

RISK_SEGMENTS = View(
    "vw_risk_segments",
    "Actual attrition in each risk segment, which shows whether the score separates leavers.",
    f"""
    SELECT risk_segment, {_OUTCOME}, avg(double(risk_score)) AS avg_risk_score
    FROM {{vw_employees}}
    GROUP BY risk_segment
    """,
)

GENDER_AND_SALARY = View(
    "vw_gender_and_salary",
    "Attrition and job satisfaction by gender and by salary band.",
    f"""
    SELECT factor, label, {_OUTCOME}, avg(job_satisfaction) AS avg_satisfaction
    FROM {{vw_employees}}
    LATERAL VIEW stack(2, 'gender', gender_clean, 'salary_band', string(salary_band)) AS factor, label
    GROUP BY factor, label
    """,
)

COMMUTE_BY_DEPARTMENT = View(
    "vw_commute_by_department",
    "Attrition by distance from home within each department.",
    f"""
    SELECT department, distance_band, {_OUTCOME}
    FROM {{vw_employees}}
    WHERE department IS NOT NULL AND distance_band IS NOT NULL
    GROUP BY department, distance_band
    """,
)

STANDARD_REPORTS = (
    KPI_SUMMARY,
    LEAVERS_VERSUS_STAYERS,
    RATING_MIX,
    EXIT_SCORES,
    RISK_SEGMENTS,
)
