"""Entry points of the attrition mart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import flag
from starloom.marts.attrition import reports, views
from starloom.marts.attrition.features import with_risk_segment, with_salary_band
from starloom.marts.attrition.tables import AttritionMart
from starloom.ml.metrics import evaluate
from starloom.operators import statistics
from starloom.operators.distributions import histogram
from starloom.plans.view import View

TESTED_MEASURES = (
    "job_satisfaction",
    "work_life_balance",
    "performance_rating",
    "job_tenure",
    "training_hours",
    "distance_from_home",
    "promotion_gap",
)
CORRELATED_MEASURES = ("age", *TESTED_MEASURES, "risk_score")


def _load_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    return AttritionMart.over(spark, source_dir).staff


def _read_view(
    spark: SparkSession,
    source_dir: str,
    view: View,
    *transforms: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Query a view directly over the source data, applying only the quantile banding transforms it needs."""
    mart = AttritionMart.over(spark, source_dir)
    staff = mart.staff
    for transform in transforms:
        staff = transform(staff)
    return mart.read(view, vw_employees=staff)


def attrition_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the source, load the star schema, write reports and exports, and return the employee fact table."""
    fact_df = AttritionMart.stored(spark, source_dir).load().fact_employee
    outcome_columns = ["employee_id", "attrition_flag", "exit_score"]
    return fact_df.select(
        *outcome_columns,
        "gender_clean",
        "tenure_bucket",
        "salary_band",
        "risk_score",
        "risk_segment",
    )


def attrition_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the company-wide attrition KPIs."""
    return _read_view(spark, source_dir, views.KPI_SUMMARY, with_risk_segment)


def attrition_department_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise attrition and employee measures by department, flagging the highest attrition rate."""
    return reports.department_summary(_load_staff(spark, source_dir))


def department_heat_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min-max scale the department measures so they can share one heat map colour scale."""
    return reports.department_heat_map(_load_staff(spark, source_dir))


def attrition_by_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the attrition rate for each band of seven employee factors."""
    return reports.attrition_by_factor(_load_staff(spark, source_dir))


def attrition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot attrition rates by job satisfaction and work-life balance."""
    return reports.attrition_matrix(_load_staff(spark, source_dir))


def leavers_versus_stayers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the mean measures of leavers and retained employees."""
    return _read_view(spark, source_dir, views.LEAVERS_VERSUS_STAYERS)


def performance_rating_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distribution of performance ratings and the attrition rate for each rating."""
    return _read_view(spark, source_dir, views.RATING_MIX)


def performance_extremes_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the attrition rates of low and high performers."""
    return _read_view(spark, source_dir, views.RATING_EXTREMES)


def wellbeing_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return attrition by self-reported job satisfaction and work-life balance."""
    return _read_view(spark, source_dir, views.WELLBEING)


def department_rating_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distribution of performance ratings within each department."""
    return _read_view(spark, source_dir, views.DEPARTMENT_RATING_MIX)


def exit_score_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise leavers' exit interview scores by department, score category and tenure bucket."""
    return _read_view(spark, source_dir, views.EXIT_SCORES)


def promotion_gap_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return attrition by years since the last promotion."""
    return _read_view(spark, source_dir, views.PROMOTION_GAP)


def risk_segment_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual attrition in the low, medium and high risk segments."""
    return _read_view(spark, source_dir, views.RISK_SEGMENTS, with_risk_segment)


def gender_salary_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return attrition and satisfaction by gender and by salary band."""
    return _read_view(spark, source_dir, views.GENDER_AND_SALARY, with_salary_band)


def commute_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return attrition by department and commute distance band."""
    return _read_view(spark, source_dir, views.COMMUTE_BY_DEPARTMENT)


def high_risk_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export and return all retained high-risk employees; the top 20 by priority form the action list."""
    mart = AttritionMart.over(spark, source_dir)
    high_risk_df = reports.high_risk_list(with_risk_segment(mart.staff))
    mart.outputs().export_csv("high_risk_employees", high_risk_df)
    return high_risk_df


def attrition_t_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run t-tests comparing leavers and stayers on seven measures."""
    results_df = statistics.t_tests(
        _load_staff(spark, source_dir), F.col("attrition_flag") == 1, TESTED_MEASURES
    )
    return results_df.withColumnsRenamed(
        {
            "first_count": "leavers",
            "second_count": "stayers",
            "first_mean": "leaver_mean",
            "second_mean": "stayer_mean",
        }
    )


def satisfaction_attrition_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a t-test comparing attrition between dissatisfied (rating <= 2) and satisfied (rating >= 4) employees."""
    non_neutral_df = _load_staff(spark, source_dir).filter("job_satisfaction <> 3")
    result_df = statistics.t_tests(
        non_neutral_df, F.col("job_satisfaction") <= 2, ["attrition_flag"]
    ).drop("measure")
    return result_df.withColumnsRenamed(
        {
            "first_count": "dissatisfied",
            "second_count": "satisfied",
            "first_mean": "dissatisfied_rate",
            "second_mean": "satisfied_rate",
        }
    )


def attrition_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the correlation matrix of the employee measures, the risk score and attrition."""
    staff = _load_staff(spark, source_dir).withColumnRenamed(
        "attrition_flag", "attrition"
    )
    return statistics.correlation_matrix(staff, [*CORRELATED_MEASURES, "attrition"])


def attrition_top_drivers(
    spark: SparkSession, source_dir: str, k: int = 5
) -> DataFrame:
    """Return the `k` measures most strongly correlated with attrition, with direction and p-value."""
    top_features_df = statistics.top_correlated_features(
        _load_staff(spark, source_dir), "attrition_flag", CORRELATED_MEASURES, k
    )
    return top_features_df.select(
        F.col("measure").alias("driver"),
        F.col("position").alias("driver_rank"),
        "pair_count",
        "correlation",
        F.when(F.col("correlation") > 0, "risk")
        .otherwise("protective")
        .alias("direction"),
        "p_value",
    )


def training_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a linear regression of performance rating on training hours and test its significance."""
    return statistics.linear_trend(
        _load_staff(spark, source_dir), "training_hours", "performance_rating"
    )


def tenure_histogram(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Compute tenure histograms for leavers and retained employees."""
    staff = _load_staff(spark, source_dir).withColumn(
        "status", F.expr("IF(attrition_flag = 1, 'Left', 'Retained')")
    )
    return histogram(staff, "status", "job_tenure", bins).withColumnRenamed(
        "row_count", "headcount"
    )


def risk_score_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a classification report for the risk score, treating the high risk segment as predicted attrition."""
    scored_df = with_risk_segment(_load_staff(spark, source_dir)).dropna(
        subset="risk_score"
    )
    predicted = flag(F.col("risk_segment") == "High Risk")
    return evaluate(
        scored_df, F.col("attrition_flag"), predicted, F.col("risk_score")
    ).class_report(spark)
