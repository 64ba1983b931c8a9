"""The attrition star schema: one fact row per employee."""

from __future__ import annotations

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import map_values
from starloom.marts.attrition import features, reports, views
from starloom.operators import quality
from starloom.operators.columns import create_literal_df
from starloom.operators.dimensions import build_dimension
from starloom.operators.joins import global_aggregate
from starloom.operators.profiling import profile
from starloom.plans.mart import Mart, report, table
from starloom.plans.view import get_module_views

# Dashboard sort order for degrees; other education levels default to rank 0.
EDUCATION_RANKS = {"Bachelor's": 1, "Master's": 2, "PhD": 3}
# Each rating's labels for performance, job satisfaction, work-life balance and sentiment.
RATING_LABELS = [
    (1, "Needs Improvement", "Very Low", "Very Poor", "Negative"),
    (2, "Below Average", "Low", "Poor", "Negative"),
    (3, "Average", "Neutral", "Fair", "Neutral"),
    (4, "Good", "High", "Good", "Positive"),
    (5, "Outstanding", "Very High", "Excellent", "Positive"),
]
PII_COLUMNS = ("first_name", "last_name", "gender", "gender_legacy", "marital_status")
BAND_COLUMNS = (
    "tenure_bucket",
    "age_group",
    "distance_band",
    "promotion_gap_bucket",
    "salary_band",
    "risk_segment",
)


class AttritionMart(Mart):
    """Data mart of employees, their performance reviews and exit records."""

    name = "attrition"
    source_names = ("employees",)
    views = get_module_views(views)

    @cached_property
    def staff(self) -> DataFrame:
        """Source employee rows with derived features."""
        return features.with_features(self.sources["employees"])

    @report
    def source_profile(self) -> DataFrame:
        """Profile of the raw columns: data types, nulls and distinct values."""
        return profile(self.sources["employees"])

    @table
    def dim_employee(self) -> DataFrame:
        """One row per employee."""
        return self.staff.select("employee_id", *PII_COLUMNS)

    @table
    def dim_department(self) -> DataFrame:
        """One row per department."""
        return build_dimension(self.staff, "department", "department_id")

    @table
    def dim_job_role(self) -> DataFrame:
        """One row per role."""
        return build_dimension(self.staff, "job_role", "role_id")

    @table
    def dim_education(self) -> DataFrame:
        """One row per education level."""
        levels_df = build_dimension(self.staff, "education_level", "education_id")
        return levels_df.withColumn(
            "education_rank", map_values("education_level", EDUCATION_RANKS, 0)
        )

    @table
    def dim_rating(self) -> DataFrame:
        """Lookup table of labels for ratings 1 to 5."""
        label_schema = "performance_label string, satisfaction_label string, balance_label string, sentiment string"
        return create_literal_df(
            self.spark, RATING_LABELS, f"rating int, {label_schema}"
        )

    @table
    def fact_employee(self) -> DataFrame:
        """One row per employee with dimension keys, measures and bands."""
        banded_df = features.with_salary_band(features.with_risk_segment(self.staff))
        return (
            banded_df.join(self.dim_department, "department", "left")
            .join(self.dim_job_role, "job_role", "left")
            .join(self.dim_education.drop("education_rank"), "education_level", "left")
            .drop("department", "job_role", "education_level", *PII_COLUMNS)
        )

    @table
    def department_summary(self) -> DataFrame:
        """Attrition per department."""
        return reports.department_summary(self.read(views.EMPLOYEES))

    @table
    def high_risk_employees(self) -> DataFrame:
        """Retained high-risk employees, ranked for intervention."""
        return reports.high_risk_list(
            self.read(views.EMPLOYEES).join(self.dim_employee, "employee_id")
        )

    @report
    def null_bands(self) -> DataFrame:
        """Number of employees with a null value in each band column."""
        return quality.quality_report(
            quality.check_rows(
                self.fact_employee, quality.build_null_rules(BAND_COLUMNS)
            )
        )

    def load(self) -> Self:
        """Load the tables, validate one fact row per employee, publish, store the standard reports and export as CSV."""
        self.load_tables()
        row_count_diff = F.abs(
            F.count("*") - global_aggregate(self.sources["employees"], F.count("*"))
        )
        quality.require(
            quality.check_unique(
                "repeated_employee", self.fact_employee, ["employee_id"]
            ),
            quality.check_aggregates(
                self.fact_employee, {"employee_count_differs": row_count_diff}
            ),
        )
        self.publish()
        self.store_reports(views.STANDARD_REPORTS)
        self.export_tables()
        return self
