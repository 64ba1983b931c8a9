"""Unit tests for the cleaning, data quality, join, time series, dimension and customer analytics operators."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.ingest.expected import ORDER_LINE_COUNTS_SQL
from starloom.ingest.queries import median_mode_imputation, order_line_profile
from starloom.operators import (
    cleaning,
    columns,
    customers,
    dedup,
    dimensions,
    distributions,
    joins,
    quality,
    series,
)
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of


def test_normalize_names_adds_suffix_to_duplicates():
    assert columns.normalize_names([" Last Name", "gender", "Gender"]) == [
        "last_name",
        "gender",
        "gender_2",
    ]


def test_conform_to_schema_casts_renames_and_adds_missing_columns(frame):
    raw_df = frame(
        "key string, extra string",
        [(value, "x") for value in ("112.0", "12.5", "n/a", str(2**53 + 1))],
    )
    typed_df = columns.conform_to_schema(
        raw_df,
        "id bigint, unit string, note string",
        aliases={"key": "id"},
        defaults={"unit": "EA"},
    )
    assert rows_of(typed_df) == [
        (key, "EA", None) for key in (112, None, None, 2**53 + 1)
    ]


def test_first_per_key_respects_sort_order(frame):
    df = frame(
        "id int, left boolean, score int",
        [(1, False, 5), (1, True, None), (1, True, 2), (2, None, None)],
    )
    deduplicated_df = dedup.first_per_key(
        df, ["id"], [F.desc_nulls_last("left"), F.desc_nulls_last("score")]
    )
    assert_same_rows(deduplicated_df, [(1, True, 2), (2, None, None)])


def test_imputation_rounds_and_breaks_ties_as_documented(frame):
    df = frame(
        "n int, label string, nothing string",
        [(2, "b", None), (3, "a", None), (None, None, None)],
    )
    assert rows_of(cleaning.impute_median(df, {"n": "int"}))[-1][0] == 3
    assert rows_of(cleaning.impute_median(df, {"n": "double"}))[-1][0] == 2.5
    assert rows_of(cleaning.impute_mean(df, "n"))[-1][0] == 2
    assert rows_of(cleaning.impute_mode(df, ["label", "nothing"]))[-1] == (
        None,
        "a",
        None,
    )


def test_filled_cell_count_excludes_values_that_cannot_be_imputed(spark, sources):
    order_lines = [{"sale_id": 1, "quantity": 2, "territory": "North"}, {"sale_id": 2}]
    imputed_df = median_mode_imputation(spark, sources(order_lines=order_lines))
    assert_same_rows(
        imputed_df.select("quantity", "freight", "filled_cells"),
        [(2, None, 0), (2, None, 2)],
    )


def test_impute_outliers_uses_only_in_range_values(frame):
    df = frame("pulse double", [(40.0,), (60.0,), (900.0,), (901.0,), (None,)])
    assert rows_of(cleaning.impute_outliers(df, {"pulse": (40, 180)})) == [
        (40,),
        (60,),
        (50,),
        (50,),
        (50,),
    ]


def test_quality_checks_report_issue_counts(frame):
    child_df = frame("parent int, amount int", [(1, 5), (2, 5), (2, 5), (None, 5)])
    parent_df = frame("parent int, amount int", [(1, 10), (1, 9)])
    report_df = quality.quality_report(
        quality.check_foreign_key("orphan_rows", child_df, parent_df, "parent"),
        quality.check_foreign_key(
            "orphan_keys", child_df, parent_df, "parent", count_keys=True
        ),
        quality.check_foreign_key(
            "orphan_or_null", child_df, parent_df, "parent", nulls_pass=False
        ),
        quality.check_unique("repeats", child_df, ["parent"]),
        quality.check_totals_match("totals", parent_df, child_df, {"amount": "amount"}),
        quality.check_totals_match(
            "rough_totals", parent_df, child_df, {"amount": "amount"}, tolerance=2
        ),
        quality.check_not_empty("empty", [child_df, parent_df.limit(0)]),
    )
    issue_counts = {
        "orphan_rows": 2,
        "orphan_keys": 1,
        "orphan_or_null": 3,
        "repeats": 1,
        "totals": 1,
        "empty": 1,
    }
    assert_same_rows(
        report_df,
        [
            ("rough_totals", 0, "PASS"),
            *((name, n, "FAIL") for name, n in issue_counts.items()),
        ],
    )
    assert rows_of(quality.summarize_quality_report(report_df)) == [(7, 1, 6)]


def test_require_raises_with_failed_check_name(frame):
    with pytest.raises(quality.DataQualityError, match="repeats: 1"):
        quality.require(
            quality.check_unique("repeats", frame("id int", [(1,), (1,)]), ["id"])
        )


@pytest.mark.parametrize("dataset", ["awkward_dir", "sample_dir"])
def test_profile_counts_and_samples_every_column(request, spark, dataset):
    source_dir = request.getfixturevalue(dataset)
    profile_df = order_line_profile(spark, source_dir)
    assert_matches_sql(
        profile_df.drop("data_type", "sample_value"), ORDER_LINE_COUNTS_SQL, source_dir
    )
    column_stats = {row.column_name: row for row in profile_df.collect()}
    assert all(
        (row.sample_value is None) == (row.distinct_count == 0)
        for row in column_stats.values()
    )
    assert (
        column_stats["sales_channel"].data_type,
        column_stats["sales_channel"].sample_value,
    ) == ("string", "Internet")


def test_join_lookup_allows_aqe_skew_join_optimization(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id % 999, 0) AS key", "xxhash64(id) AS load"
    )
    dimension_df = dedup.deduplicate_by_key(
        spark.range(2000).selectExpr("id % 999 AS key", "'x' AS label"), ["key"]
    )
    joined_df = joins.join_lookup(fact_df, dimension_df, "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_percent_of_total_treats_null_key_as_a_group(frame):
    sales_df = frame("shop string, amount int", [(None, 1), (None, 3), ("a", 0)])
    shares_df = distributions.with_percent_of_total(
        sales_df, "amount", "share", within=["shop"]
    )
    assert_same_rows(shares_df, [(None, 1, 25.0), (None, 3, 75.0), ("a", 0, None)])


def test_histogram_bin_edges(frame):
    df = frame(
        "kind string, x int",
        [("wide", 0), ("wide", 5), ("wide", 10), ("flat", 3), ("none", None)],
    )
    expected = [
        ("wide", 1, 0.0, 5.0, 1, 1 / 15),
        ("wide", 2, 5.0, 10.0, 2, 2 / 15),
        ("flat", 1, 2.5, 3.0, 0, 0.0),
        ("flat", 2, 3.0, 3.5, 1, 2.0),
    ]
    assert_same_rows(distributions.histogram(df, "kind", "x", bins=2), expected)


def test_box_stats_clamps_whiskers_to_quartiles(frame):
    df = frame("key int, x int", [(1, x) for x in (0, 0, 0, 100)])
    assert rows_of(distributions.box_stats(df, ["key"], "x")) == [
        (1, 4, 0, 0, 25, 0, 25, 1)
    ]


def test_period_and_calendar_growth_with_missing_month(frame):
    sales_df = frame(
        "day date, amount int",
        [(date(2024, 1, 9), 10), (date(2024, 2, 9), 20), (date(2024, 4, 9), 30)],
    )
    monthly_df = series.resample(
        sales_df, [], "day", ["month"], {"amount": F.sum("amount")}
    )
    period_growth_df = series.with_period_growth(
        monthly_df, ["grain"], "period", "amount"
    ).select("amount", "growth_pct")
    calendar_growth_df = series.with_calendar_growth(monthly_df, [], "amount").select(
        "amount", "growth_pct"
    )
    assert_same_rows(period_growth_df, [(10, None), (20, 100.0), (30, 50.0)])
    assert_same_rows(calendar_growth_df, [(10, None), (20, 100.0), (30, None)])


def test_fill_gaps_zero_fills_missing_periods(frame):
    monthly_df = frame(
        "key int, month date, amount int",
        [(1, date(2023, 12, 1), 5), (1, date(2024, 2, 1), 7)],
    )
    filled_df = series.fill_gaps(monthly_df, ["key"], "month", F.lit(1))
    assert_same_rows(filled_df, [*rows_of(monthly_df), (1, date(2024, 1, 1), 0)])


def test_surrogate_keys_follow_sorted_or_first_seen_order(frame):
    fact_df = frame(
        "arrival int, shop string", [(1, "b"), (2, None), (3, "a"), (4, "b")]
    )
    assert_same_rows(
        dimensions.build_dimension(fact_df, "shop", "key"), [(1, "a"), (2, "b")]
    )
    assert_same_rows(
        dimensions.build_dimension(fact_df, "shop", "key", first_seen_by="arrival"),
        [(1, "b"), (2, "a")],
    )


def test_dense_calendar_extends_date_range_to_cover_data(frame):
    timestamps_df = frame("at timestamp_ntz", [(datetime(2024, 3, 1, 23),), (None,)])
    calendar_df = dimensions.build_dense_calendar(
        timestamps_df, "at", (date(2024, 2, 27), date(2024, 2, 28))
    )
    assert rows_of(calendar_df.select("date_key")) == [
        (20240227,),
        (20240228,),
        (20240229,),
        (20240301,),
    ]


def test_pareto_item_exceeding_cutoff_is_not_core(frame):
    def get_core_flags(*amounts):
        sales_df = frame(
            "item int, amount decimal(18,2)", list(enumerate(map(Decimal, amounts)))
        )
        return [
            row.is_core
            for row in customers.compute_pareto(sales_df, "item", "amount")
            .orderBy("sort_position")
            .collect()
        ]

    assert get_core_flags("800.05", "199.95") == [1, 0]
    assert get_core_flags("800.06", "199.94") == [0, 0]


def test_lifetime_value_uses_custom_margin_interest_and_churn(frame):
    measures_df = frame(
        "frequency bigint, monetary decimal(28,2)", [(2, Decimal("100.05"))]
    )
    ltv_df = customers.lifetime_value(
        measures_df,
        margin=Decimal("0.5"),
        interest=Decimal("0.1"),
        churn=Decimal("0.1"),
    )
    assert rows_of(ltv_df) == [
        (2, Decimal("100.05"), Decimal("50.02"), Decimal("250.10"))
    ]
