"""Tests that approximate reports stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from starloom.marts.channel.expected import RFM_SEGMENTS_SQL
from starloom.marts.channel.queries import (
    approx_distinct_buyers,
    approx_spend_quartiles,
)
from tests.comparison import rows_of, run_sql

EXACT_COUNTS_SQL = """
SELECT territory, CAST(date_trunc('month', order_time) AS DATE), count(*), count(DISTINCT buyer_id),
       count(DISTINCT order_number)
FROM order_lines WHERE order_time IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, folder):
    estimated = {
        row[:2]: row[2:] for row in rows_of(approx_distinct_buyers(spark, folder))
    }
    exact = rows_of(run_sql(EXACT_COUNTS_SQL, folder))
    assert estimated == {
        row[:2]: (row[2], *(pytest.approx(n, rel=0.05) for n in row[3:]))
        for row in exact
    }


def test_distinct_counts_beyond_sketch_size(spark, tmp_path):
    order_lines_df = spark.range(400_000).selectExpr(
        "id AS order_number",
        "id DIV 4 AS buyer_id",
        "TIMESTAMP_NTZ '2014-01-01 00:00:00' AS order_time",
    )
    order_lines_df.write.parquet(str(tmp_path / "order_lines.parquet"))
    estimated = approx_distinct_buyers(spark, str(tmp_path)).first()
    assert (estimated.approx_buyers, estimated.approx_orders) == pytest.approx(
        (100_000, 400_000), rel=0.03
    )


def test_quartile_boundaries_are_within_rank_tolerance(spark, folder):
    buyers = run_sql(
        f"SELECT recency_days AS recency, frequency, monetary FROM ({RFM_SEGMENTS_SQL})",
        folder,
    )
    boundaries = rows_of(approx_spend_quartiles(spark, folder))
    assert len(boundaries) == 9
    for measure, quartile, count, boundary in boundaries:
        values = sorted(map(float, buyers[measure].to_pylist()))
        target_rank = count * quartile / 4
        tolerance = 0.001 * count + 1
        assert count == len(values) and boundary in values
        assert (
            bisect_left(values, boundary) + 1 - tolerance
            <= target_rank
            <= bisect_right(values, boundary) + tolerance
        )
