"""The sliced operators agree with single-task windows and with NumPy, also where ties span many slices."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators import ordering, quantiles
from tests.comparison import assert_same_rows, rows_of

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def skewed(frame):
    """Half the rows share one owner and half share one amount; some amounts are null."""
    chance = random.Random(3)
    amounts = [
        None,
        None,
        *[Decimal("5.00")] * 30,
        *(Decimal(chance.randrange(-500, 2000)) / 100 for _ in range(28)),
    ]
    rows = [
        (number, chance.choice([7, chance.randrange(40)]), chance.choice(amounts))
        for number in range(400)
    ]
    return frame("id bigint, owner int, amount decimal(18,2)", rows)


def test_a_hot_value_is_spread_over_even_slices(skewed):
    sizes = [
        size
        for _, size in ordering.partition_into_sorted_slices(skewed, ["amount", "id"])
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert len(sizes) == 8
    assert max(sizes) < 400 / 4


def test_number_rows(skewed):
    order = [F.desc_nulls_last("amount"), "id"]
    expected = skewed.withColumn("n", F.row_number().over(Window.orderBy(*order)) + 9)
    assert_same_rows(
        ordering.with_row_number(skewed, order, "n", start=10), rows_of(expected)
    )


def test_running_totals(skewed):
    expected = skewed.selectExpr(
        "*", "coalesce(sum(amount) OVER (ORDER BY owner, id), 0)", "sum(amount) OVER ()"
    )
    assert_same_rows(
        ordering.with_running_totals(
            skewed, ["owner", "id"], {"so_far": F.col("amount")}
        ),
        rows_of(expected),
    )


@pytest.mark.parametrize("key", ["owner", "amount"])
def test_running_counts_restart_in_every_group(skewed, key):
    counted = skewed.withColumn("n", F.col("id") % 4)
    sums = (
        f"sum(n) OVER (PARTITION BY {key} ORDER BY id)",
        f"sum(n) OVER (PARTITION BY {key})",
    )
    actual = ordering.with_group_running_counts(counted, [key], ["id"], "n", "so_far")
    assert_same_rows(actual, rows_of(counted.selectExpr("*", *sums)))


@pytest.mark.parametrize("dense", [True, False])
@pytest.mark.parametrize("measure", ["amount", "owner", "id"])
def test_rank_descending(skewed, measure, dense):
    rank = (F.dense_rank() if dense else F.rank()).over(
        Window.orderBy(F.desc_nulls_last(measure))
    )
    expected = skewed.withColumn("rank", F.when(F.col(measure).isNotNull(), rank))
    assert_same_rows(
        ordering.rank_descending(skewed, measure, ["id"], "rank", dense=dense),
        rows_of(expected),
    )


def test_top_with_ties_keeps_every_tied_row(frame):
    scores = frame(
        "id int, score int", [(1, 9), (2, 9), (3, 8), (4, 8), (5, 7), (6, None)]
    )
    assert_same_rows(
        ordering.top_k_with_ties(scores, "score", 2, "rank"),
        [(1, 9, 1), (2, 9, 1), (3, 8, 2), (4, 8, 2)],
    )


def test_neighbours_cross_slice_boundaries(skewed):
    sparse = skewed.withColumn("amount", F.when(F.col("id") % 2 == 0, F.col("id")))
    history = Window.partitionBy("owner").orderBy("id")
    expected = sparse.select(
        "*",
        F.row_number().over(history) - 1,
        F.lag("amount").over(history),
        F.lead("amount").over(history),
    )
    actual = ordering.with_lag_lead(
        sparse,
        "owner",
        ["id"],
        count_before="earlier",
        previous={"before": "amount"},
        following={"after": "amount"},
    )
    assert_same_rows(actual, rows_of(expected))


def test_exact_quantiles_agree_with_numpy(skewed):
    fractions = [0, 0.01, 0.25, 0.33, 0.5, 0.66, 0.999, 1]
    found = quantiles.exact_quantiles(skewed, dict.fromkeys(skewed.columns, fractions))
    for name, values in skewed.toArrow().to_pydict().items():
        expected = np.quantile(
            [float(value) for value in values if value is not None], fractions
        )
        assert [float(edge) for edge in found[name]] == pytest.approx(expected)


def test_a_median_between_two_cents_is_not_rounded(frame):
    amounts = frame(
        "amount decimal(12,2), nothing int",
        [(Decimal("0.01"), None), (Decimal("0.02"), None)],
    )
    assert quantiles.exact_medians(amounts, amounts.columns) == {
        "amount": Decimal("0.015"),
        "nothing": None,
    }


def test_group_quantiles_agree_with_sparks_percentile(skewed):
    actual = (
        quantiles.with_group_quantiles(skewed, ["owner"], "amount", {"q": 0.3})
        .select("owner", "q")
        .distinct()
    )
    assert_same_rows(
        actual,
        rows_of(skewed.dropna().groupBy("owner").agg(F.percentile("amount", 0.3))),
    )


def test_equal_quantile_edges_put_values_in_the_lowest_band(frame):
    band = quantiles.quantile_band(
        "x", [Decimal(1), Decimal(1), Decimal(2)], [1, 2, 3, 4]
    )
    assert rows_of(frame("x int", [(1,), (2,), (3,)]).select(band)) == [
        (1,),
        (3,),
        (4,),
    ]


def test_empty_tables_pass_through(skewed):
    nothing = skewed.filter("id < 0")
    assert ordering.with_row_number(nothing, ["id"], "n").isEmpty()
    assert ordering.with_running_totals(
        nothing, ["id"], {"n": F.col("amount")}
    ).isEmpty()
    assert ordering.with_group_running_counts(
        nothing, ["owner"], ["amount"], "id", "n"
    ).isEmpty()
    assert ordering.rank_descending(
        nothing, "amount", ["id"], "n", dense=True
    ).isEmpty()
    assert quantiles.exact_medians(nothing, ["amount"]) == {"amount": None}
