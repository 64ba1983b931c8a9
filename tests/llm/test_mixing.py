"""Tests for temperature sampling: the exponent meets the mix target and the samples match the source weights."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.mixing import MixTarget, choose_exponent, mix_sources
from tests.comparison import assert_same_rows, rows_of

SIZED_DOCS_SCHEMA = "doc_id long, text string, source string, tokens int"
SIZES = np.array([100, 1000, 50_000])
COUNTS = np.array([3, 1, 1])


def reference_weights(target: MixTarget) -> np.ndarray:
    raw_weights = np.repeat(SIZES, COUNTS) ** choose_exponent(
        SIZES, COUNTS, target, SIZES @ COUNTS
    )
    return raw_weights / raw_weights.sum()


def normalized_entropy(weights) -> float:
    return -np.sum(weights * np.log(weights)) / np.log(len(weights))


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    assert normalized_entropy(
        reference_weights(MixTarget(entropy=0.9, max_epochs=1000))
    ) == pytest.approx(0.9)
    assert reference_weights(MixTarget(entropy=0.9, max_epochs=3))[0] * (
        SIZES @ COUNTS
    ) == pytest.approx(300)
    assert reference_weights(MixTarget(entropy=0.01))[0] * (
        SIZES @ COUNTS
    ) == pytest.approx(100)
    with pytest.raises(ValueError, match="cannot be drawn"):
        reference_weights(MixTarget(max_epochs=0.5))


@pytest.mark.usefixtures("scattered")
def test_sampling_fills_each_source_budget_and_upsamples_evenly(frame):
    doc_counts = {"large": 900, "medium": 120, "small": 25, None: 40}
    rows = [
        (n, "", source, 1 + n * 7 % 40)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    docs = frame(SIZED_DOCS_SCHEMA, rows)
    target = MixTarget(entropy=0.9, max_epochs=10, budget=15_000)
    mixed = mix_sources(docs, F.col("tokens"), target, block_documents=8).toArrow()
    samples = mixed.to_pandas()
    assert normalized_entropy(samples.weight.unique()) == pytest.approx(0.9)
    for source, source_samples in samples.groupby("source", dropna=False):
        assert (
            abs(
                source_samples.tokens.sum()
                - source_samples.weight.iloc[0] * target.budget
            )
            <= 20.5
        )
        assert not source_samples.duplicated(["doc_id", "epoch"]).any()
        assert (
            source_samples.groupby("epoch").size()[:-1]
            == doc_counts.get(source, doc_counts[None])
        ).all()
        assert (
            source_samples.position.is_unique
            and source_samples.position.between(0, 1).all()
        )
        assert source_samples.position.mean() == pytest.approx(0.5, abs=0.05)
    assert (
        samples.epoch.max() >= 2 and samples.query("source == 'large'").epoch.max() == 0
    )
    assert_same_rows(
        mix_sources(docs.repartition(5), F.col("tokens"), target, block_documents=8),
        rows_of(mixed),
    )


def test_single_source_returns_each_row_once_including_nulls_and_duplicates(frame):
    rows = [
        (1, None, "only", None),
        (None, "", "only", 0),
        (2, "twice", "only", 5),
        (2, "twice", "only", 5),
    ]
    mixed = mix_sources(
        frame(SIZED_DOCS_SCHEMA, rows).withColumns(
            {"epoch": F.lit("old"), "block": F.lit(3)}
        ),
        F.col("tokens"),
    )
    assert_same_rows(
        mixed.drop("n_tokens", "position"), [(*row, 0, 3, 1.0) for row in rows]
    )
