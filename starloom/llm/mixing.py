"""Temperature-based sampling of sources to target mixture weights."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    broadcast_if_small,
    document_key,
    to_keyed_rows,
    unpack_rows,
)
from starloom.operators.joins import join_lookup
from starloom.operators.ordering import with_running_totals
from starloom.runtime import checkpoint

_SOURCE_ROW_BYTES = 64


@dataclass(frozen=True)
class MixTarget:
    """Constraints on a mixture. A source's weight is proportional to its token share raised to an exponent in [0, 1].

    Attributes:
        entropy: Minimum entropy of the weights, as a fraction of the entropy of uniform weights.
        max_epochs: Maximum number of passes over a source. Takes precedence if it conflicts with `entropy`.
        budget: Size of the mixture in tokens. Defaults to the size of the corpus.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: int | None = None


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    target: MixTarget = MixTarget(),
    block_documents: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Sample documents so that each `source` fills its weighted share of the budget, to within half a document.

    Each source's documents are hashed into blocks, which are reshuffled every epoch and read until the source's
    budget is exhausted. As a result, no document is resampled until its whole source has been sampled, large
    sources are spread across many tasks, and the output does not depend on partitioning.

    Returns one row per sample with all input columns, adding or replacing `n_tokens`, the source's `weight`, a
    zero-based `epoch`, and a `position` from 0 to 1. Sorting by `position` interleaves the sources evenly.

    Null is treated as a separate source, and every row counts as at least one token. Duplicate rows all count
    towards the budget and are sampled together. Empty input returns an empty result.
    """
    key = document_key("text", "source")
    doc_sizes = docs.select(
        key.alias("key"),
        F.xxhash64("source").alias("source"),
        F.greatest(token_count, F.lit(1)).alias("n"),
    )
    unique_docs = checkpoint(
        doc_sizes.groupBy("key", "source").agg(
            F.sum("n").alias("tokens"), F.max("n").alias("n_tokens")
        )
    )
    source_plans = _plan_sources(unique_docs, target, block_documents)

    block_docs = unique_docs.join(source_plans, "source").withColumn(
        "block", F.pmod(F.xxhash64("key", F.lit(seed)), "blocks")
    )
    block_window = Window.partitionBy("source", "block").orderBy(
        F.xxhash64(F.lit(seed), "key"), "key"
    )
    block_docs = block_docs.withColumn(
        "middle", F.sum("tokens").over(block_window) - F.col("tokens") / 2
    )
    schedule = _schedule_blocks(
        block_docs.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")),
        source_plans,
        seed,
    )
    samples = (
        block_docs.join(schedule, ["source", "block"])
        .filter(F.col("before") + F.col("middle") < F.col("budget"))
        .withColumn("position", (F.col("before") + F.col("middle")) / F.col("budget"))
    )
    added_columns = ("n_tokens", "weight", "epoch", "position")
    sampled_docs = to_keyed_rows(docs, key).join(
        samples.select("key", *added_columns), "key"
    )
    return unpack_rows(sampled_docs, {name: F.col(name) for name in added_columns})


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, target: MixTarget, budget: int
) -> float:
    """Return the largest exponent up to 1 that meets the entropy target, increased if needed to respect `max_epochs`.

    `counts` is the number of sources of each size in `sizes`. Entropy and the maximum number of epochs both
    decrease as the exponent increases.
    """
    if budget > target.max_epochs * (sizes @ counts):
        raise ValueError(
            f"{budget} tokens cannot be drawn in {target.max_epochs} epochs."
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_min_entropy(exponent: float) -> bool:
        return -(
            compute_weights(exponent) * np.log(compute_weights(exponent))
        ) @ counts < target.entropy * math.log(counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= target.max_epochs

    return max(
        _bisect_exponent(is_below_min_entropy), _bisect_exponent(is_within_max_epochs)
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Binary search [0, 1] for the smallest value that satisfies `predicate`. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _plan_sources(
    unique_docs: DataFrame, target: MixTarget, block_documents: int
) -> DataFrame:
    """Compute each source's `size`, `weight`, `budget` and number of `blocks`."""
    num_blocks = F.ceil(F.count("*") / block_documents)
    sources = checkpoint(
        unique_docs.groupBy("source").agg(
            F.sum("tokens").alias("size"), num_blocks.alias("blocks")
        )
    )
    # Safe to collect: T tokens allow fewer than sqrt(2T) distinct sizes, regardless of the number of sources.
    sizes, counts = (
        column.to_numpy()
        for column in sources.groupBy("size").count().toArrow().sort_by("size").columns
    )
    budget = int(sizes @ counts) if target.budget is None else target.budget
    exponent = choose_exponent(sizes, counts, target, budget) if len(sizes) else 1.0
    weight = F.pow("size", exponent) / float(sizes**exponent @ counts)
    source_plans = sources.withColumns(
        {"weight": weight, "budget": F.round(weight * budget).cast("long")}
    )
    return broadcast_if_small(source_plans, int(counts.sum()) * _SOURCE_ROW_BYTES)


def _schedule_blocks(
    blocks: DataFrame, source_plans: DataFrame, seed: int
) -> DataFrame:
    """Return one row per block and `epoch`, including a source's final partial epoch.

    `before` is the cumulative number of tokens read from the source before the block.
    """
    last_epoch = F.floor(F.col("budget") / F.col("size"))
    block_epochs = blocks.join(source_plans, "source").select(
        "source",
        "block",
        "tokens",
        F.explode(F.sequence(F.lit(0), last_epoch)).alias("epoch"),
    )
    sort_keys = [
        "source",
        "epoch",
        F.xxhash64("source", "epoch", "block", F.lit(seed)),
        "block",
    ]
    running_totals = with_running_totals(
        block_epochs, sort_keys, {"read": F.col("tokens")}
    ).withColumn("before", F.col("read") - F.col("tokens"))
    source_starts = running_totals.groupBy("source").agg(F.min("before").alias("start"))
    token_offset = F.col("before") - F.col("start")
    return join_lookup(running_totals, source_starts, "source").select(
        "source", "block", "epoch", token_offset.alias("before")
    )
