"""Partitioning of training data for iterative algorithms that make hundreds or thousands of passes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Below the minimum, task startup overhead dominates; above the maximum, a partition is too large to cache comfortably.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000


def repartition_for_training(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition to one partition per core where the row count allows.

    Rows are hash-partitioned and sorted by `key`, so seeded sampling is reproducible.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(row_count // MIN_ROWS_PER_TASK, num_cores),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
