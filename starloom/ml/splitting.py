"""Deterministic, stratified train/test splitting and cross-validation fold assignment."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.ml import SEED
from starloom.operators.ordering import with_row_number

TEST_FRACTION = Decimal("0.2")
NUM_FOLDS = 5


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str,
    test_fraction: Decimal = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add `data_split` ('train' or 'test') and, for training rows, a zero-based `fold`.

    Rows in each class are ordered by a hash of the key and assigned round-robin, so every proportion is accurate
    to within one row and the result does not depend on how the input is partitioned.
    """
    numbered_df = with_row_number(
        df, [label_col, F.xxhash64(key, F.lit(SEED)), key], "_turn"
    )
    row_number = F.col("_turn")
    running_test_count = F.floor(row_number * test_fraction)
    is_test = running_test_count > F.floor((row_number - 1) * test_fraction)
    fold = ((row_number - running_test_count) % num_folds).cast("int")
    split_columns = {
        "data_split": F.when(is_test, "test").otherwise("train"),
        "fold": F.when(~is_test, fold),
    }
    return numbered_df.withColumns(split_columns).drop("_turn")
