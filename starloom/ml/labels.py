"""Label encoding for training tables. The mapping is itself a DataFrame, so it scales to any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup
from starloom.operators.ordering import with_row_number


def build_label_slots(
    df: DataFrame, columns: Sequence[str], *, with_null: bool = False
) -> DataFrame:
    """Assign a zero-based `number` to each distinct (`column` position, `label`) pair, ordered by column, then label.

    If `with_null` is set, null counts as a label and sorts last within its column.
    """
    labels_df = df.select(
        F.posexplode(F.array(*columns)).alias("column", "label")
    ).distinct()
    filtered_df = labels_df if with_null else labels_df.dropna()
    return with_row_number(
        filtered_df, ["column", F.asc_nulls_last("label")], "number", start=0
    )


def build_label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index labels like `build_label_slots` with nulls included, but restart from 0 for each column."""
    slots_df = build_label_slots(df, columns, with_null=True)
    offsets_df = F.broadcast(
        slots_df.groupBy("column").agg(F.min("number").alias("first"))
    )
    return slots_df.join(offsets_df, "column").select(
        "column", "label", (F.col("number") - F.col("first")).alias("number")
    )


def with_label_indices(
    df: DataFrame, mapping_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add each label's index from `mapping_df`, or null if there is no match.

    `output_cols` maps source columns to output columns, in the column order used to build `mapping_df`.
    """
    for position, (source_col, output_col) in enumerate(output_cols.items()):
        lookup_df = mapping_df.filter(F.col("column") == position).select(
            F.array("label").alias("_label"),
            F.col("number").cast("int").alias(output_col),
        )
        # Wrapping the join key in an array makes the join null-safe.
        df = join_lookup(
            df.withColumn("_label", F.array(source_col)), lookup_df, "_label"
        ).drop("_label")
    return df
