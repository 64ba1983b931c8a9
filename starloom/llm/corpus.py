"""Corpus table access and Spark helpers shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder: `documents`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_key(*content_cols: str) -> Column:
    """Build a sortable document key from `doc_id` followed by a hash of the content columns.

    Duplicate rows share a key; different texts with the same id do not. The key is never null, and null ids sort last.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(*content_cols).alias("content"),
    )


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return `key` and a `row` struct of all input columns, so they cannot collide with intermediate columns."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def unpack_rows(
    rows: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the `row` struct and add `result_cols`, replacing any columns of the same name."""
    row = F.col("row")
    for name, value in (result_cols or {}).items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Inside a lambda, Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast a join side if its measured size is small. Otherwise it is shuffled and Spark splits skewed keys."""
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def apply_per_group(
    df: DataFrame, number: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each of many equal-sized groups, identified by the integer column `number`.

    Groups are assigned to partitions round-robin, because hash partitioning would distribute them unevenly.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionById(num_partitions, number)
        .groupBy(number)
        .applyInArrow(func, schema)
    )
