"""Idempotent sinks that apply micro-batches to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.columns import create_empty_df
from starloom.plans.increments import LOAD_COLUMN
from starloom.plans.warehouse import Warehouse
from starloom.runtime import checkpoint
from starloom.sources import filesystem

PERIOD_COLUMN = "period"
RANGE_COLUMN = "id_range"
IDS_PER_RANGE = 1 << 20
# Range numbers wrap modulo this value, which caps the partitions a batch can touch even if its IDs are scattered.
NUM_ID_RANGES = 1 << 14


def _read_partitions(
    spark: SparkSession,
    table_dir: str,
    schema: StructType,
    column: str,
    values: Iterable,
) -> DataFrame:
    """Read the top-level partitions where `column` is in `values`, without listing files in other partitions."""
    partition_dirs = {f"{column}={value}" for value in values} & set(
        filesystem.list_directory(spark, table_dir)
    )
    if not partition_dirs:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table_dir)
        .parquet(*(f"{table_dir}/{name}" for name in partition_dirs))
    )


class DeduplicatingSink:
    """Stores one row per ID in a table partitioned by ID range and then by batch ID.

    IDs increase over time, so a batch reads only the latest few ranges, plus at most one per late-arriving row.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str):
        self.warehouse = warehouse
        self.name = name
        self.key = key

    def add(self, df: DataFrame, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the rows of `df` whose IDs were not stored by an earlier batch.

        `df` must have one row per ID and be derived from the raw micro-batch `batch_df`.
        """
        spark = self.warehouse.spark
        table_dir = self.warehouse.path(self.name)
        partition_by = [RANGE_COLUMN, LOAD_COLUMN]
        id_range = F.pmod(
            F.call_function("div", F.col(self.key), F.lit(IDS_PER_RANGE)),
            F.lit(NUM_ID_RANGES),
        ).cast("int")
        affected_ranges = [
            range_number
            for (range_number,) in batch_df.select(id_range).distinct().collect()
        ]
        incoming_df = df.withColumns(
            {RANGE_COLUMN: id_range, LOAD_COLUMN: F.lit(batch_id)}
        )

        def read_affected_ranges() -> DataFrame:
            return _read_partitions(
                spark, table_dir, incoming_df.schema, RANGE_COLUMN, affected_ranges
            )

        # Semi-joining the stored IDs with the batch avoids a shuffle when the batch is small enough to broadcast.
        existing_df = (
            read_affected_ranges()
            .filter(F.col(LOAD_COLUMN) < batch_id)
            .join(batch_df.select(self.key), self.key, "left_semi")
        )
        new_df = incoming_df.join(existing_df, self.key, "left_anti")
        new_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            table_dir, "overwrite", partition_by
        )
        new_partitions = [
            (range_number, batch_id)
            for range_number in affected_ranges
            if filesystem.exists(
                spark,
                f"{table_dir}/{RANGE_COLUMN}={range_number}/{LOAD_COLUMN}={batch_id}",
            )
        ]
        self.warehouse.register_partitions(
            self.name, incoming_df.schema, partition_by, new_partitions
        )
        return (
            read_affected_ranges()
            .filter(F.col(LOAD_COLUMN) == batch_id)
            .select(*df.columns)
        )


class AggregateUpsertSink:
    """Upserts partial aggregates into a date-partitioned table with one row per key.

    Only affected partitions are rewritten. The merged rows are first committed to a staging directory under the
    batch ID and then copied to the table, so a replay reuses the staged data and only repeats the copy.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        time_column: str,
        merge_functions: Mapping[str, Callable[[str], Column]],
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.key = key
        self.moment = time_column
        self.combine = merge_functions
        self._folder = warehouse.path(name)
        self._staging = warehouse.path(f"_staging/{name}")

    def add(self, partial_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's partial aggregates into the table."""
        partial_df = partial_df.withColumn(
            PERIOD_COLUMN, F.col(self.moment).cast("date")
        )
        if not self._is_staged(batch_id):
            merged_df = self._merged(checkpoint(partial_df)).withColumn(
                "batch_id", F.lit(batch_id)
            )
            merged_df.write.option("partitionOverwriteMode", "static").parquet(
                self._staging, "overwrite", "batch_id"
            )
        staged_df = (
            self.spark.read.schema(partial_df.schema)
            .parquet(self._staging)
            .select(*partial_df.columns)
        )
        repartitioned_df = staged_df.repartitionByRange(
            self.spark.sparkContext.defaultParallelism, PERIOD_COLUMN, *self.key
        )
        repartitioned_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder, "overwrite", PERIOD_COLUMN
        )
        self.warehouse.register_partitions(
            self.name,
            partial_df.schema,
            [PERIOD_COLUMN],
            zip(_collect_distinct_days(staged_df)),
        )

    def _is_staged(self, batch_id: int) -> bool:
        has_batch_partition = filesystem.exists(
            self.spark, f"{self._staging}/batch_id={batch_id}"
        )
        return has_batch_partition and filesystem.is_committed(
            self.spark, self._staging
        )

    def _merged(self, partial_df: DataFrame) -> DataFrame:
        stored_df = _read_partitions(
            self.spark,
            self._folder,
            partial_df.schema,
            PERIOD_COLUMN,
            _collect_distinct_days(partial_df),
        )
        agg_exprs = (
            merge(name).cast(partial_df.schema[name].dataType).alias(name)
            for name, merge in self.combine.items()
        )
        return (
            stored_df.unionByName(partial_df)
            .groupBy(*self.key, PERIOD_COLUMN)
            .agg(*agg_exprs)
        )


def _collect_distinct_days(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select(PERIOD_COLUMN).distinct().collect()]
