"""Append-only tables that are loaded incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.columns import create_empty_df
from starloom.operators.dedup import deduplicate_by_key
from starloom.plans.warehouse import Warehouse
from starloom.sources import filesystem

LOAD_COLUMN = "load_number"


class IncrementalTable:
    """A table with one partition per load. Concurrent writers are not supported.

    A load is visible only once its partition is committed, and a retry overwrites any partial output from an
    interrupted attempt. Appending to a single directory would be unsafe, because the next commit would pick up
    the interrupted job's files.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.schema = schema

    def folder(self, load_number: int) -> str:
        """Return the partition path of a load."""
        return self.warehouse.path(f"{self.name}/{LOAD_COLUMN}={load_number}")

    def has_load(self, load_number: int) -> bool:
        """Return whether the load has been committed."""
        return filesystem.is_committed(self.spark, self.folder(load_number))

    def last_load(self) -> int:
        """Return the latest committed load number, or 0 if there is none."""
        entries = filesystem.list_directory(self.spark, self.warehouse.path(self.name))
        load_numbers = sorted(
            (
                int(name.partition("=")[2])
                for name in entries
                if name.startswith(LOAD_COLUMN)
            ),
            reverse=True,
        )
        return next(filter(self.has_load, load_numbers), 0)

    def rows(self, max_load: int | None = None) -> DataFrame:
        """Read all loads up to and including `max_load`, which defaults to the latest committed load."""
        max_load = self.last_load() if max_load is None else max_load
        if max_load == 0:
            return create_empty_df(self.spark, self.schema)
        stored_df = self.spark.read.schema(self.schema).parquet(
            self.warehouse.path(self.name)
        )
        return stored_df.filter(F.col(LOAD_COLUMN) <= max_load).drop(LOAD_COLUMN)

    def rows_of(self, load_number: int) -> DataFrame:
        """Read the rows of a single load."""
        return self.spark.read.schema(self.schema).parquet(self.folder(load_number))

    def write(self, load_number: int, df: DataFrame) -> DataFrame:
        """Write a load's partition, overwriting any earlier attempt, and return the stored rows."""
        df.select(*self.schema.names).write.parquet(
            self.folder(load_number), mode="overwrite"
        )
        return self.rows_of(load_number)

    def append(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next load and return the stored rows."""
        return self.write(self.last_load() + 1, df)

    def append_unseen(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Deduplicate by key, then append and return the rows with new keys. Replaying a batch adds no rows."""
        return self.append(
            deduplicate_by_key(df, key_cols).join(
                self.rows(), list(key_cols), "left_anti"
            )
        )

    def register(self) -> None:
        """Register the table in the catalog so that its existing loads can be queried with SQL."""
        schema = StructType([*self.schema]).add(LOAD_COLUMN, "integer")
        self.warehouse.register(self.name, schema=schema, partition_by=[LOAD_COLUMN])
