"""A catalog database of Parquet tables, views, reports and exports under one root directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.columns import create_literal_df
from starloom.plans.view import View, extract_placeholders
from starloom.runtime import map_concurrently, get_shared_dir
from starloom.sources import filesystem
from starloom.sources.files import write_csv
from starloom.sources.tables import Sources

WAREHOUSE_DIR_KEY = "spark.starloom.warehouse.dir"
MAX_LOGGED_REPORT_ROWS = 40

log = logging.getLogger(__name__)


class Warehouse:
    """Manages external tables. A table is complete only once committed, so interrupted jobs are safe to rerun."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = filesystem.qualify_path(spark, root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{root}}",
            root=self.root,
        )

    @classmethod
    def _configured_or_scratch(
        cls, spark: SparkSession, name: str, scratch_suffix: str
    ) -> Warehouse:
        if root := spark.conf.get(WAREHOUSE_DIR_KEY, None):
            return cls(spark, name, f"{root}/{name}")
        return cls(
            spark,
            f"{name}_{scratch_suffix}",
            f"{get_shared_dir(spark)}/starloom/{name}_{scratch_suffix}",
        )

    @classmethod
    def for_sources(cls, sources: Sources, name: str) -> Warehouse:
        """Return the warehouse called `name` under `spark.starloom.warehouse.dir`.

        If that setting is unset, each source fingerprint gets its own warehouse in the shared directory, so
        models and tables built from one version of the source data are never reused for another.
        """
        return cls._configured_or_scratch(sources.spark, name, sources.fingerprint())

    @classmethod
    def for_increments(cls, spark: SparkSession, name: str) -> Warehouse:
        """Return the warehouse an incremental job resumes from, or a new empty one if no directory is configured."""
        return cls._configured_or_scratch(spark, name, uuid.uuid4().hex[:12])

    def path(self, name: str) -> str:
        """Return the directory of a table, export or model."""
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL identifier of a table or view."""
        return f"`{self.database}`.`{name}`"

    def has(self, name: str) -> bool:
        """Return whether the table has been committed, by this session or an earlier one."""
        return filesystem.is_committed(self.spark, self.path(name))

    def is_newer(self, name: str, than: Iterable[str]) -> bool:
        """Return whether the table was committed more recently than every table in `than`."""

        def get_commit_time(table: str) -> int:
            return filesystem.get_path_signature(
                self.spark, f"{self.path(table)}/{filesystem.COMMIT_MARKER}"
            )[1]

        return self.has(name) and get_commit_time(name) > max(
            map(get_commit_time, than)
        )

    def table(self, name: str) -> DataFrame:
        """Return a table or view, re-registering existing files if the catalog has no entry for them."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            self.register(name)
        return self.spark.table(self.qualified(name))

    def refreshed(self, name: str) -> DataFrame:
        """Refresh and return a table, picking up files that other sessions have added since it was last read."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            self.spark.catalog.refreshTable(self.qualified(name))
        return self.table(name)

    def register(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register the table's Parquet files in the catalog, inferring the schema and partitioning if omitted."""
        table = self.qualified(name)
        table_dir = self.path(name)
        columns_ddl = f"({schema.toNullable().toDDL()})" if schema else ""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        table_ddl = f"{table} {columns_ddl} USING parquet {partition_clause} LOCATION {{folder}}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_ddl}", folder=table_dir)
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=table_dir)
        if partition_by or self._partition_columns(name):
            self.spark.catalog.recoverPartitions(table)

    def register_partitions(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        new_partitions: Iterable[Sequence[int | date]],
    ) -> None:
        """Add new partitions to the catalog. Full partition discovery runs only if the table is not registered."""
        specs = [
            ", ".join(f"{key} = '{value}'" for key, value in zip(partition_by, values))
            for values in new_partitions
        ]
        if not self.spark.catalog.tableExists(self.qualified(name)):
            self.register(name, schema, partition_by)
        elif specs:
            partition_clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {partition_clauses}"
            )

    def _partition_columns(self, name: str) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.qualified(name))
            if column.isPartition
        ]

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table with `df` and return the stored table."""
        writer = df.write.options(path=self.path(name), partitionOverwriteMode="static")
        writer.saveAsTable(
            self.qualified(name), "parquet", "overwrite", list(partition_by) or None
        )
        return self.spark.table(self.qualified(name))

    def rewrite_column(
        self, name: str, column: str, value: Column, data_type: str
    ) -> DataFrame:
        """Replace a stored column with `value` cast to `data_type`. No-op if the column already has that type."""
        stored_df = self.table(name)
        if dict(stored_df.dtypes)[column] == data_type:
            return stored_df
        staging_dir = self.path(f"_rewritten/{name}")
        stored_df.withColumn(column, value.cast(data_type)).write.parquet(
            staging_dir, mode="overwrite"
        )
        return self.replace(
            name, self.spark.read.parquet(staging_dir), self._partition_columns(name)
        )

    def publish(self, view: View) -> None:
        """Create or replace a catalog view over this warehouse's tables and views."""
        statement = f"CREATE OR REPLACE VIEW {self.qualified(view.name)} COMMENT {{purpose}} AS "
        query = view.sql.format_map(
            {name: self.qualified(name) for name in view.inputs}
        )
        self.spark.sql(statement + query, purpose=view.purpose)

    def sql(self, query: str, **args: Any) -> DataFrame:
        """Run a query in which `{name}` is a warehouse table or view and `:name` is a parameter bound from `args`."""
        return self.spark.sql(
            query,
            args,
            **{name: self.table(name) for name in extract_placeholders(query)},
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Save a job's results as a table and log a preview at INFO level."""
        stored_df = self.replace(name, df)
        if log.isEnabledFor(logging.INFO):
            preview = (
                stored_df.limit(MAX_LOGGED_REPORT_ROWS)
                .toPandas()
                .to_string(index=False)
            )
            log.info("%s.%s\n%s", self.database, name, preview)
        return stored_df

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV export for dashboard tools and return its directory."""
        export_dir = self.path(f"exports/{name}")
        write_csv(df, export_dir, "overwrite")
        return export_dir

    def export_lines(self, name: str, lines_df: DataFrame) -> str:
        """Overwrite a text export from a single string column, one value per line, and return its directory."""
        export_dir = self.path(f"exports/{name}")
        lines_df.write.mode("overwrite").text(export_dir)
        return export_dir

    def overview(
        self, names: Iterable[str], known_sizes: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Return the object type and row count of each named table or view, reusing counts from `known_sizes`."""
        view_names = {
            row.viewName
            for row in self.spark.sql(f"SHOW VIEWS IN `{self.database}`").collect()
        }

        def describe(name: str) -> tuple[str, str, int]:
            row_count = (
                known_sizes[name]
                if name in (known_sizes or ())
                else self.table(name).count()
            )
            return name, "view" if name in view_names else "table", row_count

        summaries = map_concurrently(self.spark, describe, names)
        return create_literal_df(
            self.spark,
            summaries,
            "object_name string, object_type string, row_count bigint",
        )
