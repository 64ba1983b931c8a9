"""Data marts. A mart covers one subject area, with tables derived from the sources and SQL views over them.

Each table and view is defined once and works in two modes. Without a warehouse, tables are lazy DataFrames,
so a single report reads only the sources and columns it needs. With a warehouse, each table is materialized on
first access and downstream tables read the stored data, so parent tables are loaded before their children.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.operators.joins import prepare_for_skew_join
from starloom.plans.view import View
from starloom.plans.warehouse import Warehouse
from starloom.runtime import map_concurrently
from starloom.sources.tables import Sources


@dataclass
class _Table:
    """Descriptor for a mart table that is built once, and materialized if the mart has a warehouse."""

    build: Callable[[Mart], DataFrame]
    partition_by: Sequence[str] = ()
    is_report: bool = False

    def __get__(self, mart: Mart | None, owner: type) -> DataFrame:
        if mart is None:
            return self
        name = self.build.__name__
        with mart._locks[name]:
            if name not in mart._built:
                mart._built[name] = self._produce(mart, name)
            return mart._built[name]

    def _produce(self, mart: Mart, name: str) -> DataFrame:
        if mart.warehouse is None:
            return self.build(mart)
        if mart.keep_stored and mart.warehouse.has(name):
            return mart.warehouse.table(name)
        if self.is_report:
            return mart.warehouse.report(name, self.build(mart))
        return mart.warehouse.replace(name, self.build(mart), self.partition_by)


def table(build: Callable[..., DataFrame]) -> _Table:
    """Declare a mart table named after the decorated method."""
    return _Table(build)


def partitioned_table(*columns: str) -> Callable[[Callable[..., DataFrame]], _Table]:
    """Declare a table partitioned by the given columns, so that filters on them enable partition pruning."""
    return lambda build: _Table(build, partition_by=columns)


def report(build: Callable[..., DataFrame]) -> _Table:
    """Declare a report table, which is also logged during a load."""
    return _Table(build, is_report=True)


class Mart:
    """Base class for data marts. With `keep_stored`, existing warehouse tables are reused instead of rebuilt."""

    name: ClassVar[str]
    source_names: ClassVar[tuple[str, ...]]
    views: ClassVar[dict[str, View]] = {}
    # Maps a view input to the attribute read instead when there is no warehouse, to avoid computing surrogate keys.
    shortcuts: ClassVar[dict[str, str]] = {}

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse | None = None,
        *,
        keep_stored: bool = False,
    ):
        self.spark = sources.spark
        self.sources = sources
        self.warehouse = warehouse
        self.keep_stored = keep_stored
        self._built: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in self._declared()}

    @classmethod
    def over(cls, spark: SparkSession, source_dir: str) -> Self:
        """Create a mart of lazy DataFrames over a source directory, without materializing any tables."""
        return cls(Sources(spark, source_dir))

    @classmethod
    def stored(
        cls, spark: SparkSession, source_dir: str, *, keep_stored: bool = False
    ) -> Self:
        """Create a mart that materializes its tables in the subject area's warehouse."""
        sources = Sources(spark, source_dir)
        return cls(
            sources, Warehouse.for_sources(sources, cls.name), keep_stored=keep_stored
        )

    @classmethod
    def _declared(cls) -> dict[str, _Table]:
        members = {
            name: member
            for base in reversed(cls.__mro__)
            for name, member in vars(base).items()
        }
        return {
            name: member
            for name, member in members.items()
            if isinstance(member, _Table)
        }

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of the data tables, excluding reports."""
        return [
            name
            for name, table_def in cls._declared().items()
            if not table_def.is_report
        ]

    def outputs(self) -> Warehouse:
        """Return the warehouse for this mart's standalone results, even if its tables are not materialized."""
        return self.warehouse or Warehouse.for_sources(self.sources, self.name)

    def stored_or(self, name: str, fallback_df: DataFrame) -> DataFrame:
        """Return the named table if the mart has a warehouse, otherwise the cheaper equivalent `fallback_df`."""
        return fallback_df if self.warehouse is None else getattr(self, name)

    def read(self, view: View, **overrides: DataFrame) -> DataFrame:
        """Query a view. Each override replaces an input with a cheaper DataFrame that has the columns the view uses."""

        def resolve_input(name: str) -> DataFrame:
            if name in overrides:
                return overrides[name]
            if self.warehouse is None and name in self.shortcuts:
                return getattr(self, self.shortcuts[name])
            if name in self.views:
                return self.read(self.views[name], **overrides)
            is_lazy_dimension = self.warehouse is None and name.startswith("dim_")
            return (
                prepare_for_skew_join(getattr(self, name))
                if is_lazy_dimension
                else getattr(self, name)
            )

        return self.spark.sql(
            view.sql, **{name: resolve_input(name) for name in view.inputs}
        )

    def build(self, names: Sequence[str]) -> list[DataFrame]:
        """Build and return the named tables. Independent tables are built concurrently."""
        return map_concurrently(self.spark, lambda name: getattr(self, name), names)

    def after(self, *parent_tables: str) -> None:
        """During a load, block until the given parent tables are materialized.

        Use this for tables that the calling table references but is not derived from.
        """
        if self.warehouse is not None:
            self.build(parent_tables)

    def rewrite_column(
        self, name: str, column: str, value: Column, data_type: str
    ) -> None:
        """Change the data type of a column in a stored table. See `Warehouse.rewrite_column`."""
        self._built[name] = self.warehouse.rewrite_column(
            name, column, value, data_type
        )

    def publish(self, views: Sequence[View] | None = None) -> None:
        """Create or replace catalog views (all by default), along with their upstream views and tables."""
        required_names = (
            set(self.views) if views is None else {view.name for view in views}
        )
        for view in reversed(self.views.values()):
            if view.name in required_names:
                required_names |= view.inputs
        self.build(sorted(required_names - set(self.views)))
        for view in self.views.values():
            if view.name in required_names:
                self.warehouse.publish(view)

    def store_reports(self, views: Sequence[View]) -> None:
        """Query published views and save each result as a report, named after the view without its `vw_` prefix."""

        def store_report(view: View) -> None:
            self.warehouse.report(
                view.name.removeprefix("vw_"), self.warehouse.table(view.name)
            )

        map_concurrently(self.spark, store_report, views)

    def export_tables(self) -> None:
        """Export every dimension, fact and summary table as CSV."""
        export_names = [
            name for name in self.table_names() if not name.startswith("stg_")
        ]
        map_concurrently(
            self.spark,
            lambda name: self.warehouse.export_csv(name, getattr(self, name)),
            export_names,
        )

    def load_tables(self) -> None:
        """Write all tables and reports, then record each table's row count in the load audit."""
        self.sources.require(*self.source_names)
        self.build(list(self._declared()))
        self.warehouse.report("load_audit", self.warehouse.overview(self.table_names()))

    def load(self) -> Self:
        """Run a full load. All outputs are overwritten, so reruns are idempotent, even after an interrupted run."""
        self.load_tables()
        self.publish()
        return self
