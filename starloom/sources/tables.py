"""Reads source tables from a directory of raw exports. Each is a file or directory named `<table>.<format>`."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.dedup import deduplicate_by_key
from starloom.sources import filesystem
from starloom.sources.files import read_json_documents, read_untidy_csv
from starloom.sources.schemas import RECORD_KEYS, SCHEMAS
from starloom.sources.workbooks import read_workbooks

# The reader for each file format, in lookup order. Each applies the declared schema.
READERS = {
    "parquet": lambda spark, path, schema: spark.read.schema(schema).parquet(path),
    "csv": read_untidy_csv,
    "json": read_json_documents,
    "xlsx": read_workbooks,
}


@dataclass(frozen=True)
class Sources:
    """Reads the raw tables with their declared schemas: `sources["order_lines"]`."""

    spark: SparkSession
    folder: str

    def _find(self, name: str) -> str | None:
        candidates = (f"{self.folder}/{name}.{extension}" for extension in READERS)
        return next(
            (path for path in candidates if filesystem.exists(self.spark, path)), None
        )

    def require(self, *names: str) -> list[str]:
        """Return the tables' paths, or raise an error listing all missing tables so a job can fail fast."""
        paths = {name: self._find(name) for name in names}
        if missing := [name for name, path in paths.items() if path is None]:
            raise FileNotFoundError(f"Missing in {self.folder}: {', '.join(missing)}")
        return list(paths.values())

    def __getitem__(self, name: str) -> DataFrame:
        (path,) = self.require(name)
        return READERS[path.rpartition(".")[2]](self.spark, path, SCHEMAS[name])

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table for auditing, using the embedded schema for Parquet and the declared schema otherwise."""
        (path,) = self.require(name)
        return (
            self.spark.read.parquet(path) if path.endswith(".parquet") else self[name]
        )

    def distinct(self, name: str) -> DataFrame:
        """Read a table and deduplicate it by its record key, or by all columns if it has none."""
        return (
            deduplicate_by_key(self[name], RECORD_KEYS[name])
            if name in RECORD_KEYS
            else self[name].distinct()
        )

    def fingerprint(self) -> str:
        """Return a short hash of the source files' metadata, which changes when an export is replaced or grows."""
        signatures = [
            (path, filesystem.get_path_signature(self.spark, path))
            for path in filter(None, map(self._find, SCHEMAS))
        ]
        return hashlib.sha256(repr(signatures).encode()).hexdigest()[:12]
