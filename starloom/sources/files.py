"""CSV and JSON file I/O."""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.operators.columns import (
    conform_to_schema,
    normalize_columns,
    normalize_names,
)

# RFC 4180 quoting, ISO dates, empty fields for nulls, and no whitespace trimming.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Quoted column names may contain line breaks; the header must end within this many lines.
HEADER_LINES = 100


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write one CSV file per partition, each with a header row."""
    df.write.options(**CSV_DIALECT).mode(mode).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`, failing on any value that does not match the schema."""
    return (
        spark.read.options(**CSV_DIALECT, multiLine="true", mode="FAILFAST")
        .schema(schema)
        .csv(folder)
    )


def read_untidy_csv(
    spark: SparkSession,
    folder: str,
    schema: str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read external CSV files into the declared schema, detecting the header and line ending of each file.

    Columns are matched by their normalised header or an alias, so order, case and spaces do not matter.
    Unparseable values and missing columns become null.
    """
    dfs = [
        conform_to_schema(_read_as_text(spark, paths), schema, aliases)
        for paths in _group_files_by_header(spark, folder)
    ]
    return reduce(DataFrame.union, dfs) if dfs else spark.createDataFrame([], schema)


def _group_files_by_header(spark: SparkSession, folder: str) -> list[list[str]]:
    """Group the paths of non-empty files by their first non-blank line, including any trailing carriage return."""
    lines_df = spark.read.text(folder, lineSep="\n").filter(
        r"_metadata.file_block_start = 0 AND value RLIKE '\\S'"
    )
    numbered_df = lines_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("number")
    )
    headers_df = numbered_df.groupBy("file_path").agg(
        F.min_by("value", "number").alias("line")
    )
    # A multiline quoted header cannot be compared by its first line, so its file gets a group of its own.
    multiline_key = F.when(
        F.regexp_count("line", F.lit('"')) % 2 == 1, F.col("file_path")
    )
    groups = (
        headers_df.groupBy("line", multiline_key)
        .agg(F.collect_list("file_path").alias("urls"))
        .collect()
    )
    return [
        [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(url)) for url in group.urls]
        for group in groups
    ]


def _read_as_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files that share a header as string columns with normalised names."""
    options = {**CSV_DIALECT, "multiLine": "true"}
    first_lines = [
        row.value for row in spark.read.text(paths[0], lineSep="\n").take(HEADER_LINES)
    ]
    parser = csv.reader(f"{line}\n" for line in first_lines)
    header = next(filter(None, parser))
    if first_lines[parser.line_num - 1].endswith("\r"):
        del options["lineSep"]
    string_schema = StructType(
        [StructField(name, StringType()) for name in normalize_names(header)]
    )
    return spark.read.options(**options).schema(string_schema).csv(paths)


def read_json_documents(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read files that each contain one JSON array of objects, and normalise the column names."""
    return normalize_columns(
        spark.read.options(multiLine="true", mode="FAILFAST")
        .schema(schema)
        .json(folder)
    )
