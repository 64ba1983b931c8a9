"""Column name normalization, type coercion and schema enforcement."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, IntegralType, StructType


def normalize_names(names: Iterable[str]) -> list[str]:
    """Trim and lowercase names and replace spaces with underscores. Duplicates get the suffixes _2, _3 and so on."""
    seen: Counter[str] = Counter()
    result = []
    for name in names:
        normalized = name.strip().lower().replace(" ", "_")
        seen[normalized] += 1
        result.append(
            normalized if seen[normalized] == 1 else f"{normalized}_{seen[normalized]}"
        )
    return result


def normalize_columns(df: DataFrame) -> DataFrame:
    """Apply `normalize_names` to a DataFrame's column names."""
    return df.toDF(*normalize_names(df.columns))


def coerce(value: Column, data_type: DataType) -> Column:
    """Cast a value to the given type, or null if invalid. For integer types, "12.0" becomes 12 and "12.5" null."""
    if not isinstance(data_type, IntegralType):
        return value.try_cast(data_type)
    decimal_value = value.try_cast("decimal(38,18)")
    return F.coalesce(
        value.try_cast(data_type),
        F.when(decimal_value % 1 == 0, decimal_value.try_cast(data_type)),
    )


def conform_to_schema(
    df: DataFrame,
    schema: str,
    aliases: Mapping[str, str] | None = None,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Select exactly the schema's columns, coerced to their declared types.

    `aliases` maps alternative column names to schema names. Missing columns are filled from `defaults`, or with null.
    """
    renamed_df = df.withColumnsRenamed(
        {old: new for old, new in (aliases or {}).items() if new not in df.columns}
    )
    existing_cols = set(renamed_df.columns)

    def get_column(name: str) -> Column:
        return (
            F.col(name) if name in existing_cols else F.lit((defaults or {}).get(name))
        )

    return renamed_df.select(
        [
            coerce(get_column(f.name), f.dataType).alias(f.name)
            for f in StructType.fromDDL(schema)
        ]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python values, embedded in the query plan so that no Spark task has to run."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )
