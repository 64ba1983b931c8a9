"""Co-locate probes with the members of their bucket, splitting skewed buckets into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import rebatch_by_key
from starloom.runtime import checkpoint


def compare_in_tiles(
    entries: DataFrame,
    id_col: str,
    tile_rows: int,
    compare: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `compare` to Arrow tables of complete tiles, sorted by an added `tile` column.

    `entries` needs `bucket` and `is_probe` columns. Each probe shares exactly one tile with each member (non-probe)
    of its bucket. A skewed bucket is salted into a grid: members are replicated across one row of tiles, and probes
    across one column.
    """
    entries = checkpoint(entries)
    is_probe = F.col("is_probe")
    grid_dims = [F.ceil(F.count_if(side) / tile_rows) for side in (~is_probe, is_probe)]
    grids = entries.groupBy("bucket").agg(*grid_dims).toDF("bucket", "rows", "columns")
    skewed_buckets = checkpoint(grids.filter(F.greatest("rows", "columns") > 1))
    num_rows, num_cols = (F.greatest(name, F.lit(1)) for name in ("rows", "columns"))
    salt = F.pmod(F.xxhash64(id_col), F.when(is_probe, num_cols).otherwise(num_rows))
    replica_idx = F.explode(
        F.sequence(F.lit(0), F.when(is_probe, num_rows).otherwise(num_cols) - 1)
    )
    replicated = entries.join(skewed_buckets, "bucket", "left").select(
        "*", salt.alias("own"), replica_idx.alias("across")
    )
    tile = F.when(is_probe, F.xxhash64("bucket", "across", "own")).otherwise(
        F.xxhash64("bucket", "own", "across")
    )
    tiled = replicated.select(tile.alias("tile"), *entries.drop("bucket").columns)

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield from compare(tiles)

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_partition, schema)
    )
