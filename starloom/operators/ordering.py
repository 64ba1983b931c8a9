"""Global row numbers, ranks, running totals and lag/lead without a single-partition window.

Rows are range-partitioned into sorted partitions, called slices. Each slice is processed independently, and a
summary with one row per slice carries counts and totals across the boundaries. The ordering must be total (end it
with a unique key): slices then stay balanced even on skewed data, because a hot value can span several of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starloom.functions import ColumnLike
from starloom.runtime import checkpoint

SLICE_COLUMN = "_slice"
INDEX_COLUMN = "_index"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def partition_into_sorted_slices(
    df: DataFrame, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Range-partition and sort the rows, adding each row's slice ID and zero-based index within the slice.

    Range boundaries are sampled, so the result is checkpointed to ensure every consumer sees the same slices.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return checkpoint(
        sorted_df.withColumns(
            {SLICE_COLUMN: F.spark_partition_id(), INDEX_COLUMN: index}
        )
    )


def _count_slices(sliced_df: DataFrame) -> int:
    return max(sliced_df.rdd.getNumPartitions(), 1)


def _aggregate_slices(sliced_df: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect one aggregated row per slice, in order. The result is bounded by the number of shuffle partitions."""
    return sorted(sliced_df.groupBy(SLICE_COLUMN).agg(*aggregates).collect())


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Put each slice in its own partition before a window. Hashing so few slice IDs would distribute them unevenly."""
    return sliced_df.repartitionById(_count_slices(sliced_df), SLICE_COLUMN)


def _lookup_by_slice(
    values: Mapping[int, int | Decimal], data_type: str = "bigint"
) -> Column:
    """Look up the value for each row's slice. Values are passed as one string literal, which Spark constant-folds."""
    values_csv = ",".join(
        str(values.get(slice_id, 0)) for slice_id in range(max(values, default=0) + 1)
    )
    return F.get(
        F.split(F.lit(values_csv), ",").cast(f"array<{data_type}>"), F.col(SLICE_COLUMN)
    )


def _compute_slice_offsets(
    summary: Sequence[Row], field: str
) -> dict[int, int | Decimal]:
    """Map each slice to the sum of `field` over all preceding slices."""
    return dict(
        zip(
            (row[SLICE_COLUMN] for row in summary),
            accumulate((row[field] or 0 for row in summary), initial=0),
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order."""
    sliced_df = partition_into_sorted_slices(df, order_by)
    slice_sizes = (
        _aggregate_slices(sliced_df, F.count("*").alias("rows"))
        if _count_slices(sliced_df) > 1
        else []
    )
    offset = _lookup_by_slice(_compute_slice_offsets(slice_sizes, "rows"))
    return sliced_df.withColumn(output_col, offset + F.col(INDEX_COLUMN) + start).drop(
        SLICE_COLUMN, INDEX_COLUMN
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnLike], totals: Mapping[str, Column]
) -> DataFrame:
    """Add each expression's running total through the current row as `<name>`, and its grand total as `<name>_all`."""
    sliced_df = partition_into_sorted_slices(df, order_by)
    summary = _aggregate_slices(
        sliced_df, *(F.sum(value).alias(name) for name, value in totals.items())
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(INDEX_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_df = _repartition_by_slice(sliced_df).withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    for name, data_type in result_df.select(*totals).dtypes:
        running_total = F.coalesce(name, F.lit(0)) + _lookup_by_slice(
            _compute_slice_offsets(summary, name), data_type
        )
        grand_total = F.lit(sum(row[name] or 0 for row in summary))
        result_df = result_df.withColumns(
            {
                name: running_total.cast(data_type),
                f"{name}_all": grand_total.cast(data_type),
            }
        )
    return result_df.drop(SLICE_COLUMN, INDEX_COLUMN)


def with_group_running_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of `count_col` within each group, and the group total as `<output_col>_all`.

    Null keys form their own group. Only groups that span slices need an offset, and each slice has at most two.
    """
    sliced_df = partition_into_sorted_slices(df, [*keys, *order_by])
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    subtotals_df = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        F.sum(count_col).alias(count_col), F.min(INDEX_COLUMN).alias(INDEX_COLUMN)
    )
    offsets_df = subtotals_df.select(
        SLICE_COLUMN,
        INDEX_COLUMN,
        F.sum(count_col)
        .over(cross_slice_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        (
            F.sum(count_col).over(Window.partitionBy(*keys))
            - F.sum(count_col).over(cross_slice_window)
        ).alias("after"),
    )
    spanning_groups = (
        offsets_df.filter("before > 0 OR after > 0").collect()
        if _count_slices(sliced_df) > 1
        else []
    )

    local_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(INDEX_COLUMN)
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_offset(side: str) -> Column:
        rows = [row for row in spanning_groups if row[side]]
        is_spanning_group = F.min(INDEX_COLUMN).over(full_window) == _lookup_by_slice(
            {row[SLICE_COLUMN]: row[INDEX_COLUMN] for row in rows}
        )
        return F.when(
            is_spanning_group,
            _lookup_by_slice({row[SLICE_COLUMN]: row[side] for row in rows}),
        ).otherwise(0)

    running_count = get_offset("before") + F.sum(count_col).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    group_total = (
        get_offset("before") + F.sum(count_col).over(full_window) + get_offset("after")
    )
    return (
        _repartition_by_slice(sliced_df)
        .withColumns({output_col: running_count, f"{output_col}_all": group_total})
        .drop(SLICE_COLUMN, INDEX_COLUMN)
    )


def _compute_rank_offsets(
    summary: Sequence[Row], dense: bool
) -> tuple[dict[int, int], dict[int, int]]:
    """Return, per slice, the global rank of its highest value and the offset to add to its other local ranks.

    The highest value is handled separately because it may be tied with the last value of the previous slice.
    """
    first_ranks, offsets = {}, {}
    rows_before, last_rank, last_value = 0, 0, None
    for (
        slice_id,
        max_value,
        min_value,
        distinct_count,
        row_count,
        rows_at_min,
    ) in summary:
        next_rank = (last_rank if dense else rows_before) + 1
        first_ranks[slice_id] = last_rank if max_value == last_value else next_rank
        offsets[slice_id] = first_ranks[slice_id] - 1 if dense else rows_before
        last_local_rank = distinct_count if dense else row_count - rows_at_min + 1
        last_rank = (
            first_ranks[slice_id]
            if max_value == min_value
            else offsets[slice_id] + last_local_rank
        )
        rows_before = rows_before + row_count
        last_value = min_value
    return first_ranks, offsets


def rank_descending(
    df: DataFrame, measure: str, keys: Sequence[str], output_col: str, *, dense: bool
) -> DataFrame:
    """Rank rows by descending `measure`, equivalent to `dense_rank` if `dense` is true and `rank` otherwise.

    Null measures get a null rank. `keys` uniquely identifies a row and is only used to spread large ties over slices.
    """
    sliced_df = partition_into_sorted_slices(df, [F.desc_nulls_last(measure), *keys])
    value_counts = (
        sliced_df.filter(F.col(measure).isNotNull())
        .groupBy(SLICE_COLUMN, measure)
        .count()
    )
    summary = _aggregate_slices(
        value_counts,
        F.max(measure),
        F.min(measure),
        F.count("*"),
        F.sum("count"),
        F.min_by("count", measure),
    )
    first_ranks, offsets = _compute_rank_offsets(summary, dense)
    local_rank = (F.dense_rank() if dense else F.rank()).over(
        Window.partitionBy(SLICE_COLUMN).orderBy(F.desc_nulls_last(measure))
    )
    global_rank = F.when(local_rank == 1, _lookup_by_slice(first_ranks)).otherwise(
        _lookup_by_slice(offsets) + local_rank
    )
    return (
        _repartition_by_slice(sliced_df)
        .withColumn(output_col, F.when(F.col(measure).isNotNull(), global_rank))
        .drop(SLICE_COLUMN, INDEX_COLUMN)
    )


def top_k_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], k: int, output_col: str
) -> DataFrame:
    """Return the first k rows in the given order, numbered from 1. Each task keeps only its local top k."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_with_ties(df: DataFrame, measure: str, k: int, output_col: str) -> DataFrame:
    """Return all rows whose measure is among the k highest distinct values, with their dense rank."""
    non_null_df = checkpoint(df.filter(F.col(measure).isNotNull()))
    top_values_df = top_k_rows(
        non_null_df.select(measure).distinct(), [F.desc(measure)], k, output_col
    )
    return non_null_df.join(F.broadcast(top_values_df), measure).select(
        *df.columns, output_col
    )


def with_lag_lead(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnLike],
    *,
    count_before: str,
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """Add the count of preceding rows and lag/lead values within each non-null key.

    `previous` and `following` map output columns to the source columns to read from the previous and next row.
    Equivalent to `row_number() - 1`, `lag` and `lead` partitioned by the key, but hot keys are split across tasks.
    """
    sliced_df = partition_into_sorted_slices(df, [key, *order_by])

    # A key that spans slices is the first key of one of them, so both broadcast tables have at most two rows per slice.
    boundary_keys_df = F.broadcast(
        sliced_df.filter(F.col(INDEX_COLUMN) == 0).select(key)
    )
    boundary_summary_df = (
        sliced_df.join(boundary_keys_df, key, "left_semi")
        .groupBy(key, SLICE_COLUMN)
        .agg(
            F.count("*").alias(count_before),
            *(
                F.max_by(source, INDEX_COLUMN).alias(name)
                for name, source in previous.items()
            ),
            *(
                F.min_by(source, INDEX_COLUMN).alias(name)
                for name, source in following.items()
            ),
        )
    )
    cross_slice_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    cross_slice_df = boundary_summary_df.withColumns(
        {
            count_before: F.sum(count_before).over(cross_slice_window)
            - F.col(count_before),
            **{name: F.lag(name).over(cross_slice_window) for name in previous},
            **{name: F.lead(name).over(cross_slice_window) for name in following},
        }
    )

    local_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(INDEX_COLUMN)

    def shift_column(shift_fn, name: str, source: str) -> Column:
        return F.when(
            shift_fn(INDEX_COLUMN).over(local_window).isNull(), F.col(name)
        ).otherwise(shift_fn(source).over(local_window))

    joined_df = _repartition_by_slice(sliced_df).join(
        F.broadcast(cross_slice_df), [key, SLICE_COLUMN], "left"
    )
    return joined_df.select(
        *df.columns,
        (
            F.coalesce(count_before, F.lit(0)) + F.row_number().over(local_window) - 1
        ).alias(count_before),
        *(
            shift_column(F.lag, name, source).alias(name)
            for name, source in previous.items()
        ),
        *(
            shift_column(F.lead, name, source).alias(name)
            for name, source in following.items()
        ),
    )
