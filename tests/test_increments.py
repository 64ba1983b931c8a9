"""Tests that incremental loads and streaming jobs are idempotent on replay and recover from mid-batch failures."""

from __future__ import annotations

import itertools
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.ingest.accidents import AccidentStore
from starloom.ingest.buyer_history import BuyerHistory, LateExtractError
from starloom.operators.versioning import OPEN_END_DATE
from starloom.plans.increments import IncrementalTable
from starloom.sources.tables import Sources
from starloom.streaming.jobs import DailyRevenue, SensorHourly, VitalTriage
from starloom.streaming.sinks import IDS_PER_RANGE
from tests.comparison import assert_same_rows, rows_of


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise Stopped


def list_data_files(warehouse, table_name: str) -> set[Path]:
    return set(
        Path(warehouse.path(table_name).removeprefix("file:")).rglob("*.parquet")
    )


def test_uncommitted_load_is_ignored_and_overwritten(frame, warehouse):
    first_df = frame("id int", [(1,), (1,)])
    second_df = frame("id int", [(1,), (2,), (3,)])
    table = IncrementalTable(warehouse, "ids", first_df.schema)
    table.append_unseen(first_df, ["id"])
    uncommitted_dir = Path(table.folder(2).removeprefix("file:"))
    uncommitted_dir.mkdir()
    pq.write_table(
        second_df.filter("id = 2").toArrow(), uncommitted_dir / "left-behind.parquet"
    )
    assert rows_of(table.rows()) == [(1,)]

    assert_same_rows(table.append_unseen(second_df, ["id"]), [(2,), (3,)])
    table.register()
    assert_same_rows(warehouse.table("ids"), [(1, 1), (2, 2), (3, 2)])


def test_accident_load_recovers_from_failure_between_dimension_and_fact_writes(
    spark, sources, warehouse, monkeypatch
):
    locations = {"A1": "b", "A2": "Z", "A3": "a", "A4": "b"}
    rows = [
        {"accident_id": key, "location_name": name, "date_time": datetime(2024, 1, 1)}
        for key, name in locations.items()
    ]
    accidents_df = Sources(spark, sources(accidents=rows * 2))["accidents"]
    store = AccidentStore(warehouse)
    assert store.load(1, accidents_df.filter("accident_id <= 'A2'")) == (1, 2, 2)
    monkeypatch.setattr(store.accidents, "write", stop)
    with pytest.raises(Stopped):
        store.load(2, accidents_df)

    stored_df = AccidentStore(warehouse).load_all(
        [(2, accidents_df), (2, accidents_df)]
    )
    expected = [("A1", 2, 1), ("A2", 1, 1), ("A3", 3, 2), ("A4", 2, 2)]
    assert_same_rows(
        stored_df.select("accident_id", "location_id", "load_batch"), expected
    )
    assert_same_rows(warehouse.table("rows_inserted"), [(2, 0, 2), (2, 0, 0)])


def test_buyer_history_resumes_and_ignores_replays(spark, sources, warehouse):
    january, february, march = (date(2015, month, 1) for month in (1, 2, 3))
    snapshots = [
        (1, january, None),
        (1, february, "Oakby"),
        (1, march, None),
        (2, january, None),
        (2, march, None),
    ]
    rows = [
        dict(zip(("buyer_id", "extract_date", "city"), snapshot))
        for snapshot in snapshots
    ]
    buyers_df = Sources(spark, sources(buyers=rows))["buyers"]
    BuyerHistory(warehouse).merge_all(buyers_df.filter(buyers_df.extract_date < march))
    assert warehouse.table("dim_buyer_history").count() == 3
    files_before = list_data_files(warehouse, "buyer_version_changes")
    BuyerHistory(warehouse).merge_all(buyers_df)
    new_files = list_data_files(warehouse, "buyer_version_changes") ^ files_before
    assert sorted(
        key for file in new_files for key in pq.read_table(file)["buyer_sk"].to_pylist()
    ) == [3, 4]
    BuyerHistory(warehouse).merge_all(buyers_df)

    scd_columns = [
        "buyer_sk",
        "buyer_id",
        "row_version",
        "city",
        "effective_date",
        "end_date",
        "is_current",
    ]
    expected = [
        (1, 1, 1, None, january, february, 0),
        (2, 2, 1, None, january, OPEN_END_DATE, 1),
        (3, 1, 2, "Oakby", february, march, 0),
        (4, 1, 3, None, march, OPEN_END_DATE, 1),
    ]
    assert_same_rows(warehouse.table("dim_buyer_history").select(scd_columns), expected)


def test_late_arriving_extract_raises_instead_of_being_dropped(
    spark, sources, warehouse
):
    rows = [
        {"buyer_id": month, "extract_date": date(2015, month, 1)} for month in (1, 2)
    ]
    buyers_df = Sources(spark, sources(buyers=rows))["buyers"]
    history = BuyerHistory(warehouse)
    history.merge_all(buyers_df.filter("buyer_id = 2"))
    with pytest.raises(LateExtractError, match="2015-01-01"):
        history.merge_all(buyers_df)
    assert history.rows().count() == 1


def test_late_sale_reads_one_id_partition_and_rewrites_one_date_partition(
    spark, sources, warehouse, tmp_path
):
    sale = {
        "buyer_id": 1,
        "quantity": 1,
        "unit_price": Decimal(5),
        "sales_amount": Decimal(5),
    }
    ids_and_days = [(1, 1), (IDS_PER_RANGE, 2), (2 * IDS_PER_RANGE, 3), (2, 1)]
    rows = [
        sale | {"sale_id": sale_id, "order_time": datetime(2024, 1, day)}
        for sale_id, day in ids_and_days
    ]
    order_lines_df = Sources(spark, sources(order_lines=rows))["order_lines"]
    job = DailyRevenue(str(tmp_path), warehouse)
    job.apply(order_lines_df.filter("sale_id <> 2"), 0)
    files_before = list_data_files(warehouse, job.table)
    for file in list_data_files(warehouse, "counted_sales"):
        if "id_range=0" not in file.parts:
            file.write_text("Spoilt for the test: reading this range would fail.")

    job.apply(order_lines_df.filter("sale_id <= 2"), 1)
    assert {
        file.parent.name
        for file in list_data_files(warehouse, job.table) ^ files_before
    } == {"period=2024-01-01"}
    assert_same_rows(
        job.rows().selectExpr("day(sale_date)", "sale_count"), [(1, 2), (2, 1), (3, 1)]
    )


@pytest.mark.parametrize("job", [SensorHourly, VitalTriage, DailyRevenue])
def test_stream_output_is_unaffected_by_batching_failures_and_restarts(
    spark, awkward_dir, warehouse, tmp_path, job
):
    single_batch_job = job(str(tmp_path), warehouse.for_increments(spark, "whole"))
    single_batch_job.apply(Sources(spark, awkward_dir)[job.source], 0)

    class FailBeforeCommitJob(job):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                stop()

    table = pq.read_table(f"{awkward_dir}/{job.source}.parquet")
    file_ids = itertools.count()

    def write_input_files(*slices):
        for rows in slices:
            pq.write_table(rows, tmp_path / f"{next(file_ids)}.parquet")

    write_input_files(table[:90])
    assert rows_of(job(str(tmp_path), warehouse).catch_up())
    write_input_files(table[90:200])
    with pytest.raises(Exception, match="Stopped"):
        FailBeforeCommitJob(str(tmp_path), warehouse, files_per_batch=1).catch_up()
    write_input_files(table[:0], table[200:])
    assert_same_rows(
        job(str(tmp_path), warehouse, files_per_batch=1).catch_up(),
        rows_of(single_batch_job.rows()),
    )
