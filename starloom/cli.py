"""Command-line interface. See `python -m starloom --help`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.ingest import feeds
from starloom.ingest.accidents import AccidentStore
from starloom.jobs import AREA_PACKAGES, get_all_jobs, get_area_jobs
from starloom.plans.warehouse import WAREHOUSE_DIR_KEY, Warehouse
from starloom.session import build_session
from starloom.sources.schemas import SCHEMAS
from starloom.streaming.jobs import DailyRevenue, SensorHourly, VitalTriage

FEEDS = {
    "employees": feeds.load_employee_files,
    "customers": feeds.load_customer_documents,
    "shipments": feeds.load_shipment_workbooks,
}
STREAMS = {job.table: job for job in (SensorHourly, VitalTriage, DailyRevenue)}


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return get_all_jobs()[options.job](spark, options.source)


def _run_feed_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return FEEDS[options.feed](options.source, Warehouse.for_increments(spark, "feeds"))


def _append_accidents(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reports_df = spark.read.schema(SCHEMAS["accidents"]).parquet(options.source)
    return AccidentStore(Warehouse.for_increments(spark, "accidents")).load_all(
        [(options.batch, reports_df)]
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = STREAMS[options.table](
        options.source,
        Warehouse.for_increments(spark, "streams"),
        options.files_per_batch,
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
        return job.rows()
    return job.catch_up()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Warehouse loads, reports and models on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")

    def add_command(
        name: str, action, description: str, source_help: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=description, description=description)
        sub.add_argument("--source", required=True, help=source_help)
        sub.add_argument(
            "--warehouse",
            help=f"where tables are kept; by default the setting {WAREHOUSE_DIR_KEY}",
        )
        sub.add_argument(
            "--output",
            help="a new folder for the result as Parquet; by default its first rows are shown",
        )
        sub.set_defaults(action=action)
        return sub

    run = add_command(
        "run",
        _run_job,
        "run a load, report or model",
        "the folder of <table>.parquet exports",
    )
    run.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="one of those that `list` names",
    )
    add_command(
        "feed", _run_feed_load, "load a file feed", "the folder of files"
    ).add_argument("feed", choices=FEEDS)
    append = add_command(
        "append-accidents",
        _append_accidents,
        "add a batch's unseen accidents",
        "the batch, as Parquet",
    )
    append.add_argument("batch", type=int, help="the batch's number")
    stream = add_command(
        "stream",
        _run_stream,
        "keep a table current",
        "the folder in which Parquet files land",
    )
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; else catch up and stop",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files that one micro-batch takes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for area in AREA_PACKAGES:
            print(
                area,
                *(
                    f"  {name:<34}{job.__doc__}"
                    for name, job in get_area_jobs(area).items()
                ),
                sep="\n",
            )
        return

    logging.basicConfig(format="%(message)s\n")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = build_session(
        settings={WAREHOUSE_DIR_KEY: options.warehouse} if options.warehouse else None
    )
    result_df = options.action(spark, options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
