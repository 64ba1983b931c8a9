"""Cluster utilities: a shared directory, reliable checkpoints and concurrent job submission."""

from __future__ import annotations

import sys
import tempfile
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")

_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, so downstream reads are consistent and survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so short jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
