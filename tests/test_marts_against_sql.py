"""Tests that every job with a reference SQL query returns the same rows as that query in DuckDB."""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starloom.jobs import AREA_PACKAGES, get_area_jobs
from tests.comparison import assert_matches_sql

DATASETS = ("awkward_dir", "sample_dir")
JOBS_WITH_REFERENCE_SQL = {
    (area, name): (job, sql)
    for area, package in AREA_PACKAGES.items()
    for name, job in get_area_jobs(area).items()
    if (
        sql := getattr(
            importlib.import_module(f"{package}.expected"), f"{name.upper()}_SQL", None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple, Future]]:
    """Submit the selected comparisons. Areas run concurrently; an area's jobs share a warehouse, so they run serially."""
    executors = {area: ThreadPoolExecutor(1) for area in AREA_PACKAGES}
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            dataset, area, name = (
                item.callspec.params[key] for key in ("dataset", "area", "name")
            )
            job, sql = JOBS_WITH_REFERENCE_SQL[area, name]
            folder = request.getfixturevalue(dataset)
            futures[dataset, name] = executors[area].submit(
                _assert_job_matches_sql, spark, job, sql, folder
            )
    yield futures
    for executor in executors.values():
        executor.shutdown(cancel_futures=True)


def _assert_job_matches_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, folder), sql, folder)


@pytest.mark.parametrize(("area", "name"), JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("dataset", DATASETS)
def test_matches_sql(comparisons, dataset, area, name):
    comparisons[dataset, name].result()
