"""Tests that operators return the same rows when shuffle output is lost mid-run, as in a worker failure."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.llm import queries
from tests.comparison import assert_same_rows, rows_of
from tests.llm.conftest import generate_text
from tests.llm.test_near_duplicates import (
    VECTORS_SCHEMA,
    generate_near_duplicate_vectors,
)

# When to inject each failure, as a fraction of the run's total jobs.
# Spark allows four attempts per stage, so three failures must never abort the run.
FAILURE_POINTS = (0.4, 0.7, 1.0)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write synthetic documents and embeddings with duplicates and shared passages, and return their directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        "\n".join(generate_text(n % 150 * 6 + line, 9) for line in range(20))
        for n in range(200)
    ]
    documents = [(n, text, f"site{min(n % 9, 2)}") for n, text in enumerate(texts)]
    tables = {
        "documents": (documents, "doc_id long, text string, source string"),
        "embeddings": (
            list(enumerate(generate_near_duplicate_vectors(100, 20, 60).tolist())),
            VECTORS_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(3).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.line_deduplicated_documents,
        queries.packed_pieces,
        queries.simhash_components,
        queries.embedding_components,
        queries.source_mixture,
        queries.repeated_substring_report,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, corpus_dir, scattered, query
):
    jvm_context = spark.sparkContext._jsc.sc()
    scheduler = jvm_context.dagScheduler()
    host = jvm_context.env().blockManager().blockManagerId().host()
    get_task_count = jvm_context.taskScheduler().nextTaskId

    def run_query(fail_at_jobs: list[int]) -> tuple[list, int, int]:
        jobs_before = scheduler.numTotalJobs()
        tasks_before = get_task_count()
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(lambda: rows_of(query(spark, corpus_dir)))
            for job_number in fail_at_jobs:
                while (
                    scheduler.numTotalJobs() - jobs_before < job_number
                    and not future.done()
                ):
                    time.sleep(0.002)
                scheduler.workerRemoved("worker", host, "lost on purpose")
        return (
            future.result(),
            scheduler.numTotalJobs() - jobs_before,
            get_task_count() - tasks_before,
        )

    expected, baseline_jobs, baseline_tasks = run_query([])
    # A failure may occur after the shuffle output was last read, so shift failures earlier until tasks are rerun.
    for offset in range(baseline_jobs):
        actual, _, tasks_with_failures = run_query(
            [int(fraction * baseline_jobs) - offset for fraction in FAILURE_POINTS]
        )
        assert_same_rows(actual, expected)
        if tasks_with_failures > baseline_tasks:
            return
    pytest.fail("No loss made Spark run a task again.")
