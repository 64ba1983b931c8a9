"""Tests for running a single operator from the command line."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from starloom.llm.__main__ import main
from starloom.llm.queries import url_verdicts
from tests.comparison import assert_same_rows, rows_of


def test_job_writes_output_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "verdicts")
    args = ["url_verdicts", "--source", sample_dir, "--output", output_path]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert_same_rows(
        spark.read.parquet(output_path), rows_of(url_verdicts(spark, sample_dir))
    )
