"""Test how work is distributed across tasks when one key has a third of the rows, using Spark's event log."""

from __future__ import annotations

import json
import random
import re
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from starloom.marts.channel import reporting
from starloom.marts.channel.queries import channel_product_profile
from starloom.marts.channel.tables import ChannelMart
from starloom.marts.retail.queries import retail_kpi_summary, retail_product_performance
from starloom.marts.traffic import severity_model
from starloom.marts.traffic.features import score_accidents
from starloom.ml.classification import Experiment
from starloom.ml.encoding import Features
from starloom.ml.layout import repartition_for_training
from starloom.operators.distributions import box_stats
from starloom.operators.statistics import correlation_matrix
from tests.awkward import write_sources
from tests.test_classification import SMALL_MODELS

NUM_ROWS = 12_000
TASK_METRICS = {
    "files": ("Input Metrics", "Records Read"),
    "shuffles": ("Shuffle Read Metrics", "Total Records Read"),
    "bytes": ("Input Metrics", "Bytes Read"),
}
# Scale the thresholds down so that Spark plans these small test tables as it would large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.files.minPartitionNum": "16",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def hot_sources(tmp_path_factory) -> str:
    """Write skewed sources where one buyer and one product each account for about a third of the order lines."""
    rng = random.Random(0)

    def sample_skewed_key() -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(200)

    order_lines = [
        {
            "sale_id": i,
            "order_number": i,
            "line_number": 1,
            "sales_channel": "Internet",
            "territory": "North",
        }
        | {
            "buyer_id": sample_skewed_key(),
            "product_id": str(sample_skewed_key()),
            "quantity": 1,
            "product_cost": Decimal(1),
        }
        | {
            "order_time": datetime(2010, 1, 1) + timedelta(hours=4 * i),
            "sales_amount": Decimal(i % 997),
        }
        for i in range(NUM_ROWS)
    ]
    buyer_defaults = {
        "extract_date": date(2015, 1, 1),
        "buyer_type": "Customer",
        "territory": "North",
    }
    tables = {
        "order_lines": order_lines,
        "buyers": [buyer_defaults | {"buyer_id": i} for i in range(200)],
        "products": [{"product_id": str(i)} for i in range(200)],
    }
    return write_sources(tmp_path_factory.mktemp("hot"), tables)


@pytest.fixture
def rows_read(spark, tmp_path) -> Callable[[Callable[[], object], str], list[int]]:
    """Return a function that runs an action with a dedicated event log and collects one read metric per task.

    "files" and "shuffles" give input and shuffle record counts; "bytes" gives bytes read from files and caches.
    """

    def collect_task_metrics(action: Callable[[], object], metric: str) -> list[int]:
        sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
        log_conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        metric_group, metric_name = TASK_METRICS[metric]
        return [
            event["Task Metrics"][metric_group][metric_name]
            for event in events
            if "Task Metrics" in event
        ]

    return collect_task_metrics


def test_channel_view_row_counts_avoid_shuffle_skew(
    spark, hot_sources, settings, rows_read
):
    mart = ChannelMart.stored(spark, hot_sources)
    reporting.publish_views(mart)
    settings(LARGE_SCALE_SETTINGS)
    assert (
        0 < max(rows_read(lambda: reporting.catalog(mart), "shuffles")) < NUM_ROWS / 4
    )


def test_product_profile_does_not_load_reseller_fact(spark, sources):
    line_defaults = {
        "line_number": 1,
        "product_id": "bell",
        "buyer_id": 1,
        "quantity": 1,
        "order_time": datetime(2013, 5, 1),
    }
    amounts = {"sales_amount": Decimal(10), "product_cost": Decimal(4)}
    order_lines = [
        line_defaults
        | amounts
        | {"sale_id": i, "order_number": i, "sales_channel": channel}
        for i, channel in enumerate(["Internet", "Internet", "Reseller"])
    ]
    buyers = [
        {"buyer_id": 1, "extract_date": date(2015, 1, 1), "buyer_type": "Customer"}
    ]
    source_dir = sources(
        order_lines=order_lines, buyers=buyers, products=[{"product_id": "bell"}]
    )
    assert channel_product_profile(spark, source_dir).select(
        "line_count", "revenue"
    ).collect() == [(2, 20)]
    warehouse = ChannelMart.over(spark, source_dir).outputs()
    assert warehouse.has("fact_internet_sales") and not warehouse.has(
        "fact_reseller_sales"
    )


def test_derived_fact_columns_are_not_shuffled(spark, hot_sources, settings, capsys):
    fact_df = ChannelMart.fact_internet_sales.build(
        ChannelMart.stored(spark, hot_sources, keep_stored=True)
    )
    settings(LARGE_SCALE_SETTINGS)
    fact_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert "margin_pct" in fact_df.columns and any(
        "revenue" in columns for columns in shuffle_inputs
    )
    assert not any(
        "margin_pct" in columns or "date_key" in columns for columns in shuffle_inputs
    )


def test_retail_kpi_summary_avoids_shuffle_skew(
    spark, hot_sources, settings, rows_read
):
    settings(LARGE_SCALE_SETTINGS)
    assert (
        0
        < max(
            rows_read(
                lambda: retail_kpi_summary(spark, hot_sources).collect(), "shuffles"
            )
        )
        < NUM_ROWS / 4
    )


def test_quantiles_of_high_cardinality_group_avoid_shuffle_skew(
    spark, settings, rows_read
):
    settings(LARGE_SCALE_SETTINGS)
    stock_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 199) AS product", "hash(id) AS level"
    )
    assert (
        0
        < max(
            rows_read(
                lambda: box_stats(stock_df, ["product"], "level").collect(), "shuffles"
            )
        )
        < NUM_ROWS / 4
    )


def test_retail_product_performance_scans_order_lines_once(
    spark, hot_sources, rows_read
):
    assert (
        NUM_ROWS
        <= sum(
            rows_read(
                lambda: retail_product_performance(spark, hot_sources).collect(),
                "files",
            )
        )
        < 2 * NUM_ROWS
    )


def test_correlation_matrix_aggregates_before_exploding(spark, capsys):
    correlation_matrix(
        spark.range(9).withColumn("square", F.expr("id * id")), ["id", "square"]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Generate") < plan.rindex("HashAggregate")


def test_random_forest_tasks_read_under_one_byte_per_row_per_tree(spark, rows_read):
    num_rows, num_trees = 65_000, 150
    df = spark.range(num_rows).selectExpr(
        "id", "id % 24 AS x", "string(id % 41) AS kind", "int(id % 7 = 0) AS outcome"
    )
    candidates = {
        "forest": partial(RandomForestClassifier, numTrees=num_trees, maxDepth=2)
    }
    with Experiment(df, "id", "outcome", Features(["x"], ["kind"])) as experiment:
        rows_per_task = num_rows / experiment._compact.rdd.getNumPartitions()
        assert (
            0
            < max(rows_read(lambda: experiment.compare(candidates), "bytes"))
            < rows_per_task * num_trees
        )


def test_severity_pipeline_limits_bytes_read_per_accident(spark, warehouse, rows_read):
    num_rows, num_locations = 65_000, 40
    accidents_df = spark.range(num_rows).selectExpr(
        "string(id) AS accident_id",
        "timestampadd(MINUTE, 7 * id, TIMESTAMP_NTZ '2024-01-01') AS date_time",
        f"string(id % {num_locations}) AS location_name",
        *(
            f"string(pmod(hash(id, '{name}'), 4)) AS {name}"
            for name in severity_model.CATEGORICAL_FEATURES[1:]
        ),
        "IF(id % 7 = 0, 'Fatal', 'Minor') AS accident_severity",
        "1 + id % 3 AS number_of_vehicles",
        "0 AS casualties",
    )
    candidates = SMALL_MODELS | {
        severity_model.FOREST: partial(RandomForestClassifier, numTrees=150, maxDepth=2)
    }

    def run_severity_pipeline() -> None:
        severity_model.train_and_score(
            score_accidents(accidents_df), warehouse, candidates
        )
        warehouse.publish(severity_model.LOCATION_RISK)
        risk_rows = warehouse.table(severity_model.LOCATION_RISK.name).collect()
        assert [row.accidents for row in risk_rows] == [
            num_rows // num_locations
        ] * num_locations

    rows_per_task = (
        num_rows
        / repartition_for_training(
            accidents_df, "accident_id", num_rows * 4 // 5
        ).rdd.getNumPartitions()
    )
    assert 0 < max(rows_read(run_severity_pipeline, "bytes")) / rows_per_task < 200
