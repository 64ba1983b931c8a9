"""Tests for clustering, checked against a NumPy k-means reference fitted on the full dataset."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from starloom.marts.revenue import queries as revenue
from starloom.marts.revenue.expected import SALES
from starloom.marts.revenue.reports import RFM_MEASURES, SEGMENT_NAMES
from starloom.marts.supply_chain.queries import supplier_clusters
from starloom.marts.supply_chain.suppliers import CLUSTER_LABELS, CLUSTER_FEATURES
from starloom.ml.clustering import fit_clusterings
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of, run_sql

DATED_MEASURES_SQL = f"""{SALES}
SELECT buyer_id, 1 + datesub('day', max(order_time), (SELECT max(order_time) FROM dated)) AS recency_days,
       count(*) AS frequency, coalesce(sum(net), 0) AS monetary
FROM dated GROUP BY buyer_id
"""


def standardise(pdf: pd.DataFrame, feature_cols) -> np.ndarray:
    points = pdf[list(feature_cols)].to_numpy(float)
    return (points - points.mean(axis=0)) / points.std(axis=0)


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return ((points[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(60):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def assert_near_optimal_clusters(points: np.ndarray, labels: pd.Series) -> None:
    assignments, cluster_names = pd.factorize(labels)
    distances = squared_distances(
        points,
        [
            points[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_names))
        ],
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.99
    assert distances[
        np.arange(len(points)), assignments
    ].sum() <= 1.05 * reference_kmeans_cost(points, 3)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_customer_segments(spark, folder):
    segments_df = revenue.customer_kmeans_segments(spark, folder)
    assert_matches_sql(segments_df.drop("segment"), DATED_MEASURES_SQL, folder)
    buyers_pdf = segments_df.toPandas().astype({"monetary": float})
    assert_near_optimal_clusters(
        standardise(buyers_pdf, RFM_MEASURES), buyers_pdf.segment
    )
    assert (
        tuple(buyers_pdf.groupby("segment").monetary.mean().nlargest(3).index)
        == SEGMENT_NAMES
    )


def test_segment_profile_matches_customer_segments(spark, awkward_dir):
    buyers_pdf = revenue.customer_kmeans_segments(spark, awkward_dir).toPandas()
    expected = [
        (
            name,
            len(group),
            group.monetary.sum(),
            group.recency_days.mean(),
            np.average(group.recency_days, weights=group.frequency),
        )
        for name, group in buyers_pdf.groupby("segment")
    ]
    profile_df = revenue.customer_segment_profile(spark, awkward_dir)
    actual_df = profile_df.select(
        "segment", "customers", "revenue", "avg_recency_days", "recency_days_per_sale"
    )
    assert_same_rows(actual_df, expected)


def test_customer_elbow(spark, sample_dir):
    points = standardise(
        run_sql(DATED_MEASURES_SQL, sample_dir).to_pandas().sort_values("buyer_id"),
        RFM_MEASURES,
    )
    elbow_rows = sorted(rows_of(revenue.customer_kmeans_elbow(spark, sample_dir)))
    assert elbow_rows == [
        (k, len(points), pytest.approx(reference_kmeans_cost(points, k), rel=0.1))
        for k in range(2, 8)
    ]
    assert pd.Series([cost for _, _, cost in elbow_rows]).is_monotonic_decreasing


def test_supplier_clusters(spark, folder):
    offers_pdf = supplier_clusters(spark, folder).toPandas()
    assert (
        len(offers_pdf)
        == run_sql("SELECT DISTINCT * FROM supplier_offers", folder).num_rows
    )
    assert offers_pdf.cluster_label.isna().equals(
        offers_pdf[list(CLUSTER_FEATURES)].isna().any(axis=1)
    )
    clustered_pdf = offers_pdf.dropna()
    assert_near_optimal_clusters(
        standardise(clustered_pdf, CLUSTER_FEATURES), clustered_pdf.cluster_label
    )
    assert (
        tuple(
            clustered_pdf.groupby("cluster_label")
            .lead_time_days.mean()
            .nsmallest(3)
            .index
        )
        == CLUSTER_LABELS
    )


def test_segments_and_elbow_on_large_dataset_with_outlier(spark, sources):
    rng = np.random.default_rng(2)
    start_date = datetime(2012, 1, 1)
    buyer_ids = [*range(12_000), *rng.integers(3000, size=6000).tolist()]
    prices = [
        Decimal(40_000),
        *(Decimal(f"{price:.2f}") for price in rng.lognormal(5, 1, len(buyer_ids))),
    ]
    order_lines = [
        {
            "sale_id": sale_id,
            "buyer_id": buyer_id,
            "quantity": 1,
            "unit_price": price,
            "sales_amount": price,
        }
        | {"order_time": start_date + timedelta(days=rng.exponential(300))}
        for sale_id, (buyer_id, price) in enumerate(zip(buyer_ids, prices))
    ]
    data_dir = sources(order_lines=order_lines, products=[])
    segments_pdf = (
        revenue.customer_kmeans_segments(spark, data_dir)
        .toPandas()
        .sort_values("buyer_id")
    )
    points = standardise(segments_pdf, RFM_MEASURES)
    assert len(np.unique(points, axis=0)) > 10_000
    assert_near_optimal_clusters(points, segments_pdf.segment)
    elbow_rows = sorted(rows_of(revenue.customer_kmeans_elbow(spark, data_dir)))
    assert elbow_rows == [
        (k, 12_000, pytest.approx(reference_kmeans_cost(points, k), rel=0.1))
        for k in range(2, 8)
    ]


def test_two_distinct_offers_are_both_labelled_standard(spark, sources):
    offers = [
        {
            "supplier_id": f"S{i}",
            "product_id": "P1",
            "lead_time_days": days,
            "order_frequency": "Weekly",
        }
        for i, days in enumerate([2, 2, 30, None])
    ]
    labels_df = supplier_clusters(spark, sources(supplier_offers=offers)).select(
        "cluster_label"
    )
    assert_same_rows(labels_df, [("Standard",)] * 3 + [(None,)])


def test_fewer_distinct_points_than_k_gives_zero_inertia_and_uses_first_labels(frame):
    points_df = frame("spend int, constant int", [(1, 5), (1, 5), (9, 5)])
    clustering = fit_clusterings(points_df, points_df.columns, [3])[3]
    assert (clustering.size, clustering.inertia, clustering.row_count) == (2, 0, 3)
    assert rows_of(
        points_df.select(clustering.label("abc", by="spend", descending=True))
    ) == [("b",), ("b",), ("a",)]
