"""Tests comparing the three training jobs, at full model size, with a NumPy logistic regression baseline."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from starloom.marts.hospital import readmission_model
from starloom.marts.hospital.queries import readmission_risk_scoring
from starloom.marts.hospital.tables import HospitalMart
from starloom.marts.traffic import severity_model
from starloom.marts.traffic.queries import (
    accident_model_comparison,
    accident_severity_scoring,
    accident_training_table,
)
from starloom.marts.traffic.tables import TrafficMart
from starloom.ml.classification import BALANCED_WEIGHT, Classifier
from tests.test_classification import pairwise_auc, assert_fold_metrics_consistent


@pytest.fixture(scope="module")
def folder(sample_dir, tmp_path_factory) -> str:
    """Symlink the sample data to a new path so that these jobs get isolated warehouses."""
    link = tmp_path_factory.mktemp("models") / "sample"
    link.symlink_to(sample_dir)
    return str(link)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Yield a future for each job's output. Boosting leaves most cores idle, so the three jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        jobs = (
            accident_severity_scoring,
            accident_model_comparison,
            readmission_risk_scoring,
        )
        yield {
            job: pool.submit(lambda job: job(spark, folder).toPandas(), job)
            for job in jobs
        }


def reference_auc(
    pdf: pd.DataFrame, numeric_cols, categorical_cols, label_col: str
) -> float:
    """Return the held-out ROC-AUC of an L2-regularized logistic regression fitted with Newton's method."""
    is_train = (pdf.data_split == "train").to_numpy()
    numeric = pdf[list(numeric_cols)].astype(float)
    scaled = ((numeric - numeric[is_train].mean()) / numeric[is_train].std()).fillna(0)
    x = np.column_stack(
        [
            scaled,
            pd.get_dummies(pdf[list(categorical_cols)].astype(str), dtype=float),
            np.ones(len(pdf)),
        ]
    )
    y = pdf[label_col].to_numpy()
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        probability = 1 / (1 + np.exp(-x[is_train] @ weights))
        hessian = (x[is_train].T * probability * (1 - probability)) @ x[
            is_train
        ] + np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, x[is_train].T @ (probability - y[is_train]) + weights
        )
    return pairwise_auc(y[~is_train], x[~is_train] @ weights)


@pytest.mark.parametrize(
    ("job", "name", "expected"),
    [
        (severity_model, "Random Forest", {"numTrees": 150, "maxDepth": 10}),
        (
            severity_model,
            "Gradient Boosting",
            {"maxIter": 100, "stepSize": 0.1, "maxDepth": 5},
        ),
        (
            readmission_model,
            "Random Forest",
            {"numTrees": 300, "maxDepth": 10, "weightCol": BALANCED_WEIGHT},
        ),
        (
            readmission_model,
            "Boosted Trees",
            {"maxIter": 300, "stepSize": 0.05, "maxDepth": 5},
        ),
        (readmission_model, "Logistic Regression", {"weightCol": BALANCED_WEIGHT}),
    ],
)
@pytest.mark.usefixtures("spark")
def test_candidates_use_documented_hyperparameters(job, name, expected):
    estimator = job.CANDIDATES[name]()
    assert {param: estimator.getOrDefault(param) for param in expected} == expected


def test_best_severity_model_meets_baseline_auc(spark, folder, results):
    scores = results[accident_severity_scoring].result()
    models = results[accident_model_comparison].result()
    training_pdf = accident_training_table(spark, folder).toPandas()
    categorical_cols = list(severity_model.CODE_COLUMNS.values())
    numeric_cols = training_pdf.columns.difference(
        ["accident_id", "is_fatal_or_severe", *categorical_cols]
    )
    held_out = scores.query("data_split == 'test'")
    auc = pairwise_auc(held_out.actual, held_out.probability)
    assert len(scores) == len(training_pdf) and list(scores.predicted) == list(
        scores.probability > 0.5
    )
    assert (
        auc
        >= reference_auc(
            scores.merge(training_pdf), numeric_cols, categorical_cols, "actual"
        )
        - 0.03
    )
    assert set(scores.model_name) == set(models.model_name[models.is_best == 1])
    assert auc == pytest.approx(models.roc_auc.max(), abs=1e-3)


def test_reported_f1_matches_fold_metrics(spark, folder, results):
    models = results[accident_model_comparison].result()
    assert set(models.model_name) == set(severity_model.CANDIDATES)
    assert_fold_metrics_consistent(models, TrafficMart.over(spark, folder).outputs())


def test_best_readmission_model_is_saved_and_meets_baseline_auc(spark, folder, results):
    risk_scores = results[readmission_risk_scoring].result()
    warehouse = HospitalMart.over(spark, folder).outputs()
    scored_pdf = risk_scores.merge(warehouse.table("readmission_features").toPandas())
    held_out = scored_pdf.query("data_split == 'test'")
    auc = pairwise_auc(held_out.readmitted, held_out.risk_score)
    features = readmission_model.FEATURES
    assert (
        auc
        >= reference_auc(scored_pdf, features.numbers, features.texts, "readmitted")
        - 0.03
    )
    auc_by_model = (
        warehouse.table("readmission_model_metrics")
        .toPandas()
        .set_index("model_name")
        .roc_auc
    )
    assert set(auc_by_model.index) == set(
        readmission_model.CANDIDATES
    ) and auc == pytest.approx(auc_by_model.max())
    assert set(risk_scores.model_name) == {
        auc_by_model.idxmax(),
        Classifier.load(warehouse, readmission_model.MODEL).name,
    }
