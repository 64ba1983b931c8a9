"""Binary classification metrics: confusion matrix, precision, recall, F1, accuracy and ROC-AUC."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import ratio, total
from starloom.operators.columns import create_literal_df
from starloom.operators.ordering import with_running_totals

CLASS_REPORT_SCHEMA = """
    report_row string, precision_score double, recall_score double, f1_score double, support bigint,
    accuracy double, roc_auc double
"""
# The cells of the confusion matrix as (true class, predicted class).
OUTCOMES = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


class ClassMetrics(NamedTuple):
    """Precision, recall, F1 and support for one class. Undefined metrics are 0."""

    precision: float
    recall: float
    f1: float
    support: int

    @classmethod
    def of(cls, tp: int, fp: int, fn: int) -> ClassMetrics:
        """Compute the metrics from true positive, false positive and false negative counts."""
        f1 = _safe_divide(2 * tp, 2 * tp + fp + fn)
        return cls(_safe_divide(tp, tp + fp), _safe_divide(tp, tp + fn), f1, tp + fn)


@dataclass(frozen=True)
class Evaluation:
    """Confusion matrix counts, plus the ROC-AUC if it was computed and both classes are present."""

    true_positives: int
    false_positives: int
    false_negatives: int
    true_negatives: int
    roc_auc: float | None = None

    @property
    def positive(self) -> ClassMetrics:
        """Metrics for the positive class (1)."""
        return ClassMetrics.of(
            self.true_positives, self.false_positives, self.false_negatives
        )

    @property
    def negative(self) -> ClassMetrics:
        """Metrics for the negative class (0)."""
        return ClassMetrics.of(
            self.true_negatives, self.false_negatives, self.false_positives
        )

    @property
    def accuracy(self) -> float:
        """The fraction of correct predictions."""
        return _safe_divide(
            self.true_positives + self.true_negatives,
            self.positive.support + self.negative.support,
        )

    def class_report(self, spark: SparkSession) -> DataFrame:
        """Build a classification report with one row per class, plus macro and support-weighted averages."""
        negative, positive = self.negative, self.positive

        def mean(negative_weight: int, positive_weight: int) -> ClassMetrics:
            weighted = (
                a * negative_weight + b * positive_weight
                for a, b in zip(negative[:3], positive[:3])
            )
            scores = (
                _safe_divide(score, negative_weight + positive_weight)
                for score in weighted
            )
            return ClassMetrics(*scores, negative.support + positive.support)

        metrics = {
            "0": negative,
            "1": positive,
            "macro": mean(1, 1),
            "weighted": mean(negative.support, positive.support),
        }
        rows = [
            (name, *scores, self.accuracy, self.roc_auc)
            for name, scores in metrics.items()
        ]
        return create_literal_df(spark, rows, CLASS_REPORT_SCHEMA)


def _outcome_counts(actual: Column, predicted: Column) -> list[Column]:
    return [
        F.count_if((actual == a) & (predicted == p)).alias(name)
        for name, (a, p) in OUTCOMES.items()
    ]


def compute_confusion_matrix(
    df: DataFrame, actual: Column, predicted: Column
) -> Evaluation:
    """Compute the confusion matrix for binary (0/1) labels and predictions."""
    return Evaluation(*df.agg(*_outcome_counts(actual, predicted)).first())


def evaluate(
    df: DataFrame, actual: Column, predicted: Column, score: Column
) -> Evaluation:
    """Compute the confusion matrix and the exact ROC-AUC.

    ROC-AUC is the probability that a positive scores higher than a negative, with ties counting as half. To avoid
    a pairwise comparison, rows are counted per score and a running total gives the negatives below each score.
    """
    counts_by_score = df.groupBy(score.alias("score")).agg(
        *_outcome_counts(actual, predicted)
    )
    positives = F.expr("true_positives + false_negatives")
    negatives = F.expr("false_positives + true_negatives")
    cumulative_df = with_running_totals(
        counts_by_score, ["score"], {"negatives_so_far": negatives}
    )
    u_statistic = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    roc_auc = ratio(u_statistic, F.sum(positives).cast("double") * F.sum(negatives))
    return Evaluation(
        *cumulative_df.agg(*(total(name) for name in OUTCOMES), roc_auc).first()
    )
