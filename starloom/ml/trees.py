"""Decision trees over binned features, and a Transformer that scores rows with a tree ensemble.

Each tree is a perfect binary tree: node 1 is the root, and node n has children 2n and 2n + 1. Its splits array holds
each node's column index, first bin and span. A row goes left if `first_bin <= bin <= first_bin + span`, which covers
both numeric threshold splits and categorical equality splits. An unsplit node spans all bins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Bin indices are unsigned, so this span wraps around to the maximum value.
NO_SPLIT = -1
# A numeric column is summarised by its minimum, its maximum and the midpoints of this many equal-frequency intervals.
NUM_QUANTILES = 1024
_QUANTILES = (0, *((i + 0.5) / NUM_QUANTILES for i in range(NUM_QUANTILES)), 1)


def _compute_bin_edges(quantiles: Sequence[float], max_bins: int) -> list[float]:
    """Compute approximately equal-frequency bin edges as midpoints between distinct values.

    When a frequent value would produce duplicate edges, the extra edges shift to the following values.
    """
    values, counts = np.unique(quantiles, return_counts=True)
    edge_indices = np.arange(min(len(values), max_bins) - 1)
    if len(values) > max_bins:
        targets = (
            np.searchsorted(
                counts.cumsum() - counts / 2,
                1 + (edge_indices + 1) * NUM_QUANTILES / max_bins,
            )
            - 1
        )
        edge_indices = edge_indices + np.maximum.accumulate(
            targets.clip(0) - edge_indices
        )
        edge_indices = edge_indices[edge_indices < len(values) - 1]
    return (values[edge_indices] / 2 + values[edge_indices + 1] / 2).tolist()


@dataclass(frozen=True)
class Binning:
    """Bin edges for each numeric column and the cardinality of each indexed categorical column.

    Slots follow the feature vector layout: one per numeric column, then one per category.
    """

    edges: Mapping[str, Sequence[float]]
    labels: Mapping[str, int]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        cardinalities: Mapping[str, int],
        max_bins: int,
    ) -> Binning:
        """Fit bin edges from approximate quantiles over all rows."""
        fractions = F.split(F.lit(",".join(map(str, _QUANTILES))), ",").cast(
            "array<double>"
        )
        aggregates = [
            F.percentile_approx(F.col(name).cast("double"), fractions).alias(name)
            for name in numeric_cols
        ]
        quantiles = df.select(*aggregates).first()
        return cls(
            {
                name: _compute_bin_edges(quantiles[name] or [0.0], max_bins)
                for name in numeric_cols
            },
            dict(cardinalities),
        )

    @property
    def columns(self) -> list[str]:
        """The input column names, numeric columns first."""
        return [*self.edges, *self.labels]

    @property
    def widths(self) -> list[int]:
        """The number of bins per column. A categorical column's last bin is reserved for unseen categories."""
        return [
            *(len(edges) + 1 for edges in self.edges.values()),
            *(size + 1 for size in self.labels.values()),
        ]

    def slots(self) -> np.ndarray:
        """Return a three-row array of each slot's column index, first bin and number of candidate splits."""
        numeric = [
            (column, 0, len(edges)) for column, edges in enumerate(self.edges.values())
        ]
        categorical = enumerate(self.labels.values(), len(numeric))
        return np.array(
            numeric
            + [
                (column, code, 1)
                for column, size in categorical
                for code in range(size)
            ],
            np.intp,
        ).T

    def apply(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Convert values to bin indices, with one array row per input column, using the smallest dtype that fits."""
        numeric_bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges.values(), columns)
        ]
        return np.array([*numeric_bins, *columns[len(numeric_bins) :]]).astype(
            np.min_scalar_type(max(self.widths))
        )


class LeafRouter:
    """Routes rows to tree leaves. Each distinct split is evaluated once, even if several nodes or trees share it."""

    def __init__(self, trees: Sequence[np.ndarray]):
        self._cuts, split_ids = np.unique(np.hstack(trees), axis=1, return_inverse=True)
        self._nodes = np.split(
            split_ids.ravel(),
            np.cumsum([splits.shape[1] for splits in trees[:-1]], dtype=np.intp),
        )

    def sides(self, bins: np.ndarray) -> np.ndarray:
        """Return a packed bitmask for each distinct split, with a bit set for every row that goes right."""
        splits = zip(self._cuts[0], *self._cuts[1:].astype(bins.dtype))
        return np.array(
            [
                np.packbits(bins[column] - first_bin > span)
                for column, first_bin, span in splits
            ]
        )

    def leaves(
        self, tree_index: int, split_masks: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Return each row's leaf index in the given tree, numbered from left to right."""
        nodes = self._nodes[tree_index]
        leaf_indices = np.zeros(row_count, np.uint16)
        node_masks = right_masks = np.full((1, split_masks.shape[1]), 255, np.uint8)
        for level in range(len(nodes).bit_length() - 1):
            if level:
                node_masks = np.stack(
                    [node_masks ^ right_masks, right_masks], axis=1
                ).reshape(2**level, split_masks.shape[1])
            right_masks = split_masks.take(nodes[2**level : 2 ** (level + 1)], axis=0)
            right_masks &= node_masks
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(
                np.bitwise_or.reduce(right_masks), count=row_count
            )
        return leaf_indices


class TreeEnsemble(
    Transformer,
    HasProbabilityCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Tree ensemble model that adds probability and prediction columns, like Spark ML's classification models."""

    binning = Param(
        Params._dummy(),
        "binning",
        "the edges and label counts by which columns are binned",
    )
    trees = Param(Params._dummy(), "trees", "each tree's cuts and leaf values")
    logistic = Param(
        Params._dummy(),
        "logistic",
        "whether leaf values add up to log-odds rather than a probability",
    )
    importances = Param(
        Params._dummy(), "importances", "each slot's share of the impurity reduction"
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def setProbabilityCol(self, name: str) -> TreeEnsemble:
        """Set the name of the class probability column."""
        return self._set(probabilityCol=name)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature slot's share of the total impurity reduction."""
        return DenseVector(self.getOrDefault("importances"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        binning = Binning(**self.getOrDefault("binning"))
        logistic = self.getOrDefault("logistic")
        router = LeafRouter(
            [np.array(splits, np.int32) for splits, _ in self.getOrDefault("trees")]
        )
        leaf_values = [np.array(values) for _, values in self.getOrDefault("trees")]

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            masks = router.sides(
                binning.apply([column.to_numpy() for column in columns])
            )
            score = sum(
                values.take(router.leaves(i, masks, len(columns[0])))
                for i, values in enumerate(leaf_values)
            )
            return pd.Series(
                (1 + np.tanh(score / 2)) / 2 if logistic else score.clip(0, 1)
            )

        positive_prob = probability(*binning.columns)
        return dataset.withColumns(
            {
                self.getProbabilityCol(): array_to_vector(
                    F.array(1 - positive_prob, positive_prob)
                ),
                self.getPredictionCol(): (positive_prob > 0.5).cast("double"),
            }
        )
