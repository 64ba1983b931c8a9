"""Histogram-based training of random forests and gradient-boosted trees on large datasets.

For every row, Spark's estimators cache one value per one-hot feature and two per tree, and scan them all in every
pass. Here a row is cached as one bin index per input column, and its sample counts are regenerated from a seed.
Trees grow one level per pass: each task builds histograms per leaf and bin, Spark aggregates them, and the totals
determine the splits.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched
from operator import add, itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame

from starloom.ml.trees import NO_SPLIT, Binning, LeafRouter, TreeEnsemble
from starloom.runtime import get_shared_dir, register_pickle_by_value

register_pickle_by_value(__name__)

# Rows are processed in blocks sized to fit the CPU cache.
BLOCK_ROWS = 30_000
# Number of blocks a random forest task holds at a time.
BLOCKS_AT_ONCE = 12
# Maximum number of bin combinations for columns that share a joint histogram.
JOINT_BINS = 2048
# Blocks are read in every pass, so they stay uncompressed while they fit in memory.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
ROUNDS_PER_CHECKPOINT = 20
# Per-row gains below this threshold are floating-point noise.
MIN_GAIN = 1e-15

_SHARED_SETTINGS = {
    "labelCol",
    "featuresCol",
    "seed",
    "cacheNodeIds",
    "maxDepth",
    "maxBins",
    "minInstancesPerNode",
}
_SAMPLING_SETTINGS = {"subsamplingRate", "featureSubsetStrategy"}
_OWN_SETTINGS = {
    RandomForestClassifier: {"numTrees", "bootstrap"},
    GBTClassifier: {"maxIter", "stepSize"},
}
# Trees are stored as complete binary trees, so their size doubles with every level.
_MAX_DEPTH = 12


def can_fit(estimator: Estimator, class_weight_col: str) -> bool:
    """Return whether `fit` supports all params set on the estimator. A forest may be weighted by `class_weight_col`."""
    if type(estimator) not in _OWN_SETTINGS or estimator.getMaxDepth() > _MAX_DEPTH:
        return False
    explicit_params = {
        param.name for param in estimator.params if estimator.isSet(param)
    }
    if isinstance(estimator, RandomForestClassifier) and "weightCol" in explicit_params:
        explicit_params -= (
            {"weightCol"} if estimator.getWeightCol() == class_weight_col else set()
        )
    supported_params = (
        _SHARED_SETTINGS | _SAMPLING_SETTINGS | _OWN_SETTINGS[type(estimator)]
    )
    return estimator.getMaxDepth() > 0 and explicit_params <= supported_params


def _features_per_node(estimator: Estimator, slots: int) -> int:
    strategy = estimator.getFeatureSubsetStrategy().lower()
    if strategy == "auto":
        is_forest = (
            isinstance(estimator, RandomForestClassifier)
            and estimator.getNumTrees() > 1
        )
        strategy = "sqrt" if is_forest else "all"
    subset_sizes = {
        "all": slots,
        "sqrt": math.sqrt(slots),
        "log2": max(1, math.log2(slots)),
        "onethird": slots / 3,
    }
    if strategy in subset_sizes:
        return math.ceil(subset_sizes[strategy])
    return (
        min(int(strategy), slots)
        if strategy.isdigit()
        else math.ceil(float(strategy) * slots)
    )


@dataclass(frozen=True)
class _TrainingContext:
    """Feature metadata and hyperparameters shared by all trees in an ensemble."""

    slots: np.ndarray
    widths: Sequence[int]
    slots_per_node: int
    min_rows: int
    depth: int
    seed: int
    draws: Sequence[float]

    @property
    def starts(self) -> np.ndarray:
        """Each column's offset into the concatenated bins of all columns, followed by the total bin count."""
        return np.cumsum([0, *self.widths])

    def times_drawn(self, block: SimpleNamespace, number: int) -> np.ndarray:
        """Return how many times each row of the block is sampled for the tree with index `number`."""
        rng = np.random.default_rng([self.seed, 0, number, *block.place])
        uniform = rng.random(len(block.labels), np.float32)
        sample_counts = np.zeros(len(block.labels), np.uint8)
        for cumulative_prob in self.draws:
            sample_counts += (uniform >= cumulative_prob).view(np.uint8)
        return sample_counts

    def offered(self, tree: SimpleNamespace) -> np.ndarray:
        """Return the random subset of feature slots that each leaf of the tree may split on."""
        rng = np.random.default_rng([self.seed, 1, tree.number, len(tree.rows)])
        order = rng.random((len(tree.rows), self.slots.shape[1])).argpartition(
            self.slots_per_node - 1
        )
        return np.sort(order[:, : self.slots_per_node])

    def root(self, number: int) -> SimpleNamespace:
        """Create a single-leaf tree. `rows` is 0 for leaves that cannot be split further; `gains` is per feature slot."""
        splits = np.zeros((3, 1), np.int32)
        gains = np.zeros(self.slots.shape[1])
        return SimpleNamespace(
            number=number, cuts=splits, values=np.zeros(1), rows=np.ones(1), gains=gains
        )

    def deepened(
        self,
        tree: SimpleNamespace,
        left_stats: np.ndarray,
        leaf_stats: np.ndarray,
        slots: np.ndarray,
        split_offsets: np.ndarray,
    ) -> SimpleNamespace:
        """Grow the tree one level by maximising variance reduction, which is equivalent to Gini gain for 0/1 targets.

        `leaf_stats` holds the row count, total weight and weighted target sum per leaf. `left_stats` holds the same
        statistics for the left child of each leaf and candidate split.
        """

        def weighted_mean(stats: np.ndarray) -> np.ndarray:
            return np.divide(
                stats[2], stats[1], out=np.zeros(stats.shape[1:]), where=stats[0] > 0
            )

        right_stats = leaf_stats[..., None] - left_stats
        scaled_gains = (
            left_stats[1]
            * right_stats[1]
            * (weighted_mean(left_stats) - weighted_mean(right_stats)) ** 2
        )
        scaled_gains[np.minimum(left_stats[0], right_stats[0]) < self.min_rows] = 0
        leaf_ids = np.arange(len(tree.rows))
        best_split = scaled_gains.argmax(axis=1)
        is_splittable = tree.rows > 0
        should_split = is_splittable & (
            scaled_gains[leaf_ids, best_split] > MIN_GAIN * leaf_stats[1] ** 2
        )
        best_slot, best_offset = (
            np.broadcast_to(arr, scaled_gains.shape)[leaf_ids, best_split]
            for arr in (slots, split_offsets)
        )
        splits = np.array(
            [*self.slots[:2, best_slot], np.where(should_split, best_offset, NO_SPLIT)],
            np.int32,
        )
        child_stats = np.stack(
            [left_stats[:, leaf_ids, best_split], right_stats[:, leaf_ids, best_split]],
            axis=-1,
        )
        gains = np.bincount(
            best_slot[should_split],
            scaled_gains[leaf_ids, best_split][should_split]
            / leaf_stats[1, should_split],
            len(tree.gains),
        )
        return SimpleNamespace(
            number=tree.number,
            cuts=np.hstack([tree.cuts, splits]),
            values=np.where(
                should_split[:, None],
                weighted_mean(child_stats),
                np.where(is_splittable, weighted_mean(leaf_stats), tree.values)[
                    :, None
                ],
            ).ravel(),
            rows=np.where(should_split[:, None], child_stats[0], 0).ravel(),
            gains=tree.gains + gains,
        )


def _sample_count_cdf(subsampling_rate: float, with_replacement: bool) -> list[float]:
    """Return the CDF of the number of times a row is sampled: Poisson with replacement, Bernoulli without."""
    poisson_pmf = [
        math.exp(-subsampling_rate) * subsampling_rate**k / math.factorial(k)
        for k in range(10)
    ]
    return (
        np.cumsum(poisson_pmf).tolist() if with_replacement else [1 - subsampling_rate]
    )


def _build_binned_blocks(rows: DataFrame, label: str, binning: Binning) -> RDD:
    """Pack rows into blocks of `bins` and `labels`. A block's `place` (partition ID, block index) seeds its sampling."""

    def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= BLOCK_ROWS:
                yield pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, table in enumerate(coalesce_batches(batches)):
            labels, *columns = (column.to_numpy() for column in table.columns)
            block_id = TaskContext.get().partitionId(), block_idx
            block = SimpleNamespace(
                place=block_id,
                bins=binning.apply(columns),
                labels=labels.astype(np.int8),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return (
        rows.select(label, *binning.columns)
        .mapInArrow(serialize_blocks, "block binary")
        .rdd.map(lambda row: pickle.loads(row[0]))
    )


def _valid_split_mask(
    growth: _TrainingContext, tree: SimpleNamespace, feature_subsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the valid splits of splittable leaves, indexed by leaf, candidate feature and split offset."""
    split_counts = growth.slots[2]
    return (
        np.arange(split_counts.max() + 1)
        < (split_counts[feature_subsets] * (tree.rows > 0)[:, None])[..., None]
    )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be in bounds. Skipping the bounds check halves the run time."""
    return values.take(indices, mode="wrap")


def _compute_tree_counts(
    growth: _TrainingContext,
    tree: SimpleNamespace,
    router: LeafRouter,
    blocks: list[SimpleNamespace],
) -> np.ndarray:
    """Count sampled rows per class: first the total for each leaf, then the left child of each valid split.

    A row is counted once per candidate column of its leaf, however many of that column's categories are candidates.
    """
    feature_subsets = growth.offered(tree)
    column_offsets = growth.starts
    valid_splits = _valid_split_mask(growth, tree, feature_subsets)
    leaf_ids = np.arange(len(tree.rows))
    columns, first_bins = growth.slots[:2, feature_subsets]
    is_candidate = np.zeros((len(leaf_ids), len(growth.widths)), bool)
    is_candidate[leaf_ids[:, None], columns] = (tree.rows > 0)[:, None]
    columns_per_leaf = is_candidate.sum(axis=1)
    column_order = np.argsort(~is_candidate, axis=1, kind="stable").T
    # The first entry for each leaf and class stays zero so that cumulative sums start from 0.
    counts = np.zeros((len(leaf_ids), 2, 1 + column_offsets[-1]), np.int32)
    for block in blocks:
        block_size = len(block.labels)
        sample_counts = growth.times_drawn(block, tree.number)
        row_idx, active_count = np.flatnonzero(sample_counts > 0), tree.rows.sum()
        leaf_idx = _take_unchecked(
            router.leaves(tree.number, block.sides, block_size), row_idx
        ).astype(np.intp)
        increments, base_offsets = (
            _take_unchecked(sample_counts, row_idx).astype(counts.dtype),
            (2 * leaf_idx + _take_unchecked(block.labels, row_idx)) * counts.shape[2],
        )
        for step in range(columns_per_leaf.max()):
            # Leaves with no candidate columns left write to unused bins until filtering out their rows is cheaper.
            if (
                remaining_count := tree.rows[columns_per_leaf > step].sum()
            ) < active_count / 2:
                active_idx, active_count = (
                    np.flatnonzero(_take_unchecked(columns_per_leaf > step, leaf_idx)),
                    remaining_count,
                )
                row_idx, leaf_idx, increments, base_offsets = (
                    _take_unchecked(arr, active_idx)
                    for arr in (row_idx, leaf_idx, increments, base_offsets)
                )
            flat_idx = _take_unchecked(column_order[step] * block_size, leaf_idx)
            flat_idx += row_idx
            np.add.at(
                counts.ravel()[1:],
                np.add(
                    base_offsets, _take_unchecked(block.cells, flat_idx), out=flat_idx
                ),
                increments,
            )
    cumulative = counts.cumsum(axis=2, out=counts).transpose(1, 0, 2)
    leaf_idx, subset_idx, split_offsets = np.nonzero(valid_splits)
    start_bins = (column_offsets[columns] + first_bins)[leaf_idx, subset_idx]
    leaf_totals = (
        cumulative[:, leaf_ids, column_offsets[column_order[0] + 1]]
        - cumulative[:, leaf_ids, column_offsets[column_order[0]]]
    )
    return np.hstack(
        [
            leaf_totals,
            cumulative[:, leaf_idx, start_bins + split_offsets + 1]
            - cumulative[:, leaf_idx, start_bins],
        ]
    )


def _compute_class_counts(
    growth: _TrainingContext, trees: Broadcast, blocks: Iterable[SimpleNamespace]
) -> Iterator[tuple]:
    """Yield (tree index, class counts) for each batch of blocks. `cells` holds bin indices across all columns."""
    router = LeafRouter([tree.cuts for tree in trees.value])
    column_offsets = growth.starts.astype(np.min_scalar_type(growth.starts[-1]))[
        :-1, None
    ]
    for batch in batched(blocks, BLOCKS_AT_ONCE):
        prepared_blocks = [
            SimpleNamespace(
                **vars(block),
                sides=router.sides(block.bins),
                cells=block.bins + column_offsets,
            )
            for block in batch
        ]
        for tree in trees.value:
            yield tree.number, _compute_tree_counts(
                growth, tree, router, prepared_blocks
            )


def _split_by_class_counts(
    growth: _TrainingContext, trees: Broadcast, weights: np.ndarray, counted: tuple
) -> SimpleNamespace:
    tree_idx, counts = counted
    tree = trees.value[tree_idx]
    feature_subsets = growth.offered(tree)
    valid_splits = _valid_split_mask(growth, tree, feature_subsets)
    leaf_count, features_per_leaf, width = valid_splits.shape
    stats = np.array(
        [
            counts.sum(axis=0),
            (weights[:, None] * counts).sum(axis=0),
            weights[1] * counts[1],
        ]
    )
    left_stats = np.zeros((3, leaf_count, features_per_leaf * width))
    left_stats[:, valid_splits.reshape(leaf_count, -1)] = stats[:, leaf_count:]
    split_offsets = np.tile(np.arange(width), features_per_leaf)
    return growth.deepened(
        tree,
        left_stats,
        stats[:, :leaf_count],
        feature_subsets.repeat(width, axis=1),
        split_offsets,
    )


def _fit_random_forest(
    blocks: RDD, growth: _TrainingContext, size: int, weights: np.ndarray
) -> list[SimpleNamespace]:
    """Grow all trees together, level by level. Leaf values sum across trees to the mean positive-class probability."""
    trees = [growth.root(tree_idx) for tree_idx in range(size)]
    blocks.persist(BLOCK_STORAGE)
    for _ in range(growth.depth):
        broadcast_trees = blocks.context.broadcast(trees)
        partial_counts = blocks.mapPartitions(
            partial(_compute_class_counts, growth, broadcast_trees)
        )
        total_counts = partial_counts.reduceByKey(
            partial(np.add, dtype=np.int64), min(size, blocks.getNumPartitions())
        )
        updated_trees = total_counts.map(
            partial(_split_by_class_counts, growth, broadcast_trees, weights)
        ).collect()
        trees = sorted(updated_trees, key=lambda tree: tree.number)
        broadcast_trees.destroy()
    blocks.unpersist()
    for tree in trees:
        tree.values, tree.gains = tree.values / size, _normalize_gains(tree.gains)
    return trees


def _bundle_features(widths: Sequence[int]) -> list[dict[int, int]]:
    """Group columns into `{column: bin count}` bundles with at most `JOINT_BINS` bin combinations or a single column."""
    bundles = []
    for column, width in sorted(enumerate(widths), key=itemgetter(1), reverse=True):
        if eligible_bundles := [
            bundle
            for bundle in bundles
            if math.prod(bundle.values()) * width <= JOINT_BINS
        ]:
            eligible_bundles[0][column] = width
        else:
            bundles.append({column: width})
    return bundles


def _compute_residual_histograms(
    growth: _TrainingContext,
    tree: SimpleNamespace,
    wanted: np.ndarray,
    blocks: Iterable[SimpleNamespace],
) -> Iterator[np.ndarray]:
    """Yield the sampled row count and residual sum per column and bin, for the `wanted` leaf of each sibling pair."""
    num_pairs = (len(wanted) + 1) // 2
    bundles = _bundle_features(growth.widths)
    router = LeafRouter([tree.cuts])
    # Pack the count and sum into one complex number so that a single scatter-add updates both for a whole bundle.
    histograms = [
        np.zeros(num_pairs * math.prod(bundle.values()), complex) for bundle in bundles
    ]
    for block in blocks:
        leaf_idx = router.leaves(0, router.sides(block.bins), len(block.labels))
        row_idx = np.flatnonzero(_take_unchecked(wanted, leaf_idx) & block.drawn)
        pair_idx = leaf_idx >> 1
        increments = np.ones(len(row_idx), complex)
        # Negative gradient of the log loss, where margins are half the log-odds.
        increments.imag = 2 * (
            2 * _take_unchecked(block.labels, row_idx)
            - 1
            - np.tanh(_take_unchecked(block.margins, row_idx))
        )
        for histogram, bundle in zip(histograms, bundles):
            flat_idx = pair_idx.astype(np.min_scalar_type(len(histogram)))
            for column, width in bundle.items():
                flat_idx *= width
                flat_idx += block.bins[column]
            np.add.at(histogram, _take_unchecked(flat_idx, row_idx), increments)
    marginals = {}
    for histogram, bundle in zip(histograms, bundles):
        for column, width in bundle.items():
            joint = histogram.reshape(num_pairs, width, -1)
            marginals[column], histogram = joint.sum(axis=2), joint.sum(axis=1)
    yield np.hstack([marginals[column] for column in sorted(marginals)])


def _fit_residual_tree(
    blocks: RDD, growth: _TrainingContext, number: int
) -> SimpleNamespace:
    """Fit a tree to the residuals. Only the smaller sibling is aggregated; histogram subtraction gives the other."""
    columns, first_bins, split_counts = growth.slots
    slots = np.repeat(np.arange(len(columns)), split_counts.clip(1))
    split_offsets = np.arange(len(slots)) - np.searchsorted(slots, slots)
    start_bins = (growth.starts[columns] + first_bins)[slots]
    tree, histograms = growth.root(number), 0
    while len(tree.rows) < 2 ** growth.depth and tree.rows.any():
        leaf_ids = np.arange(len(tree.rows))
        is_smaller = (
            leaf_ids % 2
            == tree.rows.reshape((len(leaf_ids) + 1) // 2, -1).argmin(axis=1)[
                leaf_ids // 2
            ]
        )
        smaller_histograms = blocks.mapPartitions(
            partial(
                _compute_residual_histograms, growth, tree, is_smaller & (tree.rows > 0)
            )
        ).reduce(add)
        histograms = np.where(
            is_smaller[:, None],
            smaller_histograms[leaf_ids // 2],
            (histograms - smaller_histograms)[leaf_ids // 2],
        )
        cumulative = np.pad(histograms, ((0, 0), (1, 0))).cumsum(axis=1)
        is_candidate = np.zeros((len(leaf_ids), len(columns)), bool)
        is_candidate[leaf_ids[:, None], growth.offered(tree)] = True
        left_stats = (
            cumulative[:, start_bins + split_offsets + 1] - cumulative[:, start_bins]
        ) * is_candidate[:, slots]
        left_stats, leaf_stats = (
            np.array([packed.real, packed.real, packed.imag])
            for packed in (left_stats, cumulative[:, growth.widths[0]])
        )
        tree = growth.deepened(tree, left_stats, leaf_stats, slots, split_offsets)
    return tree


def _prepare_next_round(
    growth: _TrainingContext, last: SimpleNamespace | None, block: SimpleNamespace
) -> SimpleNamespace:
    """Return the block with the previous tree's predictions added to `margins` and the next sample mask in `drawn`."""
    margins = np.zeros(len(block.labels))
    if last:
        leaf_idx = last.router.leaves(
            0, last.router.sides(block.bins), len(block.labels)
        )
        margins = block.margins + _take_unchecked(last.values, leaf_idx)
    is_sampled = growth.times_drawn(block, last.number + 1 if last else 0) > 0
    return SimpleNamespace(**vars(block) | {"margins": margins, "drawn": is_sampled})


def _fit_boosted_trees(
    blocks: RDD, growth: _TrainingContext, num_rounds: int, learning_rate: float
) -> list[SimpleNamespace]:
    """Fit gradient-boosted trees sequentially. Leaf values sum across trees to the positive-class log-odds."""
    trees = []
    for tree_idx in range(num_rounds):
        previous_blocks = blocks
        blocks = blocks.map(
            partial(_prepare_next_round, growth, trees[-1] if trees else None)
        )
        blocks.persist(BLOCK_STORAGE)
        if tree_idx % ROUNDS_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        tree = _fit_residual_tree(blocks, growth, tree_idx)
        # As in `GBTClassifier`, the first tree predicts the label encoded as -1 or 1, which is half the first residual.
        tree.values, tree.gains = (
            (tree.values * learning_rate, tree.gains)
            if trees
            else (tree.values / 2, tree.gains / 4)
        )
        tree.router = LeafRouter([tree.cuts])
        trees.append(tree)
        previous_blocks.unpersist()
    blocks.unpersist()
    return [
        SimpleNamespace(**vars(tree) | {"values": 2 * tree.values}) for tree in trees
    ]


def _normalize_gains(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1)


def fit(
    estimator: Estimator,
    rows: DataFrame,
    binning: Binning,
    class_weights: Mapping[int, float],
) -> TreeEnsemble:
    """Fit a tree ensemble on all rows using the estimator's params. See `can_fit` for supported estimators.

    `class_weights` are applied only if the estimator has `weightCol` set.
    """
    get_shared_dir(rows.sparkSession)
    is_forest = isinstance(estimator, RandomForestClassifier)
    blocks = _build_binned_blocks(rows, estimator.getLabelCol(), binning)
    slots = binning.slots()
    context = _TrainingContext(
        slots=slots,
        widths=binning.widths,
        slots_per_node=_features_per_node(estimator, slots.shape[1]),
        min_rows=estimator.getMinInstancesPerNode(),
        depth=estimator.getMaxDepth(),
        seed=estimator.getSeed() % 2**32,
        draws=_sample_count_cdf(
            estimator.getSubsamplingRate(), is_forest and estimator.getBootstrap()
        ),
    )
    if is_forest:
        weights = class_weights if estimator.isSet("weightCol") else {}
        trees = _fit_random_forest(
            blocks,
            context,
            estimator.getNumTrees(),
            np.array([weights.get(0, 1.0), weights.get(1, 1.0)]),
        )
    else:
        trees = _fit_boosted_trees(
            blocks, context, estimator.getMaxIter(), estimator.getStepSize()
        )
    return TreeEnsemble(
        binning=asdict(binning),
        trees=[(tree.cuts.tolist(), tree.values.tolist()) for tree in trees],
        logistic=not is_forest,
        importances=_normalize_gains(sum(tree.gains for tree in trees)).tolist(),
    )
