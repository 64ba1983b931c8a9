"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Two vectors are linked if their cosine similarity meets the threshold. Random projections initialise the k-NN graph.
Each iteration then evaluates every vector's neighbours of neighbours and keeps the nearest, doubling the capacity of
any neighbour list that fills with links. On convergence, recall is measured by brute force on an audit sample; if it
is too low, the search continues with new projections. If links are too rare to estimate recall from the sample, each
sampled vector also gets a decoy: a synthetic neighbour exactly at the threshold, the hardest link to find. The search
then continues until the projections have placed enough decoys in the same leaf as their source vectors.

A vector is crowded if its links fill a neighbour list of maximum capacity. Its links are counted exactly instead of
stored, so the pairs of a large cluster are never materialised. Crowded vectors within half the threshold angle of
their component's centroid form its core. By the triangle inequality they are all linked to each other, so those
comparisons are skipped. The remaining pairs are compared in tiles.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    run_start_mask,
    concat_ranges,
    rebatch_by_rows,
)
from starloom.llm.components import connected_components, local_star_edges
from starloom.llm.tiles import compare_in_tiles
from starloom.operators.joins import join_lookup, with_group_aggregates
from starloom.runtime import checkpoint

log = logging.getLogger(__name__)

_EDGE_SCHEMA = "id long, other long, cosine double"
_SIGNATURE_BITS = 64
# Prevents floating-point rounding from admitting borderline vectors to a core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    Attributes:
        neighbours: Initial capacity of a neighbour list.
        doublings: Maximum number of times that capacity can double.
        fan: Number of neighbours expanded per vector in each iteration.
        projections: Number of random projection signatures to sort by during initialisation.
        leaf_size: Number of consecutive sorted vectors compared pairwise during initialisation.
        settled: Convergence tolerance. Iteration stops when at most this fraction of the links is new.
        audited: Size of the audit sample used to measure recall.
        min_recall: Minimum acceptable recall.
        attempts: Maximum number of attempts. The search raises an error if recall is still below `min_recall`.
        block_size: Number of vectors per block in exact comparisons.
        seed: Random seed.
        least_linked: If the audit covers only part of the data and fewer than this many sampled vectors have a
            link, decoy recall must also reach `min_recall`.
    """

    neighbours: int = 6
    doublings: int = 2
    fan: int = 3
    projections: int = 10
    leaf_size: int = 256
    settled: float = 0.001
    audited: int = 2048
    min_recall: float = 0.98
    attempts: int = 20
    block_size: int = 2048
    seed: int = 42
    least_linked: int = 150

    @property
    def longest_list(self) -> int:
        """Maximum neighbour list capacity. A vector with at least this many links is crowded."""
        return self.neighbours << self.doublings


@dataclass(frozen=True)
class VectorSpace:
    """Dimensions and dtype for serialising vectors as raw bytes at their input precision."""

    dimensions: int
    precision: str

    @classmethod
    def of(cls, vectors: DataFrame) -> VectorSpace:
        """Infer the maximum dimensions and the precision from the `embedding` column."""
        is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
        return cls(
            vectors.agg(F.max(F.array_size("embedding"))).first()[0] or 1,
            "f4" if is_float32 else "f8",
        )

    def pack(self, embedding: Column) -> Column:
        """Serialise an embedding to zero-padded bytes, preserving nulls."""

        @F.arrow_udf("binary")
        def serialize(embeddings: pa.Array) -> pa.Array:
            offsets = np.arange(len(embeddings) + 1) * self.dimensions
            values = np.zeros(offsets[-1], self.precision)
            values[
                concat_ranges(
                    offsets[:-1], embeddings.value_lengths().fill_null(0).to_numpy()
                )
            ] = embeddings.flatten()
            return pc.if_else(
                embeddings.is_valid(), to_binary_array(values, offsets), None
            )

        return serialize(embedding)

    def unit_rows(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Deserialise packed vectors into a float64 matrix with L2-normalised rows."""
        matrix = (
            to_byte_buffer(vectors)[0]
            .view(self.precision)
            .reshape(-1, self.dimensions)
            .astype(np.float64)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    search: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Cluster `embedding`s by linking pairs whose double-precision cosine similarity is at least `threshold`.

    Identical embeddings are deduplicated before the search. Returns one row per vector with `vec_id`, `n_links`,
    `component_id` (the smallest id in its connected component) and `kept`.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, have no links. Shorter
    vectors are zero-padded. Rows with the same id are deduplicated to one deterministically chosen vector. Rows with
    a null id are returned unlinked and kept. Other columns are ignored. Empty input returns an empty result.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_embedding = F.when(
        is_finite & F.exists("embedding", lambda value: value != 0), F.col("embedding")
    )
    space = VectorSpace.of(vectors)
    packed_rows = checkpoint(
        vectors.select(
            F.col("vec_id").cast("long"), space.pack(valid_embedding).alias("vector")
        )
    )
    rows_with_id = (
        packed_rows.filter(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    null_id_rows = packed_rows.filter(F.col("vec_id").isNull()).select("vec_id")
    points = checkpoint(
        rows_with_id.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )

    roots, degrees = _NeighbourSearch(points, space, threshold, search).run()
    clustered_points = points.join(degrees, "id", "left").join(roots, "id", "left")
    all_rows = rows_with_id.join(clustered_points, "vector", "left").unionByName(
        null_id_rows, allowMissingColumns=True
    )
    component_id = F.coalesce("root", "id", "vec_id")
    return all_rows.select(
        "vec_id",
        (F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """NN-descent over `points`: distinct packed `vector`s, each with an `id` and a row count in `copies`."""

    points: DataFrame
    space: VectorSpace
    threshold: float
    settings: NNDescentConfig

    def run(self) -> tuple[DataFrame, DataFrame]:
        """Return the component `root` of each linked non-root point, and each linked point's degree in rows (`linked`)."""
        shuffled = self.points.orderBy(
            F.xxhash64("id", F.lit(self.settings.seed)), "id"
        )
        audit_sample = shuffled.limit(self.settings.audited).toArrow()
        true_degrees = self._audited_degrees(audit_sample)
        iterations = count()
        component_edges = []
        graph = None
        needs_decoys = (
            len(true_degrees) < self.settings.least_linked
            and len(audit_sample) < self.points.count()
        )
        entries = self.points.select("id", "vector", F.lit(False).alias("is_decoy"))
        found_decoys = set()
        if needs_decoys:
            entries = entries.union(self._decoys(audit_sample))
        for attempt in range(self.settings.attempts):
            edges = checkpoint(
                _random_projection_edges(
                    entries, self.space, self.threshold, self.settings, attempt
                )
            )
            candidates = edges.filter(F.col("id") != F.col("other"))
            component_edges.append(candidates.filter(F.col("cosine").isNull()))
            graph = self._merge(graph or candidates.limit(0), candidates.dropna())
            while True:
                candidates = checkpoint(
                    self._measure(
                        self._neighbours_of_neighbours(graph, next(iterations))
                    )
                )
                component_edges.append(candidates.filter(self._is_link))
                graph = self._merge(graph, candidates)
                num_links, num_new_links = (
                    graph.filter(self._is_link)
                    .agg(F.count("*"), F.count_if("is_new"))
                    .first()
                )
                if num_new_links <= self.settings.settled * num_links:
                    break
            roots = connected_components(
                reduce(DataFrame.union, component_edges).drop("cosine")
            ).toDF("id", "root")
            degrees = checkpoint(self._degrees(graph, roots))
            recall = _recall(degrees, true_degrees)
            formatted_recall = "unmeasured" if recall is None else f"{recall:.4f}"
            log.info(
                "Audited recall after attempt %d: %s", attempt + 1, formatted_recall
            )
            if needs_decoys:
                found_decoys.update(
                    edges.filter(F.col("id") == F.col("other")).select("id").collect()
                )
                log.info(
                    "Decoys found after attempt %d: %d of %d",
                    attempt + 1,
                    len(found_decoys),
                    len(audit_sample),
                )
                recall = min(
                    estimate
                    for estimate in (recall, len(found_decoys) / len(audit_sample))
                    if estimate is not None
                )
            # Recall is None only if the audit compared all pairs and found no links.
            if recall is None or recall >= self.settings.min_recall:
                return roots, degrees
        raise RuntimeError(
            f"Recall is only {recall:.3f} after {attempt + 1} attempts; use more projections."
        )

    @property
    def _is_link(self) -> Column:
        return F.col("cosine") >= self.threshold

    def _merge(self, graph: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge candidate edges into the graph in both directions.

        Each neighbour list is truncated to the smallest capacity that exceeds its link count, up to the maximum.
        """
        reversed_edge = F.struct(F.col("other").alias("id"), F.col("id").alias("other"))
        symmetric_edges = candidates.select(
            F.inline(F.array(F.struct("id", "other"), reversed_edge)),
            "cosine",
            F.lit(True),
        )
        edges = graph.select(
            "id", "other", "cosine", F.lit(False).alias("is_new")
        ).union(symmetric_edges)
        unique_edges = edges.groupBy("id", "other").agg(
            F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
        )

        min_capacity = self.settings.neighbours
        max_capacity = self.settings.longest_list
        rank_window = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
        ranked = unique_edges.withColumn(
            "rank", F.row_number().over(rank_window)
        ).filter(F.col("rank") <= max_capacity)
        with_link_counts = ranked.withColumn(
            "links", F.count_if(self._is_link).over(Window.partitionBy("id"))
        )
        capacity = min_capacity * F.pow(
            2, F.greatest(F.ceil(F.log2((F.col("links") + 1) / min_capacity)), F.lit(0))
        )
        pruned = with_link_counts.filter(F.col("rank") <= capacity).withColumn(
            "is_crowded", F.col("links") == max_capacity
        )
        return checkpoint(pruned.drop("links"))

    def _neighbours_of_neighbours(self, graph: DataFrame, iteration: int) -> DataFrame:
        """Generate two-hop candidate pairs that are not already neighbours.

        Each non-crowded vector expands up to `fan` neighbours, resampled every iteration from its links and, if it
        is new, its nearest neighbour.
        """
        is_expandable = ~F.col("is_crowded") & (
            self._is_link | ((F.col("rank") == 1) & F.col("is_new"))
        )
        hashed_neighbours = F.collect_list(
            F.when(
                is_expandable,
                F.struct(F.xxhash64("id", "other", F.lit(iteration)), "other"),
            )
        )
        sampled_neighbours = F.slice(
            F.sort_array(hashed_neighbours)["other"], 1, self.settings.fan
        ).alias("steps")
        adjacency = checkpoint(
            graph.groupBy("id").agg(
                F.collect_list("other").alias("known"), sampled_neighbours
            )
        )
        first_hop = adjacency.select("id", "known", F.explode("steps").alias("via"))
        second_hop = first_hop.join(
            adjacency.select(F.col("id").alias("via"), F.col("known").alias("offered")),
            "via",
        )
        new_candidates = F.array_except("offered", F.array_append("known", F.col("id")))
        return second_hop.select(
            "id", F.explode(new_candidates).alias("other")
        ).distinct()

    def _measure(self, pairs: DataFrame) -> DataFrame:
        unit_rows = self.space.unit_rows

        @F.arrow_udf("double")
        def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(np.einsum("ij,ij->i", unit_rows(left), unit_rows(right)))

        other_points = self.points.select(
            F.col("id").alias("other"), F.col("vector").alias("other_vector")
        )
        vector_pairs = pairs.join(other_points, "other").join(self.points, "id")
        return vector_pairs.select(
            "id", "other", cosine_similarity("vector", "other_vector").alias("cosine")
        )

    def _degrees(self, graph: DataFrame, roots: DataFrame) -> DataFrame:
        """Count the rows linked to each point.

        Links with a crowded endpoint are counted exactly within their component; the rest come from neighbour lists.
        """
        linked_ids = graph.filter(self._is_link & (F.col("rank") == 1)).select(
            "id", "is_crowded"
        )
        nodes = checkpoint(
            linked_ids.join(self.points, "id")
            .join(roots, "id", "left")
            .withColumn("bucket", F.coalesce("root", "id"))
        )
        crowded_counts = self._crowded_links(
            checkpoint(mark_core_nodes(nodes, self.space, self.threshold))
        )
        uncrowded_nodes = nodes.filter(~F.col("is_crowded")).select(
            F.col("id").alias("other"), "copies"
        )
        uncrowded_counts = (
            graph.filter(self._is_link & ~F.col("is_crowded"))
            .join(uncrowded_nodes, "other")
            .select("id", "copies")
        )
        return (
            crowded_counts.union(uncrowded_counts)
            .groupBy("id")
            .agg(F.sum("n").alias("linked"))
        )

    def _crowded_links(self, members: DataFrame) -> DataFrame:
        """Return partial counts `n` per `id` of the links that have a crowded endpoint.

        Rim nodes (crowded but outside the core) are compared with every node in their component. Core nodes are
        also compared with the non-crowded nodes.
        """
        space, threshold = self.space, self.threshold
        is_core = F.col("is_core")
        is_uncrowded = ~F.col("is_crowded")
        on_rim = ~is_core & ~is_uncrowded

        def select_side(
            condition: Column, comparison: str, is_probe: bool
        ) -> DataFrame:
            bucket = F.struct("bucket", F.lit(comparison).alias("meeting")).alias(
                "bucket"
            )
            flag_columns = on_rim.alias("on_rim"), F.lit(is_probe).alias("is_probe")
            return members.filter(condition).select(
                "id", "vector", "copies", bucket, *flag_columns
            )

        sides = (
            (on_rim, "rim", True),
            (F.lit(True), "rim", False),
            (is_core, "core", True),
            (is_uncrowded, "core", False),
        )
        entries = reduce(DataFrame.union, (select_side(*side) for side in sides))
        tile_counts = compare_in_tiles(
            entries,
            "id",
            self.settings.block_size,
            lambda tiles: _count(tiles, space, threshold),
            "id long, n long",
        )
        core_nodes = with_group_aggregates(
            members.filter(is_core), ["bucket"], {"core_rows": F.sum("copies")}
        )
        return tile_counts.union(
            core_nodes.select("id", F.col("core_rows") - F.col("copies"))
        )

    def _decoys(self, audit_sample: pa.Table) -> DataFrame:
        """Generate a decoy for each sampled vector, with the same id, at the threshold angle in a random direction."""
        unit_vectors = self.space.unit_rows(audit_sample["vector"])
        cosine = np.clip(self.threshold, -1, 1)
        orthogonal = (
            np.random.default_rng(self.settings.seed)
            .spawn(1)[0]
            .normal(size=unit_vectors.shape)
        )
        orthogonal -= (
            np.sum(orthogonal * unit_vectors, axis=1, keepdims=True) * unit_vectors
        )
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(
            np.finfo(float).tiny
        )
        values = (
            cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
        ).astype(self.space.precision)
        vectors = to_binary_array(
            values.ravel(), np.arange(len(unit_vectors) + 1) * self.space.dimensions
        )
        decoys = pa.table(
            {
                "id": audit_sample["id"],
                "vector": vectors,
                "is_decoy": pa.repeat(True, len(unit_vectors)),
            }
        )
        return self.points.sparkSession.createDataFrame(decoys)

    def _audited_degrees(self, audit_sample: pa.Table) -> dict[int, int]:
        """Count the rows linked to each sampled vector by brute force, omitting vectors with no links."""
        space = self.space
        threshold = self.threshold
        settings = self.settings
        sc = self.points.sparkSession.sparkContext
        broadcast_sample = sc.broadcast(
            (audit_sample["id"].to_numpy(), space.unit_rows(audit_sample["vector"]))
        )

        def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, unit_vectors = broadcast_sample.value
            for block in rebatch_by_rows(batches, settings.block_size):
                is_match = (
                    unit_vectors @ space.unit_rows(block["vector"]).T >= threshold
                )
                link_counts = (
                    is_match & (ids[:, None] != block["id"].to_numpy())
                ) @ block["copies"].to_numpy()
                yield pa.record_batch(
                    {"id": ids[link_counts > 0], "links": link_counts[link_counts > 0]}
                )

        return dict(
            self.points.mapInArrow(count_links, "id long, links long")
            .groupBy("id")
            .sum("links")
            .collect()
        )


def _random_projection_edges(
    points: DataFrame,
    space: VectorSpace,
    threshold: float,
    search: NNDescentConfig,
    attempt: int,
) -> DataFrame:
    """Generate initial edges by sorting on random hyperplane signatures and comparing the vectors within each leaf.

    Each vector gets a few of its links and its nearest neighbour in the leaf. Leaves are fixed-size runs of sorted
    rows, so their size is bounded even if many vectors share a signature. Additional edges with a null cosine
    preserve the connected components of all links in the leaf. Rows with `is_decoy` never form links; a decoy in the
    same leaf as its source vector emits a self-loop on their shared id.
    """

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([search.seed, attempt])
        hyperplanes = rng.normal(
            size=(search.projections, space.dimensions, _SIGNATURE_BITS)
        )
        for batch in batches:
            unit_vectors = space.unit_rows(batch["vector"])
            for projection, planes in enumerate(hyperplanes):
                signature = (
                    np.packbits(unit_vectors @ planes > 0, axis=1)
                    .view(np.int64)
                    .ravel()
                )
                with_projection = batch.append_column(
                    "projection", pa.repeat(projection, len(batch))
                )
                yield with_projection.append_column("signature", pa.array(signature))

    def compare_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([search.seed, attempt])
        for entries in rebatch_by_rows(batches, search.leaf_size):
            leaf = entries.filter(pc.invert(entries["is_decoy"]))
            decoy_ids = entries["id"].filter(entries["is_decoy"])
            if len(
                found_ids := np.intersect1d(leaf["id"].to_numpy(), decoy_ids.to_numpy())
            ):
                yield pa.record_batch(
                    {
                        "id": found_ids,
                        "other": found_ids,
                        "cosine": pa.nulls(len(found_ids), pa.float64()),
                    }
                )
            if not leaf:
                continue
            permutation = rng.permutation(len(leaf))
            ids = leaf["id"].to_numpy()[permutation]
            unit_vectors = space.unit_rows(leaf["vector"])[permutation]
            cosines = np.where(
                ids[:, None] == ids, -np.inf, unit_vectors @ unit_vectors.T
            )
            src, dst = np.nonzero(np.triu(cosines >= threshold))
            spanning_edges = local_star_edges(ids[src], ids[dst]).rename_columns(
                ["id", "other"]
            )
            yield spanning_edges.append_column(
                "cosine", pa.nulls(len(spanning_edges), pa.float64())
            )

            within_limit = (
                np.arange(len(src)) - np.searchsorted(src, src) < search.neighbours // 2
            )
            src = np.append(src[within_limit], range(len(ids)))
            dst = np.append(dst[within_limit], cosines.argmax(axis=1))
            edges = pa.record_batch(
                {"id": ids[src], "other": ids[dst], "cosine": cosines[src, dst]}
            )
            yield edges.filter(ids[src] != ids[dst])

    sort_keys = [
        "projection",
        "signature",
        F.xxhash64("id", "projection", F.lit(attempt)),
    ]
    signatures = points.mapInArrow(
        compute_signatures,
        "id long, vector binary, is_decoy boolean, projection long, signature long",
    )
    return (
        signatures.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(compare_leaves, _EDGE_SCHEMA)
    )


def mark_core_nodes(
    nodes: DataFrame, space: VectorSpace, threshold: float
) -> DataFrame:
    """Add `is_core`, keeping only the `bucket`s that contain a crowded node.

    Any two core nodes in the same bucket are guaranteed to be linked.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + _CORE_MARGIN

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, bucket_indices = np.unique(
                batch["bucket"].to_numpy(), return_inverse=True
            )
            totals = np.zeros((len(buckets), space.dimensions))
            np.add.at(totals, bucket_indices, space.unit_rows(batch["vector"]))
            yield pa.record_batch({"bucket": buckets, "total": pa.array(list(totals))})

    @F.arrow_udf("boolean")
    def is_near_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        centroid_matrix = centroids.flatten().to_numpy().reshape(-1, space.dimensions)
        dot_products = np.einsum("ij,ij->i", space.unit_rows(vectors), centroid_matrix)
        return pa.array(
            dot_products > min_cosine * np.linalg.norm(centroid_matrix, axis=1)
        )

    centroids = (
        nodes.filter("is_crowded")
        .mapInArrow(compute_partial_sums, "bucket long, total array<double>")
        .select("bucket", F.posexplode("total").alias("axis", "value"))
        .groupBy("bucket", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )
    members = join_lookup(nodes, centroids, "bucket", "inner")
    return members.withColumn(
        "is_core", F.col("is_crowded") & is_near_centroid("vector", "centre")
    ).drop("centre")


def _count(
    tiles: pa.Table, space: VectorSpace, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count each entry's linked rows on the opposite side of its tile.

    Rim vectors appear on both sides, so they accumulate counts only as probes to avoid double counting.
    """
    tile_ids, ids, copies, is_probe, on_rim = (
        tiles[name].to_numpy()
        for name in ("tile", "id", "copies", "is_probe", "on_rim")
    )
    unit_vectors = space.unit_rows(tiles["vector"])
    link_counts = np.zeros(len(tiles), np.int64)
    for rows in np.split(
        np.arange(len(tiles)), np.flatnonzero(run_start_mask(tile_ids))[1:]
    ):
        probes = rows[is_probe[rows]]
        members = rows[~is_probe[rows]]
        is_match = (unit_vectors[probes] @ unit_vectors[members].T >= threshold) & (
            ids[probes, None] != ids[members]
        )
        link_counts[probes], link_counts[members] = (
            is_match @ copies[members],
            copies[probes] @ is_match * ~on_rim[members],
        )
    yield pa.record_batch({"id": ids, "n": link_counts})


def _recall(degrees: DataFrame, true_degrees: dict[int, int]) -> float | None:
    """Return the mean per-vector recall over the audit sample, or None if no sampled vector has a link.

    Macro-averaging prevents a large cluster from masking missed pairs.
    """
    if not true_degrees:
        return None
    found_degrees = dict(degrees.filter(F.col("id").isin(*true_degrees)).collect())
    return float(
        np.mean(
            [
                found_degrees.get(vec_id, 0) / degree
                for vec_id, degree in true_degrees.items()
            ]
        )
    )
