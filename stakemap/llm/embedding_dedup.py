"""Near-duplicate detection by embedding cosine similarity, using an inverted multi-index.

Each distinct vector is indexed in its nearest cell and probes nearby cells as a query. Candidate
pairs are verified exactly, in double precision, so there are no false positives. Tasks return
link counts and a spanning forest instead of all matching pairs.

Large groups stay cheap to process. Identical vectors are indexed once. Many vectors within half
the threshold angle of one center form a dense cluster (the ``clump`` column), whose members are
all linked without pairwise comparison. Any remaining skewed cells are split into slices to bound
the number of vectors per task.

Vectors that are null, empty, zero or contain a null or non-finite component are never linked, nor
are rows with a null id. Vectors of different dimensions never link. Rows are deduplicated by id,
keeping the valid vector that sorts first.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, xxhash64

from stakemap.llm.batches import to_list_array, configure_workers
from stakemap.llm.groups import SpanningForest, with_component_id
from stakemap.llm.multi_index import (
    MultiIndex,
    cosine_similarities,
    rescale,
    row_blocks,
    l2_normalize,
)
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.sources.scratch import materialize, ensure_parallelism

THRESHOLD = 0.9

_VALID_EMBEDDING_FILTER = """vec_id IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)"""
_LINK_SCHEMA = "node bigint, n_links bigint, root bigint"
_NO_CLUSTER = -1
_CLUSTER_SAMPLE_ROWS = 4096
_MIN_CLUSTER_ROWS = 4
_CALIBRATION_ROWS = 2000
_MAX_QUERIES_PER_BATCH = 8000
_QUERIES_PER_INDEXED_VECTOR = 8


@dataclass(frozen=True)
class IndexSettings:
    """Size limits and recall target for the similarity search.

    Each codebook has ``sqrt(distinct vectors / cell_rows)`` codewords, trained on a hash-based
    sample of ``sample_rows`` vectors or ``codeword_rows`` per codeword, whichever is larger,
    capped at half of all vectors. The rest are held out for evaluation, since training vectors
    lie unusually close to the codewords fitted on them.

    Held-out queries are compared against all rows: ``recall_queries`` at first, then further
    batches until ``linked_queries`` outside dense clusters have links. ``most_recall_queries`` caps
    the total to avoid an all-pairs comparison on a table with no links. The probe count grows
    until recall reaches ``target_recall``. Intra-cluster links bypass the index and are excluded.

    A task holds at most about ``slice_rows`` indexed vectors and eight times as many queries.
    """

    target_recall: float = 0.98
    sample_rows: int = 20_000
    recall_queries: int = 500
    cell_rows: int = 64
    slice_rows: int = 4096
    codeword_rows: int = 32
    linked_queries: int = 200
    most_recall_queries: int = 64_000


@dataclass(frozen=True)
class NearDuplicates:
    """Result of a near-duplicate search.

    ``groups`` has one row per id, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``recall`` is measured against brute-force search, on ``linked_queries`` vectors that have links
    for the index to find. It is None if no query had any.
    """

    groups: DataFrame
    probes: int
    recall: float | None
    linked_queries: int


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    settings: IndexSettings = IndexSettings(),
) -> NearDuplicates:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    ``n_links`` counts a row's direct neighbors, ``component_id`` is the smallest id in its
    connected component, and ``kept`` marks the row with that id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    configure_workers(embeddings.sparkSession)
    deduplicated = materialize(
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .groupBy("vec_id")
        .agg(expr(f"min(if({_VALID_EMBEDDING_FILTER}, embedding, NULL)) AS embedding"))
    )
    nodes = materialize(
        deduplicated.where("embedding IS NOT NULL")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    links, n_probes, recall, linked_queries = _search_neighbors(
        nodes, threshold, settings
    )

    edges = links.selectExpr("node AS a", "root AS b")
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = with_component_id(nodes.withColumn("first_id", col("node")), edges)
    groups = null_safe_join(
        deduplicated, labelled.join(link_counts, "node", "left"), ["embedding"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    is_representative = expr("vec_id <=> component_id")
    return NearDuplicates(
        groups.withColumn("kept", is_representative), n_probes, recall, linked_queries
    )


def _search_neighbors(nodes: DataFrame, threshold: float, settings: IndexSettings):
    """Return the links, probes per vector, recall and number of queries used to measure recall."""
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.selectExpr("node", "copies AS n_links", "node AS root"), 0, None, 0
    n_codewords = math.ceil(math.sqrt(n_nodes / settings.cell_rows))
    sample_rows = max(settings.sample_rows, settings.codeword_rows * n_codewords)
    sample, held_out = _sample_by_hash(nodes, min(sample_rows, math.ceil(n_nodes / 2)))
    _, training_vectors = max(
        _group_by_dimension(sample["embedding"]), key=lambda group: len(group[0])
    )
    unit_vectors = l2_normalize(training_vectors)
    index = MultiIndex.fit(
        unit_vectors, min(n_codewords, math.ceil(len(unit_vectors) / 4))
    )
    centers = _find_dense_cluster_centers(
        unit_vectors[:_CLUSTER_SAMPLE_ROWS], threshold, settings.slice_rows / n_nodes
    )
    cells_per_tile = max(
        1, min(len(index.second), settings.slice_rows // settings.cell_rows // 2)
    )

    ground_truths = _build_ground_truth(nodes, held_out, centers, threshold, settings)
    n_probes = _estimate_initial_probes(
        held_out, index, unit_vectors.shape[1], threshold, settings.target_recall
    )
    while True:
        assigned = materialize(
            _with_cluster_and_cells(nodes, index, n_probes, centers, threshold)
        )
        links = materialize(
            _verify_candidate_pairs(
                _assign_tasks(assigned, cells_per_tile, settings.slice_rows), threshold
            )
        )
        recall = min(
            (
                _compute_recall(links, true_counts)
                for true_counts in ground_truths
                if true_counts
            ),
            default=None,
        )
        if (
            recall is None
            or recall >= settings.target_recall
            or n_probes == index.cell_count
        ):
            cluster_links = (
                [materialize(_build_cluster_links(assigned))] if len(centers) else []
            )
            return (
                union_by_name([links, *cluster_links]),
                n_probes,
                recall,
                sum(map(len, ground_truths)),
            )
        n_probes = min(2 * n_probes, index.cell_count)


def _sample_by_hash(nodes: DataFrame, n_rows: int) -> tuple[pa.Table, DataFrame]:
    """Return the first ``n_rows`` rows in hash order, and the remaining rows with larger hashes."""
    key = xxhash64("node")
    sample = (
        nodes.select("node", "embedding", key.alias("key"))
        .orderBy("key")
        .limit(n_rows)
        .toArrow()
    )
    return sample, (
        nodes.where(key > pc.max(sample["key"]).as_py()) if len(sample) else nodes
    )


def _estimate_initial_probes(
    held_out: DataFrame,
    index: MultiIndex,
    dim: int,
    threshold: float,
    target_recall: float,
) -> int:
    """Estimate the probe count from held-out vectors of dimension ``dim``, or use all cells if none."""
    sample, _ = _sample_by_hash(
        held_out.where(size("embedding") == dim), _CALIBRATION_ROWS
    )
    if not len(sample):
        return index.cell_count
    ((_, vectors),) = _group_by_dimension(sample["embedding"])
    unit_vectors = np.resize(l2_normalize(vectors), (_CALIBRATION_ROWS, dim))
    return index.probes_for(unit_vectors, threshold, target_recall)


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a matrix of rescaled vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, rescale(
            pc.list_flatten(vectors.take(indices)).to_numpy().reshape(-1, dim)
        )


def _cluster_cosine_threshold(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _find_dense_cluster_centers(
    unit_vectors: np.ndarray, threshold: float, min_fraction: float
) -> np.ndarray:
    """Return the centers of dense clusters that hold at least ``min_fraction`` of the sample.

    Smaller clusters are cheap enough to compare pairwise.
    """
    min_cosine = _cluster_cosine_threshold(threshold)
    min_rows = max(_MIN_CLUSTER_ROWS, min_fraction * len(unit_vectors))
    blocks = row_blocks(len(unit_vectors), len(unit_vectors))
    is_neighbor = np.concatenate(
        [unit_vectors[block] @ unit_vectors.T >= min_cosine for block in blocks]
    )
    centers = []
    unassigned = np.ones(len(unit_vectors), bool)
    for row in np.argsort(-is_neighbor.sum(axis=1), kind="stable"):
        if (
            unassigned[row]
            and (members := is_neighbor[row] & unassigned).sum() >= min_rows
        ):
            centers.append(
                l2_normalize(unit_vectors[members].mean(axis=0, keepdims=True))[0]
            )
            unassigned &= ~members & (unit_vectors @ centers[-1] < min_cosine)
    return np.reshape(centers, (-1, unit_vectors.shape[1]))


def _assign_clusters(
    unit_vectors: np.ndarray, centers: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the id of the first dense cluster containing each vector, or ``_NO_CLUSTER``."""
    cluster_ids = np.full(len(unit_vectors), _NO_CLUSTER)
    for cluster_id, center in enumerate(centers):
        if len(center) == unit_vectors.shape[1]:
            in_cluster = unit_vectors @ center >= _cluster_cosine_threshold(threshold)
            cluster_ids[in_cluster & (cluster_ids == _NO_CLUSTER)] = cluster_id
    return cluster_ids


def _with_cluster_and_cells(
    nodes: DataFrame,
    index: MultiIndex,
    n_probes: int,
    centers: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Add each vector's cluster id (``clump``) and ``cells`` to probe; it is indexed in the first."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, vectors in _group_by_dimension(batch["embedding"]):
                unit_vectors = l2_normalize(vectors)
                cluster_ids = _assign_clusters(unit_vectors, centers, threshold)
                assigned = batch.take(indices).append_column(
                    "clump", pa.array(cluster_ids)
                )
                yield assigned.append_column(
                    "cells", to_list_array(index.nearest_cells(unit_vectors, n_probes))
                )

    schema = nodes.selectExpr("*", "0L AS clump", "array(bigint(NULL)) AS cells").schema
    return ensure_parallelism(nodes).mapInArrow(assign_batches, schema.toNullable())


def _build_cluster_links(assigned: DataFrame) -> DataFrame:
    members = assigned.where(col("clump") != _NO_CLUSTER).select(
        "clump", "node", "copies"
    )
    clusters = members.groupBy("clump").agg(
        F.sum("copies").alias("all"), F.min("node").alias("root")
    )
    joined = null_safe_join(members, clusters, ["clump"])
    return joined.select("node", (col("all") - col("copies")).alias("n_links"), "root")


def _assign_tasks(
    assigned: DataFrame, cells_per_tile: int, slice_rows: int
) -> DataFrame:
    """Replicate vectors across ``task`` keys, each pairing an indexed slice with a query slice.

    The ``resident`` column marks the indexed side. Adjacent cells are grouped into tiles, so a
    vector is shuffled once for all the cells it probes in a tile.
    """
    indexed = assigned.withColumns(
        {"cells": F.slice("cells", 1, 1), "resident": lit(True)}
    )
    tiled = (
        union_by_name([indexed, assigned.withColumn("resident", lit(False))])
        .selectExpr(
            "*",
            f"explode(array_distinct(transform(cells, c -> c DIV {cells_per_tile}))) AS n",
        )
        .withColumn("cells", expr(f"filter(cells, c -> c DIV {cells_per_tile} = n)"))
        .withColumn("tile", expr("struct(n, size(embedding) AS length)"))
    )
    group_keys = ["tile", "clump", "resident"]
    capacity_sql = f"{slice_rows} * if(resident, 1, {_QUERIES_PER_INDEXED_VECTOR})"
    groups = tiled.groupBy(*group_keys).agg(
        expr(f"ceil(count(*) / ({capacity_sql})) AS slices")
    )
    other_groups = groups.toDF("tile", "other_clump", "other_resident", "other_slices")
    group_pairs = groups.join(other_groups, "tile").where(
        f"resident != other_resident AND (clump != other_clump OR clump = {_NO_CLUSTER})"
    )
    own_key = "clump, pmod(xxhash64(node), slices)"
    other_key = "other_clump, other_slice"
    task_sql = f"struct(tile, if(resident, array({own_key}, {other_key}), array({other_key}, {own_key})) AS slices)"
    return (
        tiled.join(materialize(group_pairs), group_keys)
        .selectExpr("*", "explode(sequence(0L, other_slices - 1)) AS other_slice")
        .selectExpr(
            f"{task_sql} AS task", "resident", "node", "copies", "embedding", "cells"
        )
    )


def _verify_candidate_pairs(task_rows: DataFrame, threshold: float) -> DataFrame:
    """Compare each task's queries with its indexed vectors by exact cosine, cell by cell.

    A pair counts only when the query has the smaller id, so it is found at most once.
    """

    def verify_task(task: pa.Table) -> pa.Table:
        ((_, vectors),) = _group_by_dimension(task["embedding"])
        ids = task["node"].to_numpy()
        copies = task["copies"].to_numpy()
        counts = np.zeros(len(ids), np.int64)
        forest = SpanningForest(len(ids))
        for query_rows, indexed_rows in _iter_cell_blocks(task):
            is_similar = (
                cosine_similarities(vectors[query_rows], vectors[indexed_rows])
                >= threshold
            )
            left, right = np.nonzero(
                is_similar & (ids[query_rows, None] < ids[indexed_rows])
            )
            left = query_rows[left]
            right = indexed_rows[right]
            np.add.at(counts, left, copies[right])
            np.add.at(counts, right, copies[left])
            forest.link(left, right)
        links = pa.table({"node": ids, "n_links": counts, "root": ids[forest.roots]})
        return links.filter(counts > 0)

    return task_rows.groupBy("task").applyInArrow(verify_task, _LINK_SCHEMA)


def _iter_cell_blocks(task: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cell, yield blocks of query rows paired with the rows indexed in that cell."""
    cell_lists = task["cells"].combine_chunks()
    is_indexed = task["resident"].to_numpy()
    cells = pc.list_flatten(cell_lists).to_numpy()
    row_indices = pc.list_parent_indices(cell_lists).to_numpy()
    cell_order = np.argsort(cells)
    for rows in np.split(
        row_indices[cell_order], np.flatnonzero(np.diff(cells[cell_order])) + 1
    ):
        query_rows = rows[~is_indexed[rows]]
        indexed_rows = rows[is_indexed[rows]]
        if len(indexed_rows):
            for block in row_blocks(len(query_rows), len(indexed_rows)):
                yield query_rows[block], indexed_rows


def _build_ground_truth(
    nodes: DataFrame,
    held_out: DataFrame,
    centers: np.ndarray,
    threshold: float,
    settings: IndexSettings,
) -> tuple[dict[int, int], dict[int, int]]:
    """Return exact link counts for unclustered and for clustered held-out vectors.

    They are evaluated separately, since one vector near a dense cluster adds a link to every member.
    """
    unclustered, clustered = {}, {}
    batch_size = settings.recall_queries
    query_budget = max(batch_size, settings.most_recall_queries)
    while batch_size:
        queries, held_out = _sample_by_hash(held_out, batch_size)
        true_counts = _count_exact_links(nodes, queries, centers, threshold)
        for indices, vectors in _group_by_dimension(queries["embedding"]):
            cluster_ids = _assign_clusters(l2_normalize(vectors), centers, threshold)
            for node, cluster_id in zip(
                queries["node"].take(indices).to_pylist(), cluster_ids
            ):
                if node in true_counts:
                    (unclustered if cluster_id == _NO_CLUSTER else clustered)[node] = (
                        true_counts[node]
                    )
        if len(unclustered) >= settings.linked_queries or len(queries) < batch_size:
            break
        query_budget -= batch_size
        batch_size = min(4 * batch_size, _MAX_QUERIES_PER_BATCH, query_budget)
    return unclustered, clustered


def _count_exact_links(
    nodes: DataFrame, queries: pa.Table, centers: np.ndarray, threshold: float
) -> dict[int, int]:
    """Count each query's neighbors outside its own cluster by brute force, omitting zero counts."""
    queries_by_dim = {
        query_vectors.shape[1]: (
            queries["node"].to_numpy()[indices],
            query_vectors,
            _assign_clusters(l2_normalize(query_vectors), centers, threshold)[:, None],
        )
        for indices, query_vectors in _group_by_dimension(queries["embedding"])
    }

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, vectors in _group_by_dimension(batch["embedding"]):
                if vectors.shape[1] not in queries_by_dim:
                    continue
                query_ids, query_vectors, query_clusters = queries_by_dim[
                    vectors.shape[1]
                ]
                ids, copies = (
                    batch[name].to_numpy()[indices] for name in ("node", "copies")
                )
                cluster_ids = _assign_clusters(
                    l2_normalize(vectors), centers, threshold
                )
                for block in row_blocks(len(ids), len(query_ids)):
                    is_similar = (
                        cosine_similarities(query_vectors, vectors[block]) >= threshold
                    )
                    has_match = is_similar.any(axis=1)
                    not_self = query_ids[has_match, None] != ids[block]
                    outside_cluster = (query_clusters[has_match] == _NO_CLUSTER) | (
                        query_clusters[has_match] != cluster_ids[block]
                    )
                    counts = (
                        is_similar[has_match] & not_self & outside_cluster
                    ) @ copies[block]
                    links = pa.record_batch(
                        {"node": query_ids[has_match], "n_links": counts}
                    )
                    yield links.filter(counts > 0)

    return _collect_link_counts(
        nodes.mapInArrow(count_links, "node bigint, n_links bigint")
    )


def _compute_recall(links: DataFrame, true_counts: dict[int, int]) -> float:
    """Return the lower of micro-averaged (per-link) and macro-averaged (per-query) recall."""
    found_counts = _collect_link_counts(
        links.where(f"node IN ({', '.join(map(str, true_counts))})")
    )
    macro_recall = sum(
        found_counts.get(node, 0) / count for node, count in true_counts.items()
    ) / len(true_counts)
    return min(macro_recall, sum(found_counts.values()) / sum(true_counts.values()))


def _collect_link_counts(links: DataFrame) -> dict[int, int]:
    return dict(links.groupBy("node").agg(F.sum("n_links")).collect())
