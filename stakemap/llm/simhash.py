"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact binary trie self-join.

Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle size
forms a single shingle. Null, empty and blank texts have the fingerprint 0 and are matched like any
other. Long texts are never truncated.

Fingerprints are deduplicated before the join, so a group of exact duplicates contributes one key.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, min_by, struct

from stakemap.llm.batches import configure_workers, text_bytes
from stakemap.llm.bit_trie import BitTrie
from stakemap.llm.frames import filter_rows
from stakemap.llm.groups import SpanningForest, with_component_id
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.sources.scratch import materialize, ensure_parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_KEYS_PER_TRIE = 2**15

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_keys: int = MAX_KEYS_PER_TRIE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all its ids are. Duplicate
    rows are preserved. ``trie_keys`` limits the trie size per task and does not affect the result.
    """
    if shingle_size < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle has at least one word, and the distance is from 0 to 63"
        )
    configure_workers(docs.sparkSession)
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    fingerprints = materialize(
        texts.select("doc_id", _fingerprint_column(shingle_size).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )

    def find_spanning_edges(trie: pa.Table) -> pa.Table:
        keys = np.unique(trie["node"].to_numpy().view(np.uint64))
        forest = SpanningForest(len(keys))
        for pairs in BitTrie(keys).close_pairs(max_distance):
            forest.link(*pairs)
        non_root_indices = np.flatnonzero(keys[forest.roots] != keys)
        signed_keys = keys.view(np.int64)
        return pa.table(
            {
                "a": signed_keys[non_root_indices],
                "b": signed_keys[forest.roots[non_root_indices]],
            }
        )

    tries = _partition_into_tries(nodes, max_distance, trie_keys).groupBy(
        "mask", "path"
    )
    components = with_component_id(
        nodes, tries.applyInArrow(find_spanning_edges, "a bigint, b bigint")
    )
    doc_components = null_safe_join(fingerprints, components, ["node"])
    return doc_components.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share a ``doc_id``, including null, count as one document. If that document is kept,
    only the row whose text sorts first is returned.
    """
    groups = find_near_duplicate_groups(docs, shingle_size, max_distance)
    doc_flags = groups.groupBy("doc_id").agg(
        expr("bool_or(doc_id <=> component_id) AS stays"),
        expr("count(*) > 1 AS repeated"),
    )
    duplicate_ids = materialize(doc_flags.where("repeated OR NOT stays"))

    def deduplicate_rows(df: DataFrame) -> DataFrame:
        unique_rows = null_safe_join(df, duplicate_ids, ["doc_id"], "anti")
        repeated_kept_ids = duplicate_ids.where("stays")
        if repeated_kept_ids.isEmpty():
            return unique_rows
        first_row = min_by(struct(*df.columns), struct("text")).alias("row")
        deduplicated_rows = (
            null_safe_join(df, repeated_kept_ids, ["doc_id"], "semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
        return unique_rows.unionByName(deduplicated_rows.select("row.*"))

    return filter_rows(docs, ["doc_id", "text"], deduplicate_rows)


def compute_simhash(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Compute a 64-bit SimHash as the bitwise strict majority of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in _iter_hash_batches(hashes):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.uint64)[0])


def _iter_hash_batches(hashes: Iterator[int]) -> Iterator[np.ndarray]:
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        yield batch


def _fingerprint_column(shingle_size: int) -> Column:
    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (compute_simhash(text.as_py(), shingle_size) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    return compute_fingerprints(text_bytes())


def _partition_into_tries(
    nodes: DataFrame, max_distance: int, trie_keys: int
) -> DataFrame:
    """Partition keys into bounded-size tries so that any two within ``max_distance`` share one.

    A trie holds keys whose bits under ``mask`` equal ``path``. An oversized trie is split on
    ``max_distance + 1`` disjoint bands of bits, each used in turn as the prefix. By the pigeonhole
    principle, keys within the distance agree on at least one band, so they share a subtrie.
    """
    root_masks = _build_root_masks(nodes.count() / trie_keys, max_distance + 1)
    tries = _descend(nodes.withColumn("submasks", root_masks))
    completed_tries = []
    while True:
        trie_stats = tries.groupBy("mask", "path").agg(
            expr("count(*) AS keys"), expr("bit_or(node) ^ bit_and(node) AS varying")
        )
        oversized_tries = trie_stats.where(
            f"keys > {trie_keys} AND bit_count(varying) > {max_distance}"
        )
        if oversized_tries.isEmpty():
            return union_by_name([*completed_tries, tries])
        splits = materialize(_with_submasks(oversized_tries, max_distance + 1))
        completed_tries.append(null_safe_join(tries, splits, ["mask", "path"], "anti"))
        tries = materialize(
            _descend(null_safe_join(tries, splits, ["mask", "path"])).distinct()
        )


def _descend(keys: DataFrame) -> DataFrame:
    exploded = keys.selectExpr("explode(submasks) AS mask", "node")
    return exploded.selectExpr("mask", "node & mask AS path", "node")


def _build_root_masks(min_trie_count: float, num_bands: int) -> Column:
    """Build masks just wide enough to leave tries half full, assuming uniformly distributed keys."""
    width = (
        min(math.ceil(math.log2(2 * min_trie_count)), 64 // num_bands)
        if min_trie_count > 1
        else 0
    )
    masks = {(2**width - 1) << (width * band) for band in range(num_bands)}
    return lit(np.array(sorted(masks), np.uint64).view(np.int64))


def _with_submasks(oversized_tries: DataFrame, num_bands: int) -> DataFrame:
    """Build submasks from all varying bits, since a still-oversized trie holds near duplicates."""
    return oversized_tries.selectExpr(
        "*",
        "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1) AS bits",
        f"int(bit_count(varying) DIV {num_bands}) AS width",
    ).selectExpr(
        "mask",
        "path",
        f"""transform(sequence(0, {num_bands - 1}), n -> aggregate(
            slice(bits, n * width + 1, width), ~varying, (set, bit) -> set | shiftleft(1L, bit)
        )) AS submasks""",
    )
