"""Benchmark decontamination: detect evaluation text that has leaked into a training corpus.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is not shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match is
a maximal sequence of words shared by a document and an item. It is reported if it has at least
``window`` words or covers the whole of a shorter item.

Null and empty texts have no words and match nothing. Texts are never truncated. Each row is
matched on its own text, so null and duplicate ids are safe. Duplicate items count once, and a
null ``item_id`` is reported as an empty string. An empty benchmark matches nothing.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    xxhash64,
)

from stakemap.llm.batches import (
    coalesce_batches,
    expand_ranges,
    slice_by_bytes,
    configure_workers,
    text_bytes,
)
from stakemap.llm.frames import filter_rows
from stakemap.llm.suffix_array import STOP_TOKEN, SuffixArray
from stakemap.llm.words import Words, split_words
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.sources.scratch import materialize, ensure_parallelism

WINDOW = 10
SHARD_BYTES = 8 * 2**20
BLOCK_BYTES = 8 * 2**20

_SEPARATORS = bytes(range(128)).translate(
    None, (string.ascii_letters + string.digits).encode()
)
_MATCH_RESULT_SCHEMA = """struct<n_words: bigint, matches: array<struct<
    first_word: bigint, n_words: bigint, first_byte: bigint, n_bytes: bigint,
    item_id: string, item_word: bigint>>>"""


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (sorted by position) for every document.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``. Each match
    holds its span in the document, in words and in UTF-8 bytes, and its starting word offset in
    the item. All offsets are zero-based.

    ``shard_bytes`` limits the text indexed by one suffix array, and ``block_bytes`` the benchmark
    text broadcast at a time. A larger benchmark takes one pass over the corpus per block.
    """
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    return _with_matches(texts, benchmark, window, shard_bytes, block_bytes).drop(
        "text"
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that match the benchmark (see ``find_matches``), preserving all columns."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        results = _with_matches(df, benchmark, window, shard_bytes, block_bytes)
        return results.where("size(matches) = 0")

    return filter_rows(docs, ["doc_id", "text"], filter_uncontaminated)


def get_longest_matches(doc_matches: DataFrame) -> DataFrame:
    """Return each leaked item's longest match and its location, given ``find_matches`` output.

    Ties are broken by the smallest document id, then by the earliest position in that document.
    """
    return (
        doc_matches.selectExpr("doc_id", "explode(matches) AS match")
        .groupBy("match.item_id")
        .agg(expr("min(struct(-match.n_words AS rank, doc_id, match)) AS best"))
        .select("best.doc_id", "best.match.*")
    )


def count_matched_words(matches_col: str = "matches") -> Column:
    """Count the words in a document that are covered by at least one match."""
    return expr(f"""aggregate(
        {matches_col},
        struct(0L AS hit, 0L AS reach),
        (seen, m) -> struct(
            seen.hit + greatest(0, least(m.n_words, m.first_word + m.n_words - seen.reach)) AS hit,
            greatest(seen.reach, m.first_word + m.n_words) AS reach),
        seen -> seen.hit)""")


class _BenchmarkBlock:
    """A block of benchmark items, encoded as one token sequence whose suffixes are the queries."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        words = _tokenize([text for _, text in items])
        self.size = sum(len(text) for _, text in items)
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self.vocabulary = pc.unique(words.values)
        self.tokens, self.origins = self._encode(words)
        min_lengths = np.clip(words.counts, 1, window)
        item_indices, self.starts = expand_ranges(
            self.origins, self.origins + words.counts - min_lengths + 1
        )
        self.lengths = min_lengths[item_indices]

    def _encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and each text's offset. Out-of-vocabulary words become stop tokens."""
        token_ids = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(STOP_TOKEN - 1)
            .to_numpy()
            + 1
        )
        text_offsets = words.bounds[:-1] + np.arange(1, len(words.bounds))
        return np.insert(token_ids, words.bounds, STOP_TOKEN), text_offsets

    def search(self, shard: list[bytes]) -> pa.Array:
        """Return the word count and matches for each text in the shard."""
        words = _tokenize(shard)
        tokens, doc_offsets = self._encode(words)
        raw_matches = SuffixArray(tokens).maximal_matches(
            self.tokens, self.starts, self.lengths
        )
        positions, query_starts, lengths = np.array(raw_matches)[
            :, np.argsort(raw_matches[0])
        ]

        doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
        item_indices = np.searchsorted(self.origins, query_starts, side="right") - 1
        first = positions - doc_indices - 1
        last = positions - doc_indices - 2 + lengths
        fields = {
            "first_word": positions - doc_offsets[doc_indices],
            "n_words": lengths,
            "first_byte": words.first_bytes[first],
            "n_bytes": words.first_bytes[last]
            + words.sizes[last]
            - words.first_bytes[first],
            "item_id": self.item_ids.take(item_indices),
            "item_word": query_starts - self.origins[item_indices],
        }
        offsets = np.searchsorted(doc_indices, np.arange(len(shard) + 1)).astype(
            np.int32
        )
        matches = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        return pa.record_batch(
            {"n_words": words.counts, "matches": matches}
        ).to_struct_array()


def _tokenize(texts: list[bytes]) -> Words:
    return split_words([text.lower() for text in texts], _SEPARATORS)


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Lazily yield at least one block. Only a single-item block can exceed ``block_bytes``."""
    item_id_col = coalesce(col("item_id").cast("string"), lit(""))
    items, total_bytes = [], 0
    for item_id, text in benchmark.select(item_id_col, text_bytes()).toLocalIterator():
        if items and total_bytes + len(item_id) + len(text) > block_bytes:
            yield _BenchmarkBlock(items, window)
            items, total_bytes = [], 0
        if text:
            items.append((item_id, bytes(text)))
            total_bytes += len(item_id) + len(text)
    yield _BenchmarkBlock(items, window)


def _search_block(block: Broadcast, shard_bytes: int) -> Column:
    @arrow_udf(_MATCH_RESULT_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Every suffix is looked up in every shard, so avoid shards smaller than the block.
        for texts in coalesce_batches(batches, min(block.value.size, shard_bytes)):
            for shard_slice in slice_by_bytes(texts, shard_bytes):
                yield block.value.search(texts[shard_slice].to_pylist())

    return search_shards(text_bytes())


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, searching the last block inline and joining in the rest."""
    if window < 1:
        raise ValueError("A window has at least one word")
    configure_workers(docs.sparkSession)
    keyed_docs = docs.withColumn("text_hash", xxhash64(text_bytes()))
    join_keys = ["doc_id", "text_hash"]
    block_results = []
    block = None
    for next_block in _iter_benchmark_blocks(benchmark, window, block_bytes):
        if block is not None:
            match = explode(_search_block(block, shard_bytes).matches).alias("match")
            block_results.append(materialize(keyed_docs.select(*join_keys, match)))
            block.destroy()
        block = docs.sparkSession.sparkContext.broadcast(next_block)

    results = keyed_docs.withColumn("found", _search_block(block, shard_bytes))
    matches = col("found.matches")
    if block_results:
        earlier_matches = (
            union_by_name(block_results)
            .groupBy(*join_keys)
            .agg(collect_set("match").alias("earlier"))
        )
        results = null_safe_join(results, earlier_matches, join_keys, "left")
        matches = concat(matches, coalesce("earlier", array()))
    return results.select(
        *docs.columns,
        "found.n_words",
        array_distinct(array_sort(matches)).alias("matches"),
    )
