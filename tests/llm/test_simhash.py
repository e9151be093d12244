"""Tests for SimHash fingerprints, the trie join and duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stakemap.llm.bit_trie import BitTrie
from stakemap.llm.groups import SpanningForest
from stakemap.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_key,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_component_ids(num_nodes, edges):
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c d",
        "É é\xa0x\x1cy\x0bz w",
        "a b c " * 12_000 + "end",
    ],
    ids=lambda text: text[:12],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_simhash(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
@pytest.mark.parametrize("count", [1, 2, 700])
def test_trie_finds_each_pair_within_hamming_distance_once(count, distance):
    random_keys = np.random.default_rng(count).integers(
        0, 2**64, count, dtype=np.uint64
    )
    keys = np.unique(random_keys & np.uint64(0xF00F_0000_0100_00FF))
    pairs = [
        sorted(pair)
        for batch in BitTrie(keys).close_pairs(distance)
        for pair in zip(*batch)
    ]
    within_distance = np.triu(np.bitwise_count(keys[:, None] ^ keys) <= distance, 1)
    assert sorted(pairs) == np.argwhere(within_distance).tolist()


def test_spanning_forest_merges_components_in_any_edge_order():
    edges = [
        tuple(pair) for pair in np.random.default_rng(0).integers(0, 200, (150, 2))
    ]
    forest = SpanningForest(200)
    for batch in np.array_split(np.array(edges), 3):
        forest.link(batch[:, 0], batch[:, 1])
    assert forest.roots.tolist() == compute_component_ids(200, edges)


def test_groups_match_brute_force_when_oversized_tries_are_split(spark, like_a_cluster):
    rng = random.Random(2)
    base_texts = [generate_text(rng, 300) for _ in range(3)]
    texts = [f"{rng.choice(base_texts)} {generate_text(rng, 4)}" for _ in range(240)]
    texts += (
        [generate_text(rng, 30) for _ in range(60)]
        + [base_texts[0]] * 100
        + [None, "", " "]
    )
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]

    rows = collect_by_key(
        find_near_duplicate_groups(make_documents(spark, texts), trie_keys=48)
    )
    assert [rows[n]["fingerprint"] % 2**64 for n in range(len(texts))] == fingerprints
    expected = compute_component_ids(len(texts), edges)
    assert [rows[n]["component_id"] for n in range(len(texts))] == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (4, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (7, None),
        (8, ""),
        (None, "x"),
        (9, "y z"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "node", "row", "stays", "_right_doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[3], rows[5], rows[6]]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0
