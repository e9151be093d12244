"""Tests for multi-index embedding deduplication, compared against brute-force search."""

import math

import numpy as np
import pytest

from stakemap.llm.embedding_dedup import IndexSettings, find_near_duplicates
from stakemap.llm.groups import SpanningForest
from stakemap.llm.multi_index import MultiIndex, l2_normalize
from tests.llm.support import collect_by_key, make_df, with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_with_similarity(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def search(spark, vectors, **settings):
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result = find_near_duplicates(vectors_df, settings=IndexSettings(**settings))
    rows = collect_by_key(result.groups, "vec_id")
    unit_vectors = l2_normalize(vectors)
    ground_truth = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return result, [rows[vec_id] for vec_id in range(len(vectors))], ground_truth


def test_nearest_cells_are_sorted_by_distance():
    unit_vectors = l2_normalize(np.random.default_rng(0).standard_normal((200, 7)))
    index = MultiIndex.fit(unit_vectors, 5)
    centroids = np.array(
        [np.r_[first, second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.linalg.norm(
        unit_vectors[:, None] - centroids, axis=2
    ).argsort(axis=1)
    for count in (1, 3, 25):
        assert (
            index.nearest_cells(unit_vectors, count) == cells_by_distance[:, :count]
        ).all()


@pytest.mark.parametrize("first_guess", [None, 4])
def test_finds_only_pairs_above_similarity_threshold(spark, monkeypatch, first_guess):
    if first_guess:
        monkeypatch.setattr(MultiIndex, "probes_for", lambda *_: first_guess)
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.standard_normal((1500, 32)))
    above_threshold = make_vectors_with_similarity(unit_vectors[:600], 0.901, rng)
    below_threshold = make_vectors_with_similarity(unit_vectors[600:], 0.899, rng)
    vectors = np.concatenate([unit_vectors, 3 * above_threshold, below_threshold])
    result, rows, ground_truth = search(
        spark, vectors, cell_rows=16, target_recall=0.95
    )

    link_counts = np.array([row["n_links"] for row in rows])
    assert (link_counts <= ground_truth.sum(axis=1)).all()
    assert link_counts.sum() >= 0.9 * ground_truth.sum() and result.recall >= 0.95
    assert 4 < result.probes < 50


@pytest.mark.parametrize("sample", [{}, {"codeword_rows": 4}], ids=["grown", "thin"])
def test_recall_holds_for_vectors_outside_training_sample(spark, sample):
    rng = np.random.default_rng(4)
    unit_vectors = l2_normalize(rng.standard_normal((2500, 64)))
    vectors = np.concatenate(
        [unit_vectors, make_vectors_with_similarity(unit_vectors, 0.905, rng)]
    )
    settings = {"sample_rows": 280, "cell_rows": 1, "recall_queries": 70, **sample}
    result, rows, ground_truth = search(spark, vectors, **settings)

    recall = sum(row["n_links"] for row in rows) / ground_truth.sum()
    assert recall >= 0.97
    assert result.recall == pytest.approx(recall, abs=0.03)


def test_training_sample_scales_with_codebook_size_and_excludes_holdout(
    spark, monkeypatch
):
    captured, original_fit = {}, MultiIndex.fit

    def spy_fit(unit_vectors, codewords):
        captured.update(sample=unit_vectors, codewords=codewords)
        return original_fit(unit_vectors, codewords)

    def stub_probes_for(index, unit_vectors, *_):
        captured.update(trials=unit_vectors)
        return 1

    monkeypatch.setattr(MultiIndex, "fit", spy_fit)
    monkeypatch.setattr(MultiIndex, "probes_for", stub_probes_for)
    search(
        spark,
        np.random.default_rng(5).standard_normal((1600, 32)),
        sample_rows=40,
        cell_rows=4,
    )
    assert (captured["codewords"], len(captured["sample"])) == (20, 20 * 32)
    assert (captured["trials"] @ captured["sample"].T).max() < 0.99


@pytest.mark.parametrize(
    "clump_rows, settings",
    [(0, {"recall_queries": 5}), (600, {"slice_rows": 256, "target_recall": 0.95})],
    ids=["alone", "beside_a_clump"],
)
def test_increases_probes_when_rare_links_are_missed(
    spark, monkeypatch, clump_rows, settings
):
    monkeypatch.setattr(MultiIndex, "probes_for", lambda *_: 1)
    rng = np.random.default_rng(6)
    unit_vectors = l2_normalize(rng.standard_normal((1200, 32)))
    near_duplicates = make_vectors_with_similarity(unit_vectors[:10], 0.901, rng)
    dense_cluster = make_vectors_with_similarity(
        np.repeat(unit_vectors[-1:], clump_rows, axis=0), 0.995, rng
    )
    result, rows, _ = search(
        spark,
        np.concatenate([near_duplicates, unit_vectors, dense_cluster]),
        **settings
    )

    assert sum(row["n_links"] for row in rows[:10]) >= 9
    assert result.recall == 1 and 0 < result.linked_queries <= 20


def test_finds_all_links_with_duplicates_dense_clusters_and_skewed_cells(
    spark, like_a_cluster
):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.standard_normal((60, 16)))
    tight_base, loose_base = (np.repeat(centroids[:1], 200, axis=0) for _ in range(2))
    vectors = rng.permutation(
        np.concatenate(
            [
                centroids,
                tight_base,
                make_vectors_with_similarity(tight_base, 0.995, rng),
                make_vectors_with_similarity(loose_base, 0.93, rng),
            ]
        )
    )
    _, rows, ground_truth = search(spark, vectors, target_recall=1.0, slice_rows=16)

    forest = SpanningForest(len(vectors))
    forest.link(*np.nonzero(ground_truth))
    assert [row["n_links"] for row in rows] == ground_truth.sum(axis=1).tolist()
    assert [row["component_id"] for row in rows] == forest.roots.tolist()
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)


def test_finds_all_members_of_many_small_components(spark):
    rng = np.random.default_rng(3)
    centroids = np.repeat(l2_normalize(rng.standard_normal((800, 64))), 5, axis=0)
    _, rows, _ = search(spark, make_vectors_with_similarity(centroids, 0.995, rng))
    assert [row["component_id"] for row in rows] == [
        vec_id // 5 * 5 for vec_id in range(4000)
    ]
    assert 0.999 * 4 * 4000 <= sum(row["n_links"] for row in rows) <= 4 * 4000


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [3.0, 1.0]),
        (1, [3.0, 1.0]),
        (2, [3e300, 1e300]),
        (3, [3e-300, 1e-300]),
    ]
    rows += [(4, [3.0, 1.0, 0.0]), (5, [3.0, 0.0, 1.0]), (None, [3.0, 1.0]), (6, [1.0])]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, rows + list(enumerate(invalid_vectors, 10))
    )
    groups_df = find_near_duplicates(
        with_conflicting_columns(vectors_df, "node", "n_links", "kept")
    ).groups
    expected_linked = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    expected_linked += [(4, 1, 4, True), (5, 1, 4, False)]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (None, 6, *range(10, 22))
    ]
    assert_same_rows(groups_df, expected_linked + expected_singletons)


def test_handles_single_distinct_vector_with_empty_holdout(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [3.0, 1.0]), (2, [3.0, 1.0])])
    assert_same_rows(
        find_near_duplicates(vectors_df).groups, [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_df(spark, VECTORS_SCHEMA, [])).groups.count() == 0
