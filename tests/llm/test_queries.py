"""Tests for the named corpus queries and pipeline, using sample tables and synthetic edge cases."""

import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from stakemap.llm import queries
from stakemap.llm.tokenization import read_model
from stakemap.sources.scratch import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_key,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import abuse, decent, junk
from tests.llm.test_simhash import plain_fingerprint, compute_component_ids
from tests.support import assert_same_rows, column, collect_rows


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.mark.parametrize("name", ["benchmark_overlap", "archived_pages"])
def test_corpus_query_matches_reference_sql(spark, sample_dir, name):
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir), run_sql(sql, sample_dir)
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_sample_documents(
    spark, sample_dir, query, label
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = collect_rows(
        query(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    )
    assert sum(row["predicted"] == row[label] for row in rows) >= 0.93 * len(rows)


def read_ids_and_values(data_dir, table, id_col, value_col):
    """Return a table's ID and value columns as two lists, sorted by ID."""
    sorted_table = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(id_col)
    return sorted_table[id_col].to_pylist(), sorted_table[value_col].to_pylist()


def test_sample_fingerprints_and_groups_match_brute_force(spark, sample_dir):
    ids, texts = read_ids_and_values(sample_dir, "documents", "doc_id", "text")
    fingerprints = np.array([plain_fingerprint(text) for text in texts], np.uint64)
    edges = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2, 1)
    )
    component_ids = [ids[index] for index in compute_component_ids(len(ids), edges)]
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), component_ids
    )
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_sample_embedding_links_have_high_recall_and_no_false_positives(
    spark, sample_dir
):
    ids, vectors = read_ids_and_values(sample_dir, "embeddings", "vec_id", "embedding")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_counts = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    rows = collect_by_key(queries.embedding_groups(spark, sample_dir), "vec_id")
    link_counts = np.array([rows[vec_id]["n_links"] for vec_id in ids])
    assert (
        link_counts <= expected_counts
    ).all() and link_counts.sum() >= 0.95 * expected_counts.sum()


def test_sample_documents_are_balanced_across_eight_shards(spark, sample_dir):
    ids, texts = read_ids_and_values(sample_dir, "documents", "doc_id", "text")
    rows = collect_by_key(queries.resharded_documents(spark, sample_dir))
    contents = [(text or "").encode() for text in texts]
    expected = {
        doc_id: (len(content) + 1, zlib.crc32(content))
        for doc_id, content in zip(ids, contents)
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows.items()
    } == expected
    sizes = [row["size"] for row in rows.values()]
    for shard in range(8):
        shard_rows = [row for row in rows.values() if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 8) <= max(
            sizes
        )


def test_sample_tokens_match_sentencepiece(spark, sample_dir):
    ids, texts = read_ids_and_values(sample_dir, "documents", "doc_id", "text")
    processor = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    rows = collect_by_key(queries.document_tokens(spark, sample_dir))
    assert [rows[doc_id]["token_ids"] for doc_id in ids] == processor.encode(
        texts, num_threads=1
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus of labelled documents, plus one for each filter to remove (IDs from 300)."""
    rng = random.Random(0)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    generators = [decent, decent, decent, junk, abuse] * 60
    benchmark_text = generate_text(rng, 15)
    texts = [generate(rng) for generate in generators]
    texts += [
        junk(rng),
        abuse(rng),
        texts[0] + " ",
        f"{generate_text(rng, 90)} {benchmark_text}",
        None,
    ]
    labels = [
        (n, int(generate is not junk), int(generate is abuse))
        for n, generate in enumerate(generators)
    ]
    tables = {
        "documents": with_conflicting_columns(
            make_documents(spark, texts), "score", "matches", "node"
        ),
        "labels": make_df(spark, "doc_id bigint, quality int, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, benchmark_text)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def test_each_filter_removes_its_target_document_and_preserves_columns(spark, corpus):
    docs_df = input_df = spark.read.parquet(f"{corpus}/documents.parquet")
    for target_id, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 300):
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.columns == input_df.columns
        assert sorted(column(docs_df.where("doc_id >= 300"), "doc_id")) == [
            *range(target_id + 1, 305)
        ]
    token_rows = collect_rows(corpus_pipeline.encode_tokens(spark, docs_df, corpus))
    assert all(row["round_trip"] for row in token_rows)
    clean_ids = {doc_id for doc_id in range(300) if doc_id % 5 < 3} | {304}
    assert len(clean_ids ^ {row["doc_id"] for row in token_rows}) <= 5


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_null_empty_long_and_duplicate_rows(spark, corpus, name):
    rng = random.Random(1)
    duplicate_row = (403, generate_text(rng, 99))
    null_id_row = (None, generate_text(rng, 99))
    edge_cases = [
        (400, None),
        (401, ""),
        (402, generate_text(rng, 200_000)),
        duplicate_row,
        duplicate_row,
        null_id_row,
    ]
    labelled_df = spark.read.parquet(f"{corpus}/documents.parquet").where(
        "doc_id < 300"
    )
    docs_df = labelled_df.unionByName(
        make_df(spark, DOCS_SCHEMA, edge_cases), allowMissingColumns=True
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus)
    expected_ids = (
        [400, 402, 403, None]
        if name == "near_dedup"
        else [doc_id for doc_id, _ in edge_cases]
    )
    assert_same_rows(
        result_df.select("doc_id").where("(doc_id < 300) IS NOT TRUE"),
        zip(expected_ids),
    )


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{corpus}/{name}.parquet").limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
