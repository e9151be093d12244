"""Held-out tests for the quality and toxicity classifiers. All texts and insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stakemap.llm.labelled import sample_labelled_texts, get_training_labels
from stakemap.llm.quality import QualityModel, fit_quality
from stakemap.llm.toxicity import ToxicityModel, fit_toxicity
from stakemap.llm.toxicity_features import Features
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_key,
    make_documents,
    make_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, collect_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def junk(chance):
    words = generate_text(chance, chance.randrange(60, 300)).split()
    return chance.choice(
        ["!! ".join(words).upper(), "### ".join(words), f"{words[1]} " * 200]
    )


def abuse(chance):
    words = generate_text(chance, chance.randrange(20, 200)).split()
    for _ in range(2 + len(words) // 40):
        words.insert(
            chance.randrange(len(words)),
            "zxarg" + chance.choice(["on", "is", "el", "y"]),
        )
    return " ".join(words)


def decent(chance):
    return generate_text(chance, chance.randrange(5, 300))


def make_labeled_examples(spark, seed, make_negative, make_positive, positive_rate):
    rng = random.Random(seed)
    labels = [int(rng.random() < positive_rate) for _ in range(400)]
    texts = [(make_positive if label else make_negative)(rng) for label in labels]
    return make_documents(spark, texts), make_df(
        spark, LABELS_SCHEMA, enumerate(labels)
    )


def accuracy(model, docs_df, labels_df, threshold):
    rows = collect_rows(model.score(docs_df).join(labels_df, "doc_id"))
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert np.mean([(row["score"] - row["label"]) ** 2 for row in rows]) < 0.03
    return np.mean([(row["score"] >= threshold) == row["label"] for row in rows])


@pytest.fixture(scope="module")
def quality(spark):
    return fit_quality(*make_labeled_examples(spark, 0, junk, decent, 0.8))


@pytest.fixture(scope="module")
def toxicity(spark):
    docs_df, labels_df = make_labeled_examples(spark, 0, decent, abuse, 0.2)
    return fit_toxicity(
        with_conflicting_columns(docs_df, "label", "fold", "key"), labels_df, trees=4
    )


def test_quality_is_accurate_and_calibrated_on_held_out_data(spark, quality):
    assert (
        accuracy(quality, *make_labeled_examples(spark, 1, junk, decent, 0.8), 0.7)
        >= 0.97
    )


def test_toxicity_is_accurate_and_calibrated_on_held_out_data(spark, toxicity):
    assert (
        accuracy(toxicity, *make_labeled_examples(spark, 1, decent, abuse, 0.2), 0.3)
        >= 0.97
    )


def test_quality_model_is_independent_of_partitioning(spark, quality):
    docs_df, labels_df = make_labeled_examples(spark, 0, junk, decent, 0.8)
    assert (
        fit_quality(
            with_conflicting_columns(docs_df, "label").repartition(7),
            labels_df.repartition(3),
        )
        == quality
    )


def test_save_and_load_preserves_scores(spark, tmp_path, quality, toxicity):
    rng = random.Random(5)
    docs_df = make_documents(
        spark, [make_text(rng) for make_text in (decent, junk, abuse)]
    )
    for i, model in enumerate([quality, toxicity, QualityModel(), ToxicityModel()]):
        model.save(spark, str(tmp_path / str(i)))
        loaded_model = type(model).load(spark, str(tmp_path / str(i)))
        assert_same_rows(loaded_model.score(docs_df), model.score(docs_df))


def test_long_texts_are_scored_without_truncation(spark, quality, toxicity):
    rng = random.Random(3)
    prefix = generate_text(rng, 2000)
    suffixes = [
        " ".join(make_text(rng) for _ in range(2000))
        for make_text in (decent, junk, abuse)
    ]
    docs_df = make_documents(spark, [f"{prefix} {suffix}" for suffix in suffixes])
    assert sorted(column(quality.keep_good(docs_df), "doc_id")) == [0, 2]
    assert sorted(
        column(toxicity.drop_toxic(docs_df.where("doc_id != 1")), "doc_id")
    ) == [0]


def test_filters_preserve_edge_case_rows_and_conflicting_columns_without_shuffle(
    spark, quality, toxicity
):
    text = generate_text(random.Random(4), 100)
    rows = [(1, None), (2, ""), (None, text), (3, text), (3, text)]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows),
        "score",
        "features",
        "prediction",
        "probability",
    )
    for filtered_df in (quality.keep_good(docs_df), toxicity.drop_toxic(docs_df)):
        assert "Exchange" not in get_physical_plan(filtered_df)
        assert_same_rows(filtered_df, docs_df)
    scores = collect_by_key(toxicity.score(make_documents(spark, [None, "", " \n"])))
    assert {row["score"] for row in scores.values()} == {0.0}


def test_scoring_handles_invalid_utf8_and_empty_input(spark, quality, toxicity):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF20C3') AS text")
    for model in (quality, toxicity):
        assert len(collect_rows(model.score(invalid_utf8_df))) == 1
        assert collect_rows(model.score(make_documents(spark, []))) == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (2, None), (None, 0)]])
def test_filters_keep_all_rows_with_empty_or_single_class_labels(spark, labels):
    docs_df = make_documents(spark, ["a", "b", None])
    labels_df = make_df(spark, LABELS_SCHEMA, labels)
    assert fit_quality(docs_df, labels_df).keep_good(docs_df).count() == 3
    assert fit_toxicity(docs_df, labels_df).drop_toxic(docs_df).count() == 3


def test_models_fit_on_minimal_training_set(spark):
    docs_df = make_documents(spark, "abcd")
    labels_df = make_df(spark, LABELS_SCHEMA, enumerate([0, 0, 1, 1]))
    for model in (
        fit_quality(docs_df, labels_df),
        fit_toxicity(docs_df, labels_df, trees=1),
    ):
        assert all(0 <= score <= 1 for score in column(model.score(docs_df), "score"))


def test_training_labels_exclude_held_out_split(spark):
    labels_df = make_df(
        spark, "doc_id bigint, toxic int", [(doc_id, 1) for doc_id in range(-5, 50)]
    )
    expected = [n for n in range(-5, 50) if zlib.crc32(str(n).encode()) % 4 != 2]
    assert sorted(column(get_training_labels(labels_df, "toxic"), "doc_id")) == expected


def test_sampling_respects_size_limits_and_deduplicates(spark):
    docs_df = make_documents(
        spark, [f"text {doc_id % 50:05}" for doc_id in range(100)] + ["x" * 99]
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(101)] * 2
    )
    assert sample_labelled_texts(docs_df, labels_df, 1000, 10_000).count() == 51
    assert sample_labelled_texts(docs_df, labels_df, 1000, 205).count() == 20
    assert sample_labelled_texts(docs_df, labels_df, 7, 10_000).count() <= 7


def test_features_detect_obfuscated_and_second_person_insults():
    texts = [
        "You are an 1d!0t",
        "idiot or not so far you",
        "I.D.I.O.T!",
        "you",
        "idiot",
        "",
    ]
    features = Features({}, ("idiot",)).of(pa.array(texts), np.zeros(len(texts), int))
    assert features["insults"].tolist() == [1 / 4, 1 / 6, 1, 0, 1, 0]
    assert features["aimed_at_reader"].tolist() == [1 / 4, 0, 0, 0, 0, 0]
    assert features["obfuscation"].tolist() == [1 / 4, 0, 1, 0, 0, 0]
    assert (
        features["capitals"].tolist()
        == features["exclamations"].tolist()
        == [0, 0, 1, 0, 0, 0]
    )
