"""Tests for suffix-array matching, checked against brute force, and document decontamination."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakemap.llm.decontamination import (
    find_matches,
    get_longest_matches,
    remove_contaminated,
    count_matched_words,
)
from stakemap.llm.suffix_array import STOP_TOKEN, SuffixArray
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_key,
    make_documents,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def maximal_matches(doc, item, window):
    for doc_start in range(len(doc)):
        for item_start in range(len(item)):
            length = 0
            while (
                doc[doc_start + length :][:1] == item[item_start + length :][:1] != []
            ):
                length += 1
            extends_left = (
                doc_start and item_start and doc[doc_start - 1] == item[item_start - 1]
            )
            if length >= min(window, len(item)) and not extends_left:
                yield doc_start, length, item_start


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_sorted_up_to_first_stop_token(inner_tokens):
    tokens = [STOP_TOKEN, *inner_tokens, STOP_TOKEN]
    order = SuffixArray(np.array(tokens)).order.tolist()
    suffixes = [tokens[start : tokens.index(STOP_TOKEN, start)] for start in order]
    assert suffixes == sorted(suffixes)
    assert sorted(order) == [
        pos for pos, token in enumerate(tokens) if token != STOP_TOKEN
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "block_bytes": 120}])
def test_matches_and_matched_word_counts_equal_brute_force(spark, sizes):
    rng = random.Random(1)

    def make_text(word_limit):
        words = rng.choices(["a", "A", "b", "É", "é", "7"], k=rng.randrange(word_limit))
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\0"]) for word in words
        )

    texts = [make_text(50) for _ in range(40)] + [None, "", "?!"]
    items = [make_text(14) for _ in range(12)]
    matches_df = find_matches(
        make_documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, enumerate(items)),
        4,
        **sizes,
    )
    rows = collect_by_key(matches_df.withColumn("n_hit", count_matched_words()))
    assert len(rows) == len(texts)
    for doc_id, doc in enumerate(map(words_of, texts)):
        expected = sorted(
            (*match, str(item_id))
            for item_id, item in enumerate(items)
            for match in maximal_matches(doc, words_of(item), 4)
        )
        matches = rows[doc_id]["matches"]
        fields = ("first_word", "n_words", "item_word", "item_id")
        assert (
            sorted(tuple(match[name] for name in fields) for match in matches)
            == expected
        )
        matched_positions = {
            pos
            for start, length, *_ in expected
            for pos in range(start, start + length)
        }
        assert (rows[doc_id]["n_words"], rows[doc_id]["n_hit"]) == (
            len(doc),
            len(matched_positions),
        )
        for match in matches:
            matched_bytes = texts[doc_id].encode()[match["first_byte"] :][
                : match["n_bytes"]
            ]
            assert (
                words_of(matched_bytes.decode())
                == doc[match["first_word"] :][: match["n_words"]]
            )


def test_longest_match_per_item_breaks_ties_by_lowest_doc_id(spark):
    texts = [PASSAGE.rpartition(" ")[0], f"So: {PASSAGE.upper()}!", PASSAGE]
    matches_df = find_matches(
        make_documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, [(5, PASSAGE), (6, "other")]),
    )
    assert_same_rows(
        get_longest_matches(matches_df), [(1, 1, 12, 4, len(PASSAGE), "5", 0)]
    )


def test_long_and_repetitive_texts_are_searched_without_truncation(spark):
    docs_df = make_documents(spark, ["filler " * 400_000 + PASSAGE, "la " * 20_000])
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, PASSAGE), (2, "la " * 1000)])
    counts_df = find_matches(docs_df, items_df).select(
        "doc_id", "n_words", count_matched_words().alias("n_hit")
    )
    assert_same_rows(counts_df, [(0, 400_012, 12), (1, 20_000, 20_000)])


def test_duplicate_and_null_id_items_match_once(spark):
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, PASSAGE), (1, PASSAGE), (None, "twelve"), (2, None), (3, "-")],
    )
    (row,) = collect_rows(find_matches(make_documents(spark, [PASSAGE]), items_df))
    assert [match["item_id"] for match in row["matches"]] == ["1", ""]


def test_remove_contaminated_filters_per_row_and_preserves_columns_without_shuffle(
    spark,
):
    nine_words = " ".join(PASSAGE.split()[:9])
    rows = [
        (1, PASSAGE),
        (1, nine_words),
        (None, None),
        (None, PASSAGE),
        (2, ""),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "matches", "n_words", "found", "text_hash"
    )
    filtered_df = remove_contaminated(
        docs_df, make_df(spark, ITEMS_SCHEMA, [(1, PASSAGE)])
    )
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [row for row in rows if row[1] != PASSAGE]
    )
    assert set(column(filtered_df, "matches")) == {"matches"}


def test_handles_empty_inputs(spark):
    docs_df = make_documents(spark, [PASSAGE])
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, PASSAGE)])
    assert find_matches(docs_df.limit(0), items_df).count() == 0
    assert remove_contaminated(docs_df, items_df.limit(0)).count() == 1
