"""Tests for the Aho-Corasick encoder: SentencePiece parity and encode/decode round trips."""

import math
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from stakemap.llm.aho_corasick import NO_MATCH, Automaton
from stakemap.llm.pieces import PieceCodec, codec_for
from stakemap.llm.tokenization import decode, encode, read_model
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_key,
    make_documents,
    make_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" a=\n\t\0梦😀é",
    "   ",
    "aaaaa",
    "-----",
    "the",
    "<s>",
    "42",
    "=" * 300,
    "ther" * 70,
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=8), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def make_unigram_model(pieces):
    """Serialize a unigram model from (piece, score, type) tuples, with no normalization rules."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    return (
        b"".join(entries)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(TEXTS, max_size=4))
def test_bpe_token_ids_match_sentencepiece(model, library, texts):
    token_ids = codec_for(model).encode(texts)
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec_for(model).decode(token_ids) == [
        text.replace("▁", " ") for text in texts
    ]


def test_output_links_list_all_patterns_ending_at_each_byte():
    rng = random.Random(0)
    patterns = list(
        {bytes(rng.choices(b"\x11\x12\x21", k=n % 5 + 1)) for n in range(60)}
    )
    automaton = Automaton(patterns)
    state = 0
    text = bytes(rng.choices(b"\x11\x12\x21x", k=400))
    for end, byte in enumerate(text, 1):
        matches = [automaton.longest[state := automaton.step(state, byte)]]
        while matches[-1] != NO_MATCH:
            matches.append(automaton.shorter[matches[-1]])
        expected = sorted(filter(text[:end].endswith, patterns), key=len, reverse=True)
        assert [patterns[pattern_id] for pattern_id in matches[:-1]] == expected


def test_unigram_token_ids_match_sentencepiece():
    rng = random.Random(0)
    vocab = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "abc",
        "▁a",
        "▁ab",
        "ca",
        "cab",
        "bb",
        "c▁a",
        "ad",
    ]
    pieces = [(piece, math.log(rng.random()) - 1, 1) for piece in vocab]
    model = make_unigram_model(
        [("<unk>", 0, 2), ("<s>", 0, 3), ("[SEP]", 0, 4), *pieces]
    )
    codec = PieceCodec(model)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    fragments = [*"aaabbcc dxé", "[SEP]"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(500)]
    texts += ["".join(rng.choices(["abc", "abbc"], k=200))]
    expected = processor.encode(texts)
    # Ignore order: segmentations with the same pieces tie on score, and rounding breaks the tie.
    assert list(map(sorted, codec.encode(texts).to_pylist())) == list(
        map(sorted, expected)
    )
    assert codec.decode(pa.array(expected)) == [
        processor.decode(token_ids) for token_ids in expected
    ]


def test_documents_round_trip_without_shuffle(spark, model, library):
    long_text = generate_text(random.Random(1), 250_000)
    unspaced_text = "ab" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "  Grüße\n世界 😀 "),
        (3, "x"),
        (3, "x"),
        (None, "y"),
    ]
    rows += [(4, long_text), (5, unspaced_text)]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "token_ids", "n_tokens", "round_trip"
    )
    encoded_df = encode(docs_df, model)
    encoded_rows = collect_rows(encoded_df)
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"] or [])
        for row in encoded_rows
    )
    token_ids = {row["doc_id"]: row["token_ids"] for row in encoded_rows}
    assert [token_ids[1], token_ids[2], token_ids[4], token_ids[5]] == [
        None,
        [],
        *library.encode([long_text, unspaced_text]),
    ]
    assert_same_rows(decode(encoded_df, model), rows)
    assert "hashpartitioning" not in get_physical_plan(encoded_df)


def test_flags_lossy_encoding_and_decodes_invalid_token_ids(spark, model):
    assert not collect_by_key(encode(make_documents(spark, ["a▁b"]), model))[0][
        "round_trip"
    ]
    tokens_df = make_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        [(1, [1, 264, None, 10**6, 258, 2])],
    )
    assert_same_rows(decode(tokens_df, model), [(1, "a ⁇  ⁇ \ufffd")])


def test_empty_input_returns_no_tokens(spark, model):
    assert collect_rows(decode(encode(make_documents(spark, []), model), model)) == []
