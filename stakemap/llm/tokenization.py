"""Encode and decode a corpus with a SentencePiece model, without a shuffle.

Each input row produces one output row, regardless of its id. Null text encodes to null and empty
text to an empty array, and both round-trip unchanged. Texts are never truncated. Other columns
are ignored.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stakemap.llm.batches import slice_by_bytes, configure_workers
from stakemap.llm.pieces import codec_for
from stakemap.sources.scratch import ensure_parallelism

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_BYTES = 2 * 2**20


def read_model(path: str | None = None) -> bytes:
    """Read a model file, defaulting to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    The file does not need to exist on the executors.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenize each text, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``.

    ``round_trip`` is false if decoding does not reproduce the text. This happens when the text is
    changed by normalisation, has out-of-vocabulary characters, or contains U+2581, which the model
    cannot distinguish from a space.
    """
    configure_workers(docs.sparkSession)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"].fill_null(""), _CHUNK_BYTES):
                texts = batch["text"][chunk].to_pylist()
                ids = codec.encode(texts)
                round_trip = [
                    text == decoded for text, decoded in zip(texts, codec.decode(ids))
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "token_ids": ids,
                        "round_trip": pa.array(round_trip, pa.bool_()),
                    }
                )

    texts = ensure_parallelism(docs.select("doc_id", "text")).withColumn(
        "text", make_valid_utf8("text")
    )
    schema = f"{docs.select('doc_id').schema.toDDL()}, token_ids array<int>, round_trip boolean"
    return texts.mapInArrow(encode_batches, schema).selectExpr(
        "doc_id",
        "coalesce(array_size(token_ids), 0L) AS n_tokens",
        "token_ids",
        "round_trip",
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Control pieces produce no text. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 bytes as U+FFFD.
    """
    configure_workers(encoded.sparkSession)

    @arrow_udf("string")
    def decode_pieces(token_ids: pa.Array) -> pa.Array:
        return pa.array(codec_for(model).decode(token_ids), pa.string())

    return encoded.select("doc_id", decode_pieces("token_ids").alias("text"))
