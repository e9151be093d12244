"""Utilities for passing text to Python workers in size-limited Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from stakemap.sources.shipping import ship_package

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**20


def configure_workers(spark: SparkSession) -> None:
    """Ship the package to workers and set the Arrow batch byte limit unless already configured.

    By default a batch can contain 10,000 long texts, and both the JVM and the worker retain the
    buffers allocated for it. Arrays for small batches also reuse memory instead of mapping more.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _BATCH_BYTES)


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name), lit("")).cast("binary")


def sanitize_utf8(col_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return balanced slices of whole texts, each at most ``max_bytes`` plus one text in size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    total_bytes = sizes.sum() + 1
    chunk_ids = (np.cumsum(sizes) - sizes) * -(-total_bytes // max_bytes) // total_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def coalesce_batches(batches: Iterable[pa.Array], min_bytes: int) -> Iterator[pa.Array]:
    """Merge consecutive arrays into batches of at least ``min_bytes``; the last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(sizes))[range_indices],
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
