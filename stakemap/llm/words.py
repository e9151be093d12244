"""Vectorized word tokenization that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Words:
    """Tokenized texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray
    first_bytes: np.ndarray
    sizes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(texts: list[bytes], separators: bytes) -> Words:
    """Split UTF-8 texts on runs of the given ASCII separators."""
    joined = separators[:1].join([b"", *texts, b""])
    word_mask = joined.translate(bytes(byte not in separators for byte in range(256)))
    edges = np.flatnonzero(np.diff(np.frombuffer(word_mask, dtype=bool)))
    starts = edges[::2]
    sizes = edges[1::2] - edges[::2]

    offsets = np.concatenate([[0], np.cumsum(sizes)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)

    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_offsets)
    return Words(
        values, bounds, starts - np.repeat(text_offsets[:-1], np.diff(bounds)), sizes
    )
