"""Vectorised tokenisation of text batches, with words stored as offsets into one byte array."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modulelake.sources.records import register_pickle_by_value


def build_byte_mask_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE_BYTES = build_byte_mask_table(rb"[^\x20\x09-\x0D]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on large int arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class Words(NamedTuple):
    """A tokenised batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``origins[t]`` and contains the words from ``offsets[t]`` up to
    ``offsets[t + 1]``. Every text is preceded and followed by a space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    def as_array(self) -> pa.Array:
        """Return the words as an Arrow array, for exact lookups."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))


def split_words(
    texts: pa.Array, word_bytes: bytes = NON_SPACE_BYTES, lower: bool = True
) -> Words:
    """Tokenise binary texts into maximal runs of ``word_bytes``. ``lower`` lower-cases A-Z."""
    values = texts.to_pylist()
    joined = b" ".join([b"", *values, b""])
    if lower:
        joined = joined.lower()
    is_word_byte = np.frombuffer(joined.translate(word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = (
        lengths_to_offsets(np.fromiter(map(len, values), np.int64, len(values)) + 1) + 1
    )
    data = np.frombuffer(joined, np.uint8)
    return Words(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts[:-1]
    )


register_pickle_by_value(__name__)
