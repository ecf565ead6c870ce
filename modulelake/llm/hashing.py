"""Vectorised hashing of many short spans of one byte array, avoiding a Python call per span."""

from __future__ import annotations

import numpy as np
import xxhash

from modulelake.llm.words import Words
from modulelake.sources.records import register_pickle_by_value

# The five primes of the XXH64 specification.
PRIME64_1 = 0x9E3779B185EBCA87
PRIME64_2 = 0xC2B2AE3D27D4EB4F
PRIME64_3 = 0x165667B19E3779F9
PRIME64_4 = 0x85EBCA77C2B2AE63
PRIME64_5 = 0x27D4EB2F165667C5

STRIPE_BYTES = 32

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _round(lanes: np.ndarray, acc: int = 0) -> np.ndarray:
    return _rotate_left(lanes * PRIME64_2 + acc % 2**64, 31) * PRIME64_1


def avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 final mix to uint64 values, so every input bit affects every output bit."""
    values = (values ^ values >> 33) * PRIME64_2
    values = (values ^ values >> 29) * PRIME64_3
    return values ^ values >> 32


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_words(words: Words) -> np.ndarray:
    """Return a uint64 hash of each word. Nearly all words fit the fast path of up to 16 bytes."""
    windows = uint64_windows(words.data)
    lengths = words.ends - words.starts
    hashes = windows[words.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    rows_over_8 = np.flatnonzero(lengths > 8)
    second_lane = windows[words.starts[rows_over_8] + 8] & _LOW_BYTE_MASKS.take(
        lengths[rows_over_8] - 8, mode="clip"
    )
    hashes[rows_over_8] = avalanche(hashes[rows_over_8]) + second_lane
    rows_over_16 = rows_over_8[lengths[rows_over_8] > 16]
    hashes[rows_over_16] = xxh64(
        words.data, words.starts[rows_over_16], words.ends[rows_over_16]
    )
    return avalanche(hashes)


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``.

    The default seed matches Spark's ``xxhash64``.
    """
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = np.full(len(starts), (seed + PRIME64_5) % 2**64, np.uint64)

    rows = np.flatnonzero(lengths >= STRIPE_BYTES)
    stripe_starts = starts[rows]
    seeds = (seed + PRIME64_1 + PRIME64_2, seed + PRIME64_2, seed, seed - PRIME64_1)
    lanes = [
        _round(windows[stripe_starts + 8 * lane], acc) for lane, acc in enumerate(seeds)
    ]
    merged = sum(_rotate_left(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
    for lane in lanes:
        merged = (merged ^ _round(lane)) * PRIME64_1 + PRIME64_4
    hashes[rows] = merged
    hashes += lengths.astype(np.uint64)

    remaining = lengths & STRIPE_BYTES - 1
    for offset in (0, 8, 16):
        rows = np.flatnonzero(remaining >= offset + 8)
        lane = _round(windows[ends[rows] - remaining[rows] + offset])
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * PRIME64_1 + PRIME64_4
    remaining &= 7
    rows = np.flatnonzero(remaining >= 4)
    lane = (windows[ends[rows] - remaining[rows]] & 0xFFFFFFFF) * PRIME64_1
    hashes[rows] = _rotate_left(hashes[rows] ^ lane, 23) * PRIME64_2 + PRIME64_3
    remaining &= 3
    for offset_from_end in (3, 2, 1):
        rows = np.flatnonzero(remaining >= offset_from_end)
        lane = data[ends[rows] - offset_from_end].astype(np.uint64) * PRIME64_5
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 11) * PRIME64_1
    hashes = avalanche(hashes)

    for row in np.flatnonzero(lengths >= 2 * STRIPE_BYTES):
        hashes[row] = xxhash.xxh64_intdigest(data[starts[row] : ends[row]], seed)
    return hashes


register_pickle_by_value(__name__)
