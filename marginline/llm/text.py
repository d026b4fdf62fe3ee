"""Vectorised byte, word and shingle helpers for Arrow batches of text.

A text column is handled as its UTF-8 bytes in one array, cut into slices of a few megabytes so that
temporary arrays stay small however many rows a batch has. A slice never splits a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_RANDOM = np.random.Generator(np.random.PCG64(7))
BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_POWERS = np.cumprod(np.full(1 << 12, _MULTIPLIER, dtype=np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its ``len + 1`` offsets; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = column.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], dtype=np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = wide.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = int(offsets[0]) if len(offsets) else 0
    last = int(offsets[-1]) if len(offsets) else 0
    return raw[first:last], offsets - first


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text is a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


def finish(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _FINISH
    values ^= values >> np.uint64(29)
    values *= _MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def alphabet(inside: np.ndarray) -> np.ndarray:
    """Hash codes of the bytes that words are made of, upper-case A-Z as lower-case; 0 for all others."""
    codes = np.where(inside, BYTE_CODES, np.uint64(0))
    codes[65:91] = codes[97:123]
    return codes


_FILLED = np.ones(256, dtype=bool)
_FILLED[[9, 10, 11, 12, 13, 32]] = False
SPACE_DELIMITED = alphabet(_FILLED)


def words(
    raw: np.ndarray, offsets: np.ndarray, codes: np.ndarray = SPACE_DELIMITED
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and start of every word; words never cross texts."""
    coded = codes[raw]
    flags = coded != 0
    begins = flags.copy()
    begins[1:] &= ~flags[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = flags[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), starts
    span = np.diff(starts, append=len(raw))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, span)
    coded = coded[starts[0] :]
    if span.max() > len(_POWERS):
        coded *= _POWERS[place % len(_POWERS)] + (place // len(_POWERS)).astype(np.uint64) * np.uint64(2)
    else:
        coded *= _POWERS[place]
    hashes = finish(np.add.reduceat(coded, starts - starts[0]))
    return hashes, np.searchsorted(offsets, starts, side="right") - 1, starts


def rolling_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of ``width`` consecutive words from every word on."""
    if len(hashes) < width:
        return hashes[:0]
    rolled = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        rolled *= _MULTIPLIER
        rolled += hashes[k : len(hashes) - width + 1 + k]
    return finish(rolled + np.uint64(width))


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text of fewer words is one shingle; a text without words has none.
    """
    hashes, owner, _ = words(raw, offsets)
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    rolled = rolling_shingles(hashes, width)
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        n = last - first
        if n >= width:
            out.append(np.unique(rolled[first : last - width + 1]))
        elif n:
            out.append(rolling_shingles(hashes[first:last], n))
        else:
            out.append(hashes[:0])
    return out
