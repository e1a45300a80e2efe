"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

Texts are read as UTF-8 bytes straight from Arrow's buffers and handled a quarter of a
megabyte at a time, each text whole, so memory is bounded by the longest single text.  ASCII
capitals hash like their small letters; other characters keep their case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 256 << 10
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.arange(256)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUE_OF_BYTE = _byte_values()
_POWERS = np.random.default_rng(7).integers(1, 2**63, 1 << 16, dtype=np.uint64) | np.uint64(1)

#: Any run of characters between ASCII white space is a word.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words of ASCII letters, digits and all characters beyond ASCII.
LETTERS_AND_DIGITS = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) \
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)


class Words(NamedTuple):
    """Words of the texts ``row .. row + len(first) - 1`` of a column."""

    row: int
    data: np.ndarray       # the texts' bytes, one after another
    text_start: np.ndarray  # where each text starts in data, and the end of the last
    hash: np.ndarray       # of each word
    start: np.ndarray      # first byte of each word in data
    end: np.ndarray        # byte after each word
    first: np.ndarray      # index of each text's first word, and the number of words


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the offset of each text; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def split_words(column: pa.Array, word_bytes: np.ndarray = SPACED, chunk: int = CHUNK_BYTES) -> Iterator[Words]:
    """Cut every text of ``column`` into words; each item holds whole texts only."""
    data, offsets = utf8(column) if len(column) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk, "right")) - 1)
        part = data[offsets[row]:offsets[last]]
        bounds = offsets[row:last + 1] - offsets[row]
        yield _words(row, part, bounds, word_bytes)
        row = last


def _words(row: int, data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[bounds] = False  # a text's first word never continues the text before it
    start = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[bounds] = False
    end = np.flatnonzero((inside[:-1]) & ~after[1:]) + 1
    if len(start):
        length = end - start
        at = np.flatnonzero(inside)
        place = at - np.repeat(start, length)
        value = _VALUE_OF_BYTE[data[at]] * _POWERS[place & 0xFFFF]
        begins = np.concatenate(([0], np.cumsum(length)[:-1]))
        hashed = mixed(np.add.reduceat(value, begins))
    else:
        hashed = np.zeros(0, np.uint64)
    return Words(row, data, bounds, hashed, start, end, np.searchsorted(start, bounds))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the index of each text's first run.

    A text with fewer words has one run, its whole sequence; one without words has none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    first = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    left = np.repeat(np.minimum(counts, size), runs)  # words in each run
    padded = np.concatenate((words.hash, np.zeros(size, np.uint64)))
    out = left.astype(np.uint64)
    for k in range(size):
        out = np.where(left > k, (out + padded[at + k]) * _MULTIPLIER ^ (out >> np.uint64(29)), out)
    return mixed(out), first


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and the index of each text's first one."""
    values = values.copy()
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        values[begin:end].sort()
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = values[1:] != values[:-1]
    new[first] = True
    kept = np.flatnonzero(new[:-1])
    return values[kept], np.searchsorted(kept, first)
