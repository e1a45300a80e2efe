"""MinHash signatures, their bands, and sequential Bayesian comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from shopledger.llm.words import mixed

#: Hashes compared before the next look at whether a pair can still be similar enough.
STEP = 32


def multipliers(hashes: int) -> np.ndarray:
    return np.random.default_rng(1137).integers(1, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(values: np.ndarray, first: np.ndarray, hashes: int) -> np.ndarray:
    """One row of ``hashes`` minima for every text that has values, in order."""
    begins = first[:-1][np.diff(first) > 0]
    out = np.empty((len(begins), hashes), np.uint32)
    if len(begins):
        for i, a in enumerate(multipliers(hashes)):
            out[:, i] = np.minimum.reduceat(values * a, begins) >> np.uint64(32)
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` hashes; equal keys mean equal bands."""
    bands = signature.shape[1] // rows
    parts = signature[:, :bands * rows].reshape(len(signature), bands, rows).astype(np.uint64)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(rows):
        key = mixed(key * np.uint64(0x100000001B3) + parts[:, :, k])
    return key.view(np.int64)


def bands_for(similarity: float, rows: int, miss: float) -> int:
    """How many bands of ``rows`` hashes lose a pair of this similarity with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-similarity**rows))


def least_matches(hashes: int, similarity: float, miss: float) -> list[tuple[int, int]]:
    """After each step, the hashes seen and the fewest matches with which a pair stays.

    With every similarity equally likely beforehand, a pair with fewer matches
    reaches ``similarity`` with a probability below ``miss``.
    """
    grid = (np.arange(20000) + 0.5) / 20000
    out = []
    for n in [*range(STEP, hashes, STEP), hashes]:
        m = np.arange(n + 1)[:, None]
        weight = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(weight - weight.max(1, keepdims=True))
        above = weight[:, grid >= similarity].sum(1) / weight.sum(1)
        out.append((n, int(np.argmax(above >= miss))))
    return out


def may_be_similar(a: np.ndarray, b: np.ndarray, fewest: list[tuple[int, int]],
                   left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of rows ``left`` of a and ``right`` of b stay through all steps (indices into the pairs)."""
    stay, matches, seen = np.arange(len(left)), np.zeros(len(left), np.int32), 0
    for n, least in fewest:
        if not len(stay):
            break
        matches += (a[left[stay], seen:n] == b[right[stay], seen:n]).sum(1, dtype=np.int32)
        ok = matches >= least
        stay, matches, seen = stay[ok], matches[ok], n
    return stay


def to_binary(signature: np.ndarray) -> pa.Array:
    """Signatures as one binary value a row."""
    width = signature.shape[1] * 4
    offsets = np.arange(len(signature) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(signature), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(signature))])


def from_binary(column: pa.Array, hashes: int) -> np.ndarray:
    """Signatures back from a column without nulls."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)
    begin = offsets[column.offset] // 4 if len(column) else 0
    data = np.frombuffer(column.buffers()[2], np.uint32) if len(column) else np.zeros(0, np.uint32)
    return data[begin:begin + len(column) * hashes].reshape(len(column), hashes)
