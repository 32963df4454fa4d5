"""Vectorised views of whole text columns inside Arrow tasks.

`text_blocks` cuts an Arrow batch into blocks of whole documents of bounded byte
size, so memory in a task follows the longest document, not the batch. `words`
finds every word of a block and hashes it without a Python step per word.

Hashes are polynomial sums over random byte values modulo 2**64, finished by a
bit mixer. Equal words always have equal hashes; two different words share one
with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_PRIME = 0x9E3779B97F4A7C15
_PRIME_INVERSE = pow(_PRIME, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later blocks of the same worker."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(16, (n - 1).bit_length())
        table = np.ones(size, dtype=np.uint64)
        table[1:] = np.uint64(base)
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Block:
    """Whole documents in one byte array; document d is data[offsets[d]:offsets[d + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column (nulls count as empty) into blocks of about `block_bytes`; a longer document is a block of its own."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        yield Block(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """H with H[e] - H[s] = the hash of data[s:e] times PRIME**s."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_PRIME, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of every data[start:end], comparable across blocks."""
    return (sums[ends] - sums[starts]) * _power_table(_PRIME_INVERSE, len(sums))[starts]


@dataclass
class Words:
    """All words of a block; words of document d are first[d] .. first[d + 1] - 1."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def document_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(block: Block, lower: bool) -> Words:
    """Words are runs of bytes other than blank and tab to carriage return; `lower` folds A-Z first."""
    data = _LOWER[block.data] if lower else block.data
    solid = ~_BLANK[data]
    inner = block.offsets[(block.offsets < len(data))]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[inner] = solid[inner]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    last = block.offsets[block.offsets > 0] - 1
    closes[last] = solid[last]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(closes) + 1
    hashes = substring_hashes(prefix_hashes(data), starts, ends)
    return Words(starts, ends, np.searchsorted(starts, block.offsets), mix(hashes + (ends - starts).astype(np.uint64)))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive word hashes (len - size + 1 of them)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _power_table(_PRIME, len(hashes)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _power_table(_PRIME_INVERSE, n))
