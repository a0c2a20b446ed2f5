"""Words of many texts at once, as NumPy arrays over an Arrow string column.

A word is a run of bytes that no separator interrupts. All arrays cover a whole
batch of texts, so the cost per word is a few vector operations and no Python
object is made for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text whose arrays are built together.
CHUNK_BYTES = 2 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_ODD = [int(x) | 1 for x in _RANDOM.integers(2**62, 2**63, 4, dtype=np.uint64)]


def byte_map(separators: bytes, lower_case: bool = False) -> np.ndarray:
    """Table from each byte to the byte that stands for it; separators become 0x20."""
    table = np.arange(256, dtype=np.uint8)
    if lower_case:
        table[65:91] += 32
    table[list(separators)] = 32
    return table


#: Words between white space: runs of ``[^\x20\x09-\x0D]``.
SPACES = byte_map(b" \t\n\v\f\r")
#: Lower-cased words of letters and digits: runs of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]``.
LETTERS_DIGITS = byte_map(
    bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)), lower_case=True
)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if len(known) <= CHUNK_BYTES * 2:
            _powers[base] = known
    return known[:n]


def _inverse(base: int) -> int:
    return pow(base, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that order and low bits look random."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of a batch of texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def spans(self, starts: np.ndarray, lengths: np.ndarray | int, family: int = 0) -> np.ndarray:
        """A 64-bit hash of the ``lengths`` words from each of ``starts``; ``family`` picks the function."""
        base = _ODD[1 + family]
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * powers(base, len(self.hashes)), out=sums[1:])
        return mixed((sums[starts + lengths] - sums[starts]) * powers(_inverse(base), len(sums))[starts])


def words_of(texts: pa.Array, table: np.ndarray = SPACES) -> Words:
    """Words of every text of an Arrow string column; a null text has none."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = table[data]
    inside = data != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets).astype(np.int64)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first)
    base = _ODD[0]
    codes = _BYTE_CODES[data]
    codes[~inside] = 0
    codes *= powers(base, len(data))
    hashes = mixed(np.add.reduceat(codes, starts) * powers(_inverse(base), len(data))[starts])
    return Words(hashes, first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; nulls are empty."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``CHUNK_BYTES`` of text, whole rows each."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed longs that Spark stores."""
    return pa.array(x.view(np.int64))
