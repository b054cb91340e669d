"""Word positions and hashes of whole Arrow text columns, without a Python string per word.

Spark deals out the rows; inside a task these helpers read the column's UTF-8
buffer as one numpy array.  A word is a maximal run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return, so words of every
script are found, and a null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about `size` bytes of text (or values, for a list column); a longer row is its own slice."""
    for batch in batches:
        if batch.num_rows:
            offsets = _offsets(batch.column(column))
            row = 0
            while row < batch.num_rows:
                stop = max(row + 1, int(np.searchsorted(offsets[1:], offsets[row] + size, side="right")))
                yield batch.slice(row, stop - row)
                row = stop


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one entry more than texts)."""
    offsets = _offsets(column)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; all other bytes unchanged."""
    return data + (((data - np.uint8(65)) < 26).view(np.uint8) << 5)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[start : start + size] of every span, one after the other."""
    ends = np.cumsum(sizes)
    places = np.repeat(starts - ends + sizes, sizes)
    places += np.arange(len(places))
    return values[places]


@dataclass
class Words:
    """Words of a block: byte spans, and the index of each text's first word (one entry more than texts)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every block.  Reads eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        left = self.end - self.start
        out = mix(left.astype(np.uint64) + np.uint64(_BASE))
        at, rows = self.start, slice(None)
        while len(at):
            out[rows] = mix(out[rows] ^ (eight[at] & _MASKS[np.minimum(left, 8)]))
            more = np.flatnonzero(left > 8)
            rows = more if isinstance(rows, slice) else rows[more]
            at, left = at[more] + 8, left[more] - 8
        return out


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    solid = np.ones(len(data) + 1, bool)
    np.logical_not((data == 32) | ((data - np.uint8(9)) < 5), out=solid[:-1])
    solid[-1] = False
    starts = solid[:-1].copy()
    starts[1:] &= ~solid[:-2]
    inner = offsets[offsets < len(data)]
    starts[inner] = solid[inner]
    ends = solid[:-1] & ~solid[1:]
    last = inner[inner > 0] - 1
    ends[last] = solid[last]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` neighbouring word hashes, by the run's first word."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - length + 1].copy()
    for k in range(1, length):
        out *= np.uint64(_BASE)
        out += hashes[k : k + len(out)]
    return mix(out)
