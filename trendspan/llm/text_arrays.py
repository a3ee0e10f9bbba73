"""Whole Arrow batches of text as NumPy arrays: bytes, words, hashes of windows.

The helpers run inside ``mapInArrow`` tasks. They see a batch as one byte
array with document offsets, so a document of any length is handled whole and
no Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; a longer document is one slice by itself.
SLICE_BYTES = 1 << 20


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: ASCII white space: space, tab to carriage return.
SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Lower-cases A to Z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_rng = np.random.default_rng(20_240_601)
#: One random odd number for each byte value.
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LEFT, _RIGHT, _STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)


def text_of(batch: pa.RecordBatch, name: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and the offset of each row (one more at the end); null is empty."""
    column = batch.column(batch.schema.get_field_index(name))
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], name: str = "text",
           most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split batches into runs of whole rows with about ``most`` text bytes: (rows, bytes, offsets)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_of(batch, name)
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
            at = end


def words_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the number of the first word of each row (one more at the end)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def stirred(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _STIR
    return x ^ (x >> np.uint64(29))


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = data[np.repeat(starts, lengths) + place]
    weights = stirred(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * _LEFT) | np.uint64(1)
    return stirred(np.add.reduceat(stirred(BYTE_CODES[letters]) * weights[place], first) + lengths.astype(np.uint64))


def window_codes(codes: np.ndarray, length: int, span: int = 1) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` consecutive codes.

    Windows double in length; the last step joins two windows that overlap.
    ``codes`` may already be hashes of windows of ``span`` codes, a power of two.
    """
    while span * 2 <= length:
        codes = stirred(codes[:-span] * _LEFT + codes[span:] * _RIGHT) if len(codes) > span else codes[:0]
        span *= 2
    if rest := length - span:
        codes = stirred(codes[:-rest] * _LEFT + codes[rest:] * _RIGHT) if len(codes) > rest else codes[:0]
    return codes


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The least value of every window of ``length`` consecutive values."""
    span = 1
    while span * 2 <= length:
        values = np.minimum(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    if rest := length - span:
        values = np.minimum(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values


def rows_of(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of the given columns with exactly the given types."""
    return pa.record_batch([pa.array(columns[f.name], f.type) if not isinstance(columns[f.name], pa.Array)
                            else columns[f.name].cast(f.type) for f in schema], schema=schema)
