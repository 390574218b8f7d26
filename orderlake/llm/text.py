"""Texts as numpy arrays: bytes, words and their hashes, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is taken alone.
PART_BYTES = 4_000_000
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``PART_BYTES`` of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column).fill_null("")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + PART_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text starts (and the last ends)."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets.astype(np.int64) - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (multiply and shift)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, where they start, and how many words lie before each text.

    ``separators`` tells for each byte value whether it separates words. A hash is
    a sum of the word's bytes, each weighed by its place.
    """
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_of_texts = offsets[:-1][offsets[:-1] < len(data)]
    first[starts_of_texts] |= inside[starts_of_texts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    places = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    weights = mix(np.arange(1, places.max() + 2, dtype=np.uint64)) | np.uint64(1)
    values = (data[starts[0] :].astype(np.uint64) + np.uint64(1)) * weights[places]
    values[~inside[starts[0] :]] = 0
    return mix(np.add.reduceat(values, starts - starts[0])), starts, np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring words."""
    count = max(len(hashes) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = mix(total + hashes[k : k + count] + np.uint64(k + 1))
    return total
