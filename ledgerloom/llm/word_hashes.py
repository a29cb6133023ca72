"""64-bit hashes of the words of many texts at once.

A text column is read as one run of bytes. A running polynomial sum over those
bytes gives the hash of any span by one subtraction, so the words of a whole
Arrow batch are hashed without a Python loop over words. Equal words have
equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Every ASCII byte that is neither a letter nor a digit separates words.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(b).isalnum() for b in range(128)]

# Bytes with A-Z lower-cased, offset by one so that no byte counts as zero.
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += np.uint64(0x20)
_LOWER += np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each text starts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses from one text into the next."""
    inside = ~separators[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | border[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | border[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, A-Z lower-cased; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + WINDOW_BYTES, "right")))
        part = data[base : ends[last - 1]]
        size = len(part)
        powers = np.full(size + 1, _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        running = np.zeros(size + 1, np.uint64)
        np.cumsum(_LOWER[part] * powers[:size], out=running[1:])
        inverse = np.full(size + 1, _BASE_INVERSE)
        inverse[0] = 1
        np.multiply.accumulate(inverse, out=inverse)
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (running[e] - running[s]) * inverse[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def word_hashes(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and the index at which each text's words start."""
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets, separators)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words than that form a single run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, np.uint64(size))
    for k in range(size):
        out = out * _BASE + words[k : k + count]
    return mix(out)


def slices_by_bytes(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes together.

    A longer text stands alone; no text is cut.
    """
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end
