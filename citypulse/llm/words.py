"""Words of whole texts as 64-bit hashes, computed a batch at a time.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return. Hashing works on the UTF-8 bytes of a whole
Arrow column, in chunks, so a very long text needs no more memory than many
short ones. Equal words always have equal hashes; two different words share one
with a probability near 2**-64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """Word hashes of a batch; text ``i`` holds ``hashes[begins[i]:begins[i + 1]]``."""

    hashes: np.ndarray
    begins: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < count:
        _POWERS["up"] = _powers(_BASE, max(count, _CHUNK + 4096))
        _POWERS["down"] = _powers(_BASE_INVERSE, max(count, _CHUNK + 4096))
    return _POWERS["up"], _POWERS["down"]


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _hash_chunk(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the words of all texts start and end."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SEPARATOR[raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[offsets] = True
    before = np.empty(len(raw), dtype=bool)
    before[0] = True
    np.logical_not(inside[:-1], out=before[1:])
    starts = np.flatnonzero(inside & (before | cut[:-1]))
    after = np.empty(len(raw), dtype=bool)
    after[-1] = True
    np.logical_not(inside[1:], out=after[:-1])
    ends = np.flatnonzero(inside & (after | cut[1:])) + 1
    return starts, ends


def hash_words(column: pa.Array) -> Words:
    """Hashes of the words of every text in a string column."""
    raw, offsets = utf8_bytes(column)
    starts, ends = word_spans(raw, offsets)
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _CHUNK, side="right")))
        hashes[first:last] = _hash_chunk(raw[low : ends[last - 1]], starts[first:last] - low, ends[first:last] - low)
        first = last
    return Words(hashes, np.searchsorted(starts, offsets))


_STEPS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(words: Words, size: int) -> Words:
    """Hashes of all runs of ``size`` words within each text, in order.

    A text of fewer words, but at least one, has a single shingle of all its
    words; a text without words has none.
    """
    hashes, begins = words
    counts = np.diff(begins)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    full = np.zeros(len(hashes), dtype=np.uint64)
    reach = len(hashes) - size + 1
    if reach > 0:
        for j in range(size):
            full[:reach] += hashes[j : j + reach] * _STEPS[j]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        total = np.zeros(len(short), dtype=np.uint64)
        for j in range(size - 1):
            has = counts[short] > j
            total[has] += hashes[begins[short[has]] + j] * _STEPS[j]
        full[begins[short]] = total + counts[short].astype(np.uint64)
    ends = np.zeros(len(n) + 1, dtype=np.int64)
    np.cumsum(n, out=ends[1:])
    at = np.arange(ends[-1]) + np.repeat(begins[:-1] - ends[:-1], n)
    return Words(mix(full[at]), ends)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20):
    """Cut a batch into runs of rows that hold about ``most_bytes`` of text each.

    A single longer text stays whole and forms a run of its own.
    """
    _, offsets = utf8_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        last = min(max(last, row + 1), batch.num_rows)
        yield batch.slice(row, last - row)
        row = last
