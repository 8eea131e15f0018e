"""Words of UTF-8 texts as arrays, for the steps that run inside tasks.

A word is a run of bytes other than blank and the control characters 9 to 13.
Words are hashed for a whole stretch of texts at once: a prefix sum of
``table[byte] * base**position`` gives every word's polynomial hash by one
subtraction, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in stretches of about this many bytes, which bounds the
# memory of a task whatever the size of a batch or of a single text.
STRETCH = 1 << 20

def _all_but(*breaks: int) -> np.ndarray:
    out = np.ones(256, bool)
    out[list(breaks)] = False
    return out


IN_WORD = _all_but(32, 9, 10, 11, 12, 13)
IN_LINE = _all_but(10)
# Letters, digits and all bytes of characters outside ASCII.
IN_TERM = _all_but(*range(48), *range(58, 65), *range(91, 97), *range(123, 128))
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_TABLES: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _TABLES or len(_TABLES[0]) < n:
        size = max(n, STRETCH + 1)
        _TABLES[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)]
    return _TABLES


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its texts.

    Nulls count as empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def stretches(offsets: np.ndarray, limit: int = STRETCH) -> Iterator[tuple[int, int]]:
    """Split texts into runs ``first, end`` of at most ``limit`` bytes, or one text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end
        first = end


def _cuts(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about a stretch that never cut a word."""
    at, n = 0, len(data)
    while at < n:
        end = at + STRETCH
        if end < n:
            gaps = np.flatnonzero(~inside[data[at:end]])
            starts = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "right")]
            end = max([int(gaps[-1]) + at + 1] if len(gaps) else [0], [int(starts[-1])] if len(starts) else [0])[0]
            if end <= at:  # one word longer than a stretch
                later = np.flatnonzero(~inside[data[at:]])
                nexts = offsets[np.searchsorted(offsets, at, "right"):]
                end = min([n, *(int(x[0]) + plus for x, plus in ((later, at + 1), (nexts, 0)) if len(x))])
        yield at, min(end, n)
        at = min(end, n)


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False,
               runs: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word: 64-bit hashes, start bytes, and offsets of each text's words.

    ``fold_case`` treats A-Z as a-z; ``runs`` tells which bytes a word has
    (``IN_LINE`` gives lines that aren't empty, ``IN_TERM`` words without punctuation).  Equal words have equal hashes
    in every process and on every machine.
    """
    values, hashes, starts = _VALUES[fold_case], [], []
    for low, high in _cuts(data, offsets, runs):
        piece = data[low:high]
        inside = runs[piece]
        edge = np.zeros(len(piece) + 1, bool)
        edge[0] = edge[-1] = True
        edge[offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        powers, inverse = _power_tables(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * powers[:len(piece)], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(np.uint64)))
        starts.append(begin + low)
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return hashes, starts, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of every text's runs of ``width`` words, and their offsets.

    Case is folded (A-Z).  A text with fewer words has one shingle, its whole
    sequence; a text without words has none.
    """
    words, _, word_offsets = hash_words(data, offsets, fold_case=True)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs += words[k:k + n] * factors[k]
    runs = mix(runs)
    sets, sizes = [], np.zeros(len(offsets), np.int64)
    for i, (a, b) in enumerate(zip(word_offsets[:-1].tolist(), word_offsets[1:].tolist())):
        if b - a >= width:
            own = np.sort(runs[a:b - width + 1])
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            short = words[a:b] * factors[:b - a]
            own = mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum(sizes)
