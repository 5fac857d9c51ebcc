"""Vectorised word scanning: byte buffers of many texts in, one 64-bit hash per word out.

The functions work on the character data of an Arrow string column, so a batch of
texts is scanned with a handful of NumPy passes and no Python loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 19  # bytes hashed at a time, which bounds the scratch memory
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_HALF = np.uint64(32)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    # A plain dictionary, as functions with a cache decorator are not sent to workers by value.
    if n in _known_powers:
        return _known_powers[n]

    def run(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    found = run(_BASE), run(pow(_BASE, -1, 1 << 64))
    if n == WINDOW:  # longer ones, for single long words, are not worth their memory
        _known_powers[n] = found
    return found


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


def text_buffer(texts) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of an Arrow string array and each text's start, with the end as last entry; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_spans(data: np.ndarray, starts: np.ndarray, is_gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never runs from one text into the next."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = is_gap[data]
    inner = starts[(starts > 0) & (starts < len(data))]
    first = gap[:-1] & ~gap[1:]
    first[inner] |= ~gap[inner + 1]
    last = ~gap[:-1] & gap[1:]
    last[inner] |= ~gap[inner]
    return np.flatnonzero(first[:-1]), np.flatnonzero(last)


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, *ends: np.ndarray, fold: np.ndarray = LOWER):
    """64-bit hash of each byte span (spans in ascending order); ``fold`` maps bytes before hashing.

    Further ``ends``, none beyond ``end``, give the hashes of shorter spans from the same starts:
    the result is then one array for each.
    """
    out = np.empty((1 + len(ends), len(begin)), dtype=np.uint64)
    i = 0
    while i < len(begin):
        base = begin[i]
        j = max(i + 1, int(np.searchsorted(end, base + WINDOW, side="right")))
        piece = data[base : end[j - 1]]
        power, inverse = _powers(max(WINDOW, 1 << max(0, len(piece) - 1).bit_length()))
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((fold[piece].astype(np.uint64) + np.uint64(1)) * power[: len(piece)], out=total[1:])
        a = begin[i:j] - base
        for row, stop in zip(out, (end, *ends)):
            row[i:j] = (total[stop[i:j] - base] - total[a]) * inverse[a]
        i = j
    out = mix(out)
    return out if ends else out[0]


def slices_by_size(texts, limit: int = 4 << 20):
    """Cut an Arrow string or binary array into runs of about ``limit`` bytes; a longer value stands alone."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0))
    begin, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield begin, i
            begin, total = i, 0
        total += int(size)
    if begin < len(sizes):
        yield begin, len(sizes)
