"""Word shingles of whole texts as 64-bit hashes, computed over Arrow buffers.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return; ``A-Z`` count as ``a-z``. The hashing works on
the UTF-8 bytes of many texts at once, so its cost is a few passes of numpy
over the bytes and does not depend on how long single texts are. Two different
shingles share a hash with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in runs of about this many bytes, to bound the memory of a task.
RUN_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE_CODE = mix((_LOWER + np.uint64(1)) * _ODD)
_BYTE_CODE[_WHITE] = 0


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of consecutive texts, and the number of words before each text.

    ``data`` holds the texts' UTF-8 bytes back to back; text ``i`` is
    ``data[offsets[i]:offsets[i + 1]]``. The second array has one entry more
    than there are texts.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    dark = ~_WHITE[data]
    first = dark.copy()
    first[1:] &= ~dark[:-1]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] |= dark[edges]
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # A byte's weight depends on its place in its word.
    place = np.arange(n, dtype=np.int64)
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, n)))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _ODD))
    # White space weighs nothing, so each sum covers one word.
    words = mix(np.add.reduceat(_BYTE_CODE[data] * powers[place], starts))
    return words, np.searchsorted(starts, offsets).astype(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` for every text of an Arrow string column.

    A text of fewer than ``width`` words has one shingle, its whole sequence;
    one without words, or a null, has none.
    """
    texts = texts.cast(pa.large_string())
    lengths = np.asarray(texts.is_valid())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        end = min(end, len(texts))
        run = offsets[row : end + 1]
        words, before = word_hashes(data[run[0] : run[-1]], run - run[0])
        grams = combine(words, width)
        for i in range(row, end):
            a, b = before[i - row], before[i - row + 1]
            if a == b or not lengths[i]:
                yield i, np.zeros(0, np.uint64)
            elif b - a < width:
                yield i, combine(np.append(words[a:b], np.full(width - (b - a), b - a, np.uint64)), width)
            else:
                yield i, np.unique(grams[a : b - width + 1])
        row = end


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive word hashes."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out * _ODD + words[k : k + n])
    return out
