"""Texts cut into words and pieces, many texts at once over their UTF-8 bytes.

``A-Z`` count as ``a-z``. Sentence marks (``.,;:!?``) and line ends close a
piece; spaces and tabs part its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are cut in runs of about this many bytes, at the end of a piece.
RUN_BYTES = 1 << 20

_SPACE, _END = 0x20, 0x0A
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[0x09] = _SPACE
_PLAIN[[*b".,;:!?", *range(0x0A, 0x0E)]] = _END


def split_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """``(words, follows)`` for runs of whole pieces; ``follows`` marks words that continue their piece.

    A null is an empty text. A piece longer than a run is still kept whole.
    """
    filled = texts.cast(pa.large_string()).fill_null("")
    if not len(filled):
        return
    none, line_end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    closed = pc.binary_join_element_wise(filled, none, line_end)
    plain = _PLAIN[np.frombuffer(closed.buffers()[2], np.uint8)]
    start = 0
    while start < len(plain):
        end = start + RUN_BYTES
        while end < len(plain):
            ends = np.flatnonzero(plain[end : end + RUN_BYTES] == _END)
            if len(ends):
                end += int(ends[0])
                break
            end += RUN_BYTES
        yield _words(plain[start:end])
        start = end


def _words(run: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    dark = (run != _SPACE) & (run != _END)
    first = dark.copy()
    first[1:] &= ~dark[:-1]
    starts = np.flatnonzero(first)
    kept = run[dark]
    offsets = np.append((np.cumsum(dark) - dark)[starts], len(kept)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    piece = np.cumsum(run == _END)[starts]
    follows = np.zeros(len(starts), bool)
    follows[1:] = piece[1:] == piece[:-1]
    return words, follows
