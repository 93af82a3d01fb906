"""Surface features of whole texts: what kind of characters and words they hold, and how words repeat."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linklag.llm.shingles import word_hashes

# Longer texts are counted in parts of this many bytes; a word that lies over a cut counts as two.
PART_BYTES = 1 << 20

FEATURES = (
    "words",  # logarithm of their number
    "bytes_per_word",
    "upper",  # share of A-Z among A-Z and a-z
    "digits",  # shares of all bytes from here on
    "stops",
    "exclamations",
    "bars",
    "symbols",
    "beyond_ascii",
    "lines",  # line ends for each word
    "repeated",  # share of words that equal the one before
    "alternating",  # share of words that equal the one before that
)

_OTHER, _LOWER, _UPPER, _DIGIT, _STOP, _EXCLAMATION, _BAR, _SYMBOL, _BEYOND, _LINE, _WHITE = range(11)
_CLASS = np.full(256, _OTHER, np.int64)
_CLASS[33:127] = _SYMBOL
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = _LOWER, _UPPER, _DIGIT, _BEYOND
_CLASS[[*b".,;:?'\"-()"]] = _STOP
_CLASS[[*b" \t\x0b\x0c\r"]] = _WHITE
_CLASS[ord("!")], _CLASS[ord("|")], _CLASS[ord("\n")] = _EXCLAMATION, _BAR, _LINE
_CLASSES = 11


def feature_rows(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` for every text; nulls and texts without words give zeros."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    # Parts never cross texts, so a text's features do not depend on its neighbours.
    parts = np.maximum(1, -(-np.diff(offsets) // PART_BYTES))
    text = np.repeat(np.arange(len(texts)), parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    edges = np.append(offsets[text] + nth * PART_BYTES, offsets[-1])
    found = np.zeros((len(text), _CLASSES + 3))
    part = 0
    while part < len(text):
        end = max(part + 1, int(np.searchsorted(edges, edges[part] + PART_BYTES, "right")) - 1)
        end = min(end, len(text))
        cuts = edges[part : end + 1]
        found[part:end] = _counts(data[cuts[0] : cuts[-1]], cuts - cuts[0])
        part = end
    counts = np.zeros((len(texts), found.shape[1]))
    np.add.at(counts, text, found)

    chars, (words, repeated, alternating) = counts[:, :_CLASSES], counts[:, _CLASSES:].T
    size, some = np.maximum(chars.sum(1), 1), np.maximum(words, 1)
    columns = [
        np.log1p(words),
        (size - chars[:, _WHITE] - chars[:, _LINE]) / some,
        chars[:, _UPPER] / np.maximum(chars[:, _UPPER] + chars[:, _LOWER], 1),
        *(chars[:, kind] / size for kind in (_DIGIT, _STOP, _EXCLAMATION, _BAR, _SYMBOL, _BEYOND)),
        chars[:, _LINE] / some,
        repeated / some,
        alternating / some,
    ]
    return np.where(words[:, None] > 0, np.stack(columns, axis=1), 0.0)


def _counts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bytes of each class, words, and repeated words between consecutive ``edges``."""
    n = len(edges) - 1
    owner = np.repeat(np.arange(n) * _CLASSES, np.diff(edges))
    kinds = np.bincount(owner + _CLASS[data], minlength=n * _CLASSES).reshape(n, _CLASSES)
    words, before = word_hashes(data, edges)
    columns = [np.diff(before)]
    for back in (1, 2):
        same = np.zeros(len(words) + 1, np.int64)
        same[1 + back :] = words[back:] == words[:-back]
        # A word has no predecessor in another text.
        first = np.unique(before[:-1, None] + np.arange(back))
        same[1 + first[first < len(words)]] = 0
        total = np.cumsum(same)
        columns.append(total[before[1:]] - total[before[:-1]])
    return np.column_stack([kinds, *columns])


def text_features(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document and its ``features``, an array in the order of :data:`FEATURES`."""
    rows = documents.select("text", *keep)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = feature_rows(batch.column(0))
            cuts = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES))
            features = pa.ListArray.from_arrays(cuts, pa.array(found.ravel()))
            yield pa.record_batch([*batch.columns[1:], features], names=[*keep, "features"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(count, f"{schema}, features array<double>")
