"""Two kinds of public tokenizers over many texts at once, with the bytes of every token.

Both read a text with one space put in front of it and return plain arrays: all
token ids back to back, and the number of tokens of each text. Strings of
special tokens are ordinary text.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa

# How byte-level BPE splits a text before it merges bytes.
_BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What sentencepiece writes for a space.
_SPACE = "▁"


class TokenBytes:
    """The bytes of every token id, in one buffer."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ``ids`` back to back."""
        size = self.size[ids]
        at = np.repeat(self.start[ids] - (np.cumsum(size) - size), size)
        return self.data[at + np.arange(len(at))]


def _byte_letters() -> dict[str, int]:
    """The letters by which a byte-level vocabulary writes bytes: visible ones stand for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """A byte-level BPE from the JSON text of its vocabulary file."""

    def __init__(self, vocabulary: bytes):
        import tiktoken

        model = json.loads(vocabulary)["model"]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        # Merging by rank gives the vocabulary's own tokens only if its ids follow its merges.
        merged = (model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"])
        if any(i != 256 + n for n, i in enumerate(merged)):
            raise ValueError("the ids of the byte-level vocabulary do not follow the order of its merges")
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.bytes = TokenBytes(tokens)
        self._coder = tiktoken.Encoding("byte level", pat_str=_BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of tokens of each text; ``texts`` hold the space in front."""
        found = [self._coder.encode_to_numpy(text, disallowed_special=()) for text in texts.to_pylist()]
        return np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64), np.array([len(f) for f in found], np.int64)


class PieceTokenizer:
    """A sentencepiece model; its pieces must not reach from one word into the next.

    Each distinct word of the given texts is then encoded once.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self._coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._coder.id_to_piece(i) for i in range(self._coder.get_piece_size())]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("the model has pieces that reach into a following word")
        self._space = self._coder.piece_to_id(_SPACE)
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.bytes = TokenBytes(
            [bytes([int(m[1], 16)]) if (m := byte.fullmatch(piece)) else piece.replace(_SPACE, " ").encode() for piece in pieces]
        )

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of tokens of each text; ``texts`` hold the space in front."""
        if not len(texts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        # A word begins with the first of the spaces before it.
        first = data == 0x20
        first[1:] &= data[:-1] != 0x20
        first[offsets[:-1]] = True
        starts = np.flatnonzero(first)
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(np.ascontiguousarray(data))
        ).dictionary_encode()
        # The model puts one space in front itself.
        distinct = [word[1:] for word in words.dictionary.to_pylist()]
        found = [ids or [self._space] for ids in self._coder.encode(distinct, num_threads=1)]
        size = np.array([len(ids) for ids in found], np.int64)
        flat = np.fromiter((i for ids in found for i in ids), np.int64, size.sum())
        word = words.indices.to_numpy()
        sizes = size[word]
        at = np.repeat((np.cumsum(size) - size)[word] - (np.cumsum(sizes) - sizes), sizes)
        total = np.append(0, np.cumsum(sizes))
        counts = np.diff(total[np.searchsorted(starts, offsets)])
        return flat[at + np.arange(len(at))], counts
