"""A bidirectional index over one sequence of word ids, for phrases of a bounded length.

The suffixes of the sequence are sorted by their first words; the word before
each suffix, in that order, is the Burrows-Wheeler transform (BWT). All places
of a phrase form one interval of suffixes. Putting a word in front of the
phrase maps its interval to the new one by ranks in the BWT, so phrases are
listed with their counts by growing intervals and never by reading the text
again. A second index over the reversed sequence, kept in step, knows the words
that follow a phrase.

Word 0 is a break: phrases never hold one. The sequence begins with a break.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Suffixes are sorted by this many words, so phrases can be this long less one.
SORTED_WORDS = 8


def _sorted_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the pairs, and the rank of every pair among the distinct ones."""
    n = len(first)
    bits = np.uint64(max(1, n.bit_length()))
    pairs = first.astype(np.uint64) << bits | second.astype(np.uint64)
    if 3 * int(bits) <= 64:  # the position fits beside the pair, and plain sorting is fastest
        keys = np.sort(pairs << bits | np.arange(n, dtype=np.uint64))
        order = (keys & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    else:
        order = np.argsort(pairs, kind="stable")
    ordered = pairs[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return order, rank


@dataclass
class _Transform:
    bwt: np.ndarray
    runs: np.ndarray  # number of the run of equal words that each place of the BWT lies in
    places: np.ndarray  # (word, place in the BWT), sorted: gives a word's rank at any place
    bits: int

    @classmethod
    def of(cls, text: np.ndarray) -> _Transform:
        rank, width, order = text, 1, None
        while width < SORTED_WORDS:
            order, rank = _sorted_pairs(rank, np.roll(rank, -width))
            width *= 2
        bwt = text[order - 1]
        bits = max(1, len(text).bit_length())
        places = np.sort(bwt.astype(np.uint64) << np.uint64(bits) | np.arange(len(text), dtype=np.uint64))
        return cls(bwt, np.cumsum(np.append(False, bwt[1:] != bwt[:-1])), places, bits)

    def before(self, words: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the interval of ``word + phrase`` begins, for phrases whose interval begins at ``place``."""
        return np.searchsorted(self.places, words.astype(np.uint64) << np.uint64(self.bits) | place.astype(np.uint64))

    def only_word(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that stands before all suffixes of an interval; 0 if they differ or it is a break."""
        return np.where(self.runs[low] == self.runs[high - 1], self.bwt[low], 0)


@dataclass
class Phrases:
    """Phrases of one length: word ids by column, occurrences, and their only neighbours (0: none)."""

    words: np.ndarray
    count: np.ndarray
    left: np.ndarray
    right: np.ndarray


def phrases(
    text: np.ndarray, longest: int, worth: Callable[[np.ndarray], np.ndarray] | None = None
) -> Iterator[Phrases]:
    """All phrases of ``text`` of 2 to ``longest`` words, shortest first.

    ``worth`` gets the word ids of new phrases and says which to keep and grow.
    """
    if longest >= SORTED_WORDS:
        raise ValueError(f"phrases can have at most {SORTED_WORDS - 1} words")
    if not text.any():
        return
    # Numbered by the words that occur, so that no number exceeds the text's length.
    ids, text = np.unique(text, return_inverse=True)
    forward, backward = _Transform.of(text), _Transform.of(text[::-1])
    # Suffixes are sorted, so those that begin with one word follow each other.
    word, count = np.unique(text, return_counts=True)
    low = np.cumsum(count) - count
    real = word > 0
    words, count, low = word[real][:, None], count[real], low[real]
    reverse_low = low
    for _ in range(longest - 1):
        # Every place of every interval, with the word in front of it.
        owner = np.repeat(np.arange(len(count)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[owner]
        bits = np.uint64(forward.bits)
        grown = np.sort(owner.astype(np.uint64) << bits | forward.bwt[place].astype(np.uint64))
        begin = np.flatnonzero(np.append(True, grown[1:] != grown[:-1])) if len(grown) else np.zeros(0, np.int64)
        more = np.diff(np.append(begin, len(grown)))
        owner = (grown[begin] >> bits).astype(np.int64)
        front = (grown[begin] & np.uint64((1 << forward.bits) - 1)).astype(np.int64)
        # In the reversed index the places of a phrase are sorted by the word in front of it.
        reverse_low = reverse_low[owner] + begin - (np.cumsum(count) - count)[owner]
        low = forward.before(front, low[owner])
        words, count = np.column_stack([front, words[owner]]), more
        keep = front > 0
        if worth is not None:
            keep[keep] = worth(ids[words[keep]])
        words, count, low, reverse_low = words[keep], count[keep], low[keep], reverse_low[keep]
        if not len(count):
            return
        left, right = forward.only_word(low, low + count), backward.only_word(reverse_low, reverse_low + count)
        yield Phrases(ids[words], count, ids[left], ids[right])
