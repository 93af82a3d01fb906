"""How the tokens of two tokenizers correspond, document by document and over the corpus.

Wherever a token of each ends at the same byte, the text is cut. Between two
cuts lies a group of tokens of both that cover the same bytes; all of its pairs
are linked. The cuts are found for all texts of a batch in lockstep: one vector
holds each text's place in both token lists, and every step moves the token
that ends first, or both where they end together. Long texts enter as several
lanes, so the number of steps does not depend on the longest text.

Texts are encoded once. Every block of texts keeps its distinct linked pairs;
Spark adds up in how many documents each pair is linked and hands each block
the counts of its own pairs, so nothing that grows with the corpus is held by
one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linklag.llm.tables import stored
from linklag.llm.tokenizers import ByteLevelTokenizer, PieceTokenizer

# Texts are aligned in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22
# They are encoded in slices of about this many bytes, as that step needs many times the memory of its text.
SLICE_BYTES = 1 << 20
# A lane of the lockstep covers about this many bytes.
LANE_BYTES = 1 << 10


def _advance(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From places ``a`` and ``b``, the next tokens that end together; all lanes move at once."""
    a, b = a.copy(), b.copy()
    lanes = np.arange(len(a))
    while len(lanes):
        left, right = ends_a[a[lanes]], ends_b[b[lanes]]
        a[lanes] += left < right
        b[lanes] += right < left
        lanes = lanes[left != right]
    return a, b


def align(ends_a: np.ndarray, ends_b: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups end: for every cut, the number of A tokens and of B tokens up to it.

    ``ends_a`` and ``ends_b`` are the byte offsets at which tokens end, over texts
    laid back to back that end at ``text_ends``. Both lists cover every text.
    """
    if not len(text_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Lanes start behind a cut near every so many bytes, and at every text.
    marks = np.union1d(text_ends, np.arange(LANE_BYTES, text_ends[-1], LANE_BYTES))
    last_a, last_b = _advance(ends_a, ends_b, np.searchsorted(ends_a, marks), np.searchsorted(ends_b, marks))
    stop = np.unique(last_a) + 1
    a = np.append(0, stop[:-1])
    b = np.append(0, np.unique(last_b)[:-1] + 1)
    cuts_a, cuts_b = [], []
    while len(a):
        left, right = ends_a[a], ends_b[b]
        together = left == right
        a, b = a + (left <= right), b + (right <= left)
        cuts_a.append(a[together])
        cuts_b.append(b[together])
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


@dataclass
class Aligned:
    """Token groups of consecutive texts; the arrays of groups have one entry for each group."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray
    text: np.ndarray  # the text of each group

    @property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(self.cut_a, prepend=0), np.diff(self.cut_b, prepend=0)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every linked pair as one number, the A id above the B id, and its text."""
        many_a, many_b = self.sizes
        pairs = many_a * many_b
        group = np.repeat(np.arange(len(pairs)), pairs)
        nth = np.arange(len(group)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        a = self.ids_a[(self.cut_a - many_a)[group] + nth // many_b[group]]
        b = self.ids_b[(self.cut_b - many_b)[group] + nth % many_b[group]]
        return a << 32 | b, self.text[group]

    def digests(self, texts: int) -> list[str]:
        """SHA-256 of every text's groups, written ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        many_a, many_b = self.sizes
        n = len(self.ids_a) + len(self.ids_b)
        ids, mark = np.zeros(n, np.int64), np.zeros(n, np.int64)
        ids[np.arange(len(self.ids_a)) + np.repeat(self.cut_b - many_b, many_a)] = self.ids_a
        ids[np.arange(len(self.ids_b)) + np.repeat(self.cut_a, many_b)] = self.ids_b
        ends = self.cut_a + self.cut_b
        mark[ends - many_b - 1] = 1
        mark[ends - 1] = 2
        # Digits and mark fit one machine word; unused bytes are zero.
        highest = int(ids.max(initial=0)) + 1
        written = np.array([f"{i}{c}" for c in ",|;" for i in range(highest)], "S8").view(np.uint64)
        letters = written[mark * highest + ids].view(np.uint8)
        used = letters != 0
        place = np.append(0, np.cumsum(used.reshape(-1, 8).sum(1)))
        line = letters[used].tobytes()
        out = [""] * texts
        last = np.flatnonzero(np.append(self.text[1:] != self.text[:-1], True)) if len(ends) else []
        start = 0
        for group in last:
            stop = int(place[ends[group]])
            out[self.text[group]] = hashlib.sha256(line[start : stop - 1]).hexdigest()
            start = stop
        return out


def align_texts(texts: pa.Array, coder_a: ByteLevelTokenizer, coder_b: PieceTokenizer) -> Aligned:
    """Encode and align ``texts``; those whose tokens do not give back their bytes have no groups."""
    filled = texts.cast(pa.large_string()).fill_null("")
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(empty, filled, space)
    size = pc.binary_length(spaced).to_numpy()
    data = np.frombuffer(spaced.buffers()[2], np.uint8)
    good = size > 1
    encoded = []
    for coder in (coder_a, coder_b):
        ids, count = coder.encode(spaced)
        owner = np.repeat(np.arange(len(size)), count)
        length = np.bincount(owner, coder.bytes.size[ids], len(size)).astype(np.int64)
        same = length == size
        # Texts of equal length are compared byte by byte.
        kept = same[owner]
        differs = coder.bytes.join(ids[kept]) != data[np.repeat(same, size)]
        where = np.repeat(np.arange(len(size)), np.where(same, size, 0))
        same[where[differs]] = False
        good &= same
        encoded.append((ids, owner))
    (ids_a, owner_a), (ids_b, owner_b) = encoded
    ids_a, ids_b = ids_a[good[owner_a]], ids_b[good[owner_b]]
    text_ends = np.cumsum(size[good])
    ends_a = np.cumsum(coder_a.bytes.size[ids_a])
    cut_a, cut_b = align(ends_a, np.cumsum(coder_b.bytes.size[ids_b]), text_ends)
    text = np.flatnonzero(good)[np.searchsorted(text_ends, ends_a[cut_a - 1])]
    return Aligned(ids_a, ids_b, cut_a, cut_b, text)


def _blocks(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have about ``size`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    total = np.append(0, np.cumsum(sizes, dtype=np.int64))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(total, total[row] + size, "right")) - 1)
        end = min(end, batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array, and how often each occurs."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def align_rows(
    rows: pa.RecordBatch, coder_a: ByteLevelTokenizer, coder_b: PieceTokenizer
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Links of all ``text`` of ``rows``, the row of each link, four counts for every row, and digests.

    The counts are A tokens, B tokens, groups and links.
    """
    links, owners, counts, digests = [], [], [], []
    for part in _blocks(rows, SLICE_BYTES):
        n = part.num_rows
        found = align_texts(part.column("text"), coder_a, coder_b)
        pairs, text = found.links()
        links.append(pairs)
        owners.append(text + len(digests))
        many_a, many_b = found.sizes
        counts.append([np.bincount(found.text, w, n).astype(np.int64) for w in (many_a, many_b, None, many_a * many_b)])
        digests += found.digests(n)
    return np.concatenate(links), np.concatenate(owners), np.concatenate(counts, axis=1), digests


def align_tokenizers(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align byte-level tokens (A) with sentencepiece tokens (B) of every document's text.

    ``byte_vocabulary`` and ``piece_model`` are paths of a byte-level BPE's JSON
    file and a sentencepiece model, read by the driver alone. Both tokenizers see
    the text behind one space. Returns, for every row of ``documents``:
    ``doc_id``; ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose
    pair is the most common one of its A id over all documents (ties included);
    ``count_sum``, the sum over links of the number of documents that hold the
    pair; and ``groups_sha256``, a digest of the groups.

    Null and empty texts, and texts that a tokenizer cannot give back byte by
    byte, have zeros and an empty digest. Repeated rows count as documents of
    their own. Other columns play no part.
    """
    spark = documents.sparkSession
    files = []
    for path in (byte_vocabulary, piece_model):
        with open(path, "rb") as file:
            files.append(file.read())
    vocabularies = spark.sparkContext.broadcast(files)
    kind = documents.schema["doc_id"].dataType
    codec = "zstd"
    long_list = pa.list_(pa.int64())
    arrow = pa.schema(
        [
            ("block", pa.int64()),
            ("ids", pa.list_(to_arrow_type(kind))),
            ("numbers", long_list),
            ("digests", pa.list_(pa.string())),
            ("pairs", long_list),
            ("holders", long_list),
            ("packed", pa.binary()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = ByteLevelTokenizer(vocabularies.value[0]), PieceTokenizer(vocabularies.value[1])
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in _blocks(batch, BLOCK_BYTES):
                links, text, per_text, digests = align_rows(rows, *coders)
                pairs, place = np.unique(links, return_inverse=True)
                # Each document's distinct pairs, and its number of links of each.
                held, times = _runs(np.sort(text << 32 | place))
                place, text = held & 0xFFFFFFFF, held >> 32
                numbers = np.stack([np.bincount(text, minlength=rows.num_rows), *per_text]).astype(np.int64)
                # Steps from one pair to the next are small numbers, which pack well.
                packed = pa.compress(np.append(np.diff(place, prepend=0), times).astype(np.int32).tobytes(), codec, asbytes=True)
                columns = [
                    [block],
                    [rows.column("doc_id").to_pylist()],
                    [numbers.ravel()],
                    [digests],
                    [pairs],
                    [np.bincount(place, minlength=len(pairs))],
                    [packed],
                ]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow)
                block += 1

    schema = (
        f"block bigint, ids array<{kind.simpleString()}>, numbers array<bigint>, digests array<string>,"
        " pairs array<bigint>, holders array<bigint>, packed binary"
    )
    blocks = stored(documents.select("doc_id", "text").mapInArrow(encode, schema), "token-groups")

    entries = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "_e"))
    entries = entries.select("block", "place", F.col("_e.pairs").alias("pair"), F.col("_e.holders").alias("holders"))
    counts = stored(entries.groupBy("pair").agg(F.sum("holders").alias("count")), "token-pairs")
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("count").alias("highest"))
    judged = counts.withColumn("token", token).join(highest, "token").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = (
        entries.select("block", "place", "pair")
        .join(judged, "pair")
        .groupBy("block")
        .agg(F.collect_list(F.struct("place", "count", "best")).alias("known"))
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                numbers = row["numbers"].values.to_numpy().reshape(5, -1)
                n = numbers.shape[1]
                count, best = np.zeros((2, len(row["known"].values or []) if row["known"].is_valid else 0), np.int64)
                if len(count):
                    known = row["known"].values
                    at = known.field("place").to_numpy()
                    count[at] = known.field("count").to_numpy()
                    best[at] = known.field("best").to_numpy(zero_copy_only=False)
                held = int(numbers[0].sum())
                raw = pa.decompress(row["packed"].as_py(), 8 * held, codec, asbytes=True) if held else b""
                steps, times = np.frombuffer(raw, np.int32).astype(np.int64).reshape(2, -1)
                place, text = np.cumsum(steps), np.repeat(np.arange(n), numbers[0])
                sums = []
                for value in (best, count):
                    total = np.zeros(n, np.int64)
                    np.add.at(total, text, value[place] * times)
                    sums.append(total)
                columns = [row["ids"].values, *numbers[1:], *sums, row["digests"].values]
                yield pa.record_batch(columns, names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    out = ", ".join(f"{name} bigint" for name in names[1:-1])
    joined = blocks.select("block", "ids", "numbers", "digests", "packed").join(known, "block", "left")
    return joined.mapInArrow(finish, f"doc_id {kind.simpleString()}, {out}, groups_sha256 string")
