"""Joining documents on the Jaccard similarity of their word shingles with a token-group matrix."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linklag.llm.components import connected_components
from linklag.llm.groups import sorted_parts, spanning_labels
from linklag.llm.shingles import mix, shingle_sets
from linklag.llm.tables import stored

# Shingle counts are kept by the top bits of the shingle's hash, in slices for the shuffle.
COUNTER_BITS = 20
SLICES = 256
# Shingles that one group of documents holds, about.
GROUP_SHINGLES = 1 << 16
# Queries that one task compares with a group, about.
QUERIES = 1 << 12
# A document must share this many of its rarest shingles with a group, and one more for every so many shingles.
SHARED, SHARED_PER = 1, 64
# Bits of the filter that keeps documents without candidates out of the last shuffle (1 MB).
FILTER_BITS = 23


def shingle_weights(documents: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur over all documents, as powers of two for 2^20 classes of hashes.

    The classes only put shingles in an order, rare ones first, so it does no
    harm that shingles share one. The driver gets 1 MB at any corpus size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, shingles in shingle_sets(batch.column("text"), width):
                np.add.at(total, shingles >> np.uint64(64 - COUNTER_BITS), 1)
        parts = [part.astype(np.uint32).tobytes() for part in total.reshape(SLICES, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES)), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                totals[at] = totals.get(at, 0) + np.frombuffer(counts, np.uint32).astype(np.float64)
        for at, total in totals.items():
            level = np.log2(np.maximum(total, 1)).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([level], pa.binary())], ["slice", "counts"])

    schema = "slice bigint, counts binary"
    slices = documents.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    levels = np.zeros((SLICES, (1 << COUNTER_BITS) // SLICES), np.uint8)
    for row in slices:
        levels[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return levels.ravel()


def _kind(shingles: np.ndarray) -> int:
    """A number that similar sets often share, made of two minimum hashes."""
    lowest = [mix(shingles ^ np.uint64(k)).min(keepdims=True) for k in (1, 2)]
    return mix(lowest[0] * np.uint64(3) + lowest[1]).view(np.int64)[0]


def _signatures(width: int):
    """Size, fingerprint and kind of the shingle set of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 4), np.int64)
            for i, shingles in shingle_sets(batch.column("text"), width):
                rows[i, 0] = len(shingles)
                rows[i, 1:3] = np.frombuffer(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), np.int64)
                if len(shingles):
                    rows[i, 3] = _kind(shingles)
            columns = [batch.column("doc_id"), *(pa.array(rows[:, k].copy()) for k in range(4))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "print", "check", "alike"])

    return run


def _rarest(width: int, percent: int, levels, wanted):
    """One row for each of the rarest shingles of every wanted document.

    Of two sets that reach the threshold, each misses so few shingles of the
    other that their rarest ``size - ceil(threshold * size) + k`` have ``k`` in common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value.astype(np.uint64) << np.uint64(56)
        for batch in _among(wanted, batches):
            ids, tokens, kinds, held = [], [], [], 0
            for i, shingles in shingle_sets(batch.column("text"), width):
                n = len(shingles)
                if n:
                    ranked = level[shingles >> np.uint64(64 - COUNTER_BITS)] | (shingles >> np.uint64(8))
                    take = n - -(-percent * n // 100) + SHARED + n // SHARED_PER
                    tokens.append(shingles[np.argpartition(ranked, take - 1)[:take]].view(np.int64))
                    ids.append(np.full(take, batch.column("doc_id")[i].as_py()))
                    kinds.append(np.full(take, _kind(shingles)))
                    held += take
                if held > 1 << 16 or (held and i == batch.num_rows - 1):
                    columns = [pa.array(np.concatenate(column)) for column in (ids, tokens, kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token", "kind"])
                    ids, tokens, kinds, held = [], [], [], 0

    return run


PLACE = f"pmod(xxhash64(doc_id), {1 << FILTER_BITS})"


def _bitmap(documents: DataFrame):
    """A bitmap with a bit for the hash of every ``doc_id``, on its way to all tasks."""
    words = documents.groupBy(F.expr(f"shiftright({PLACE}, 6)").alias("word"))
    words = words.agg(F.bit_or(F.expr(f"shiftleft(1L, int({PLACE} & 63))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return documents.sparkSession.sparkContext.broadcast(bitmap)


def _among(wanted, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose bit is set: all wanted documents and few others."""
    for batch in batches:
        at = batch.column("place").to_numpy()
        yield batch.filter(pa.array((wanted.value[at >> 6] >> (at & 63)) & 1 == 1)).select(["doc_id", "text"])


class _Group:
    """The members of a group, ready to be compared with any number of shingle sets."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(shingles) for shingles in sets])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.owner = owner[order]
        self.union, self.first = np.unique(tokens[order], return_index=True)
        self.last = np.append(self.first[1:], len(tokens))
        self.label = spanning_labels(np.array([self.linked(shingles) for shingles in sets]))
        self.ids = np.array(ids, np.int64)

    def linked(self, query: np.ndarray) -> np.ndarray:
        """Which members reach the threshold with ``query``."""
        at = np.searchsorted(self.union, query)
        at = at[self.union[np.minimum(at, len(self.union) - 1)] == query]
        if 100 * len(at) < self.percent * len(query):
            return np.zeros(len(self.sizes), bool)
        length = self.last[at] - self.first[at]
        places = np.repeat(self.first[at] - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(self.owner[places], minlength=len(self.sizes))
        return 100 * shared >= self.percent * (len(query) + self.sizes - shared)


def _open_groups(width: int, percent: int):
    """Compare the members of each group with each other and with the queries sent to it.

    The group's union of shingles bounds what a query can share with any
    member; only a query that shares enough with the union is held against the
    members. Of the links found, a spanning forest leaves the task. Members
    come before queries, so only they are held in memory; queries pass by.
    """

    def links(a: list, b: list) -> pa.RecordBatch:
        a, b = (np.concatenate([np.zeros(0, np.int64), *ids]) for ids in (a, b))
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(sorted_parts(batches, "grp"), itemgetter(0)):
            ids, sets, group = [], [], None
            for _, part in parts:
                a, b = [], []
                who = part.column("doc_id").to_numpy()
                asks = part.column("asks").to_numpy(zero_copy_only=False)
                for i, shingles in shingle_sets(part.column("text"), width):
                    if not asks[i]:
                        ids.append(who[i])
                        sets.append(shingles)
                        continue
                    group = group or _Group(ids, sets, percent)
                    hit = np.unique(group.label[group.linked(shingles)])
                    a.append(np.full(len(hit), who[i]))
                    b.append(group.ids[hit])
                if a:
                    yield links(a, b)
            group = group or _Group(ids, sets, percent)
            yield links([group.ids], [group.ids[group.label]])

    return run


def _shared_out(visits: DataFrame) -> DataFrame:
    """``visits`` with the queries of busy groups dealt out to several groups that all have the same members."""
    busy = visits.where("asks").groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("parts")).where("parts > 1")
    query = F.array(F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    part = F.explode(F.when(F.col("asks"), query).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    # There is at most one busy group for every QUERIES visits.
    spread = visits.join(F.broadcast(busy), "grp").select("doc_id", "grp", "asks", part.alias("part"))
    spread = spread.select("doc_id", F.xxhash64("grp", "part").alias("grp"), "asks")
    return visits.join(F.broadcast(busy), "grp", "left_anti").select("doc_id", "grp", "asks").unionByName(spread)


def join_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents(doc_id, text)``.

    Two documents link when the Jaccard similarity of their sets of distinct
    ``width``-word shingles is at least ``percent`` hundredths; a document with
    fewer words has one shingle, its whole sequence, and one without words (or
    a null text) has none and links with nothing. ``component_id`` is the
    smallest ``doc_id`` reachable by links. The join is exact: no link is
    missed. Rows that share a ``doc_id`` are one document; if their texts
    differ in length, links of the shorter ones can be missed. Rows without a
    ``doc_id`` link with nothing and have no component.

    1. Documents with equal sets become one.
    2. Similar documents (by two minimum hashes, and by those of the documents
       that they share rare shingles with) form groups of bounded size.
       Where they fill several groups, one of them is sent to all these groups
       first. Most of a large crowd of near copies is then known to be linked,
       and linked documents never look for each other again.
    3. The token-group matrix holds, for each group, the union of its members'
       rarest shingles. A document is a query to a group if the union has
       enough of its own rarest shingles and the sizes fit; all others cannot
       reach the threshold.
    4. Each group asked is opened if the query shares enough with the union
       of the members' whole sets. Many queries to one group are dealt out to
       several tasks.
    """
    session = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = session.sparkContext.broadcast(shingle_weights(documents, width))
    signed = stored(
        documents.mapInArrow(_signatures(width), "doc_id bigint, n bigint, print bigint, check bigint, alike bigint"),
        "signatures",
    )
    filled = signed.where("n > 0 and doc_id is not null")
    firsts = filled.groupBy("print", "check").agg(
        F.min("doc_id").alias("rep"), F.first("n").alias("n"), F.first("alike").alias("alike")
    )
    placed = documents.where("doc_id is not null").withColumn("place", F.expr(PLACE))
    chosen = _bitmap(firsts.select(F.col("rep").alias("doc_id")))
    tokens = placed.mapInArrow(_rarest(width, percent, levels, chosen), "doc_id bigint, token bigint, kind bigint")
    holders = Window.partitionBy("token")
    tokens = tokens.withColumn("holders", F.count(F.lit(1)).over(holders)).withColumn("kind", F.min("kind").over(holders))
    tokens = stored(tokens.where("holders > 1").drop("holders"), "tokens")
    # Near copies of one text can be of many kinds, but the least kind that holds a shingle is the same for most
    # shingles they share. Texts that merely share a few keep their own.
    shared = tokens.groupBy(F.col("doc_id").alias("rep"), "kind").agg(F.count(F.lit(1)).alias("shared"))
    shared = shared.groupBy("rep").agg(F.max(F.struct("shared", "kind")).alias("most"))
    enough = F.col("most.shared") > SHARED + F.floor(F.col("n") / SHARED_PER)
    firsts = firsts.join(shared, "rep", "left").withColumn("alike", F.when(enough, F.col("most.kind")).otherwise(F.col("alike")))
    crowds = firsts.groupBy("alike").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parts"), F.min("rep").alias("hub"))
    part = F.pmod(F.xxhash64("rep"), F.col("parts"))
    unlike = firsts.join(crowds, "alike").select(
        F.col("rep").alias("doc_id"), "n", F.xxhash64("alike", part).alias("grp"), F.when(F.col("parts") > 1, F.col("hub")).alias("hub")
    )
    # A repeated doc_id with several texts is in one group.
    unlike = unlike.groupBy("doc_id").agg(F.max("n").alias("n"), F.min(F.struct("grp", "hub")).alias("place"))
    unlike = stored(unlike.select("doc_id", "n", "place.*"), "groups")

    def compared(visits: DataFrame) -> DataFrame:
        """Links ``a, b`` found in the groups of ``visits(doc_id, grp, asks)``: members, and queries where ``asks``."""
        wanted = _bitmap(visits)
        texts = placed.mapInArrow(lambda batches: _among(wanted, batches), "doc_id bigint, text string")
        return (
            _shared_out(visits)
            .join(texts, "doc_id")
            .repartition("grp")
            .sortWithinPartitions("grp", "asks")
            .mapInArrow(_open_groups(width, percent), "a bigint, b bigint")
        )

    crowded = unlike.where("hub is not null")
    hubs = crowded.select(F.col("hub").alias("doc_id"), "grp", F.lit(True).alias("asks")).distinct()
    crowd_visits = stored(crowded.select("doc_id", "grp", F.lit(False).alias("asks")).unionByName(hubs), "crowds")
    known = stored(connected_components(compared(crowd_visits)), "known")
    classes = unlike.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n", "grp", F.col("hub").isNotNull().alias("crowded"), F.coalesce("component", "doc_id").alias("class")
    )

    entries = stored(tokens.select("doc_id", "token").join(classes, "doc_id"), "matrix")
    # Shingles that only linked documents hold lead to nothing new.
    open_tokens = entries.groupBy("token").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo < hi")
    matrix = entries.groupBy("token", F.col("grp").alias("asked")).agg(
        F.count(F.lit(1)).alias("holders"),
        F.min("n").alias("least"),
        F.max("n").alias("most"),
        F.min("class").alias("lo"),
        F.max("class").alias("hi"),
    )
    matrix = stored(matrix.join(open_tokens.select("token"), "token"), "unions")
    fits = (F.col("n") * percent <= F.col("most") * 100) & (F.col("least") * percent <= F.col("n") * 100)
    # A group is a query's own if it has another member with the shingle; of two other groups one asks.
    # The members of a crowd's groups have been compared.
    own = (F.col("grp") == F.col("asked")) & (F.col("holders") > 1) & ~F.col("crowded")
    news = (F.col("lo") != F.col("class")) | (F.col("hi") != F.col("class"))
    asks = own | ((F.col("grp") < F.col("asked")) & news)
    queries = entries.join(matrix, "token").where(asks & fits).groupBy("doc_id", "grp", "asked")
    queries = queries.agg(F.count(F.lit(1)).alias("shared"), F.least(F.min("n"), F.min("least")).alias("least"))
    queries = stored(queries.where(F.col("shared") >= SHARED + F.floor(F.col("least") / SHARED_PER)), "queries")

    opened = queries.select(F.col("asked").alias("grp")).distinct()
    members = unlike.select("doc_id", "grp", F.lit(False).alias("asks")).join(opened, "grp", "left_semi")
    others = queries.where("grp != asked").select("doc_id", F.col("asked").alias("grp"), F.lit(True).alias("asks"))
    links = compared(stored(members.unionByName(others), "visits"))
    links = links.unionByName(known.select(F.col("node").alias("a"), F.col("component").alias("b")))
    # A repeated doc_id joins the classes of all its texts.
    same = filled.join(firsts, ["print", "check"]).select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    components = connected_components(links.unionByName(same)).withColumnRenamed("node", "doc_id")
    return signed.join(components, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
