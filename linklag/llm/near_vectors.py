"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines and linked components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklag.llm.components import connected_components
from linklag.llm.groups import sorted_groups, spanning_labels
from linklag.llm.tables import stored

# Vectors a bucket holds on average, were they spread evenly.
PER_BUCKET = 64
# Vectors of one block of a crowded bucket; tasks compare two blocks at a time.
PER_BLOCK = 1024
# Chance that a pair exactly at the threshold meets in some table.
RECALL = 0.995


def hash_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits of a code and number of tables for so many vectors."""
    bits = min(60, max(6, math.ceil(math.log2(max(1, vectors) / PER_BUCKET))))
    same = 1 - math.acos(threshold) / math.pi
    return bits, math.ceil(math.log(1 - RECALL) / math.log1p(-(same**bits)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _hash_codes(bits: int, tables: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == size)))
                if size not in planes:
                    planes[size] = np.random.default_rng(seed).standard_normal((size, tables * bits))
                signs = _matrix(part.column("vector")).astype(np.float64) @ planes[size] > 0
                codes = signs.reshape(part.num_rows, tables, bits) @ powers
                listed = pa.ListArray.from_arrays(
                    pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * tables), pa.array(codes.ravel())
                )
                yield pa.RecordBatch.from_arrays([*part.columns, listed], [*part.schema.names, "codes"])

    return run


def _compare(threshold: float):
    """Links within one bucket, or between two of its blocks.

    A pair is counted in the first table in which its codes agree. Besides
    each vector's number of links, only a spanning star of every component
    leaves the task, never all pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            if group.num_rows < 2:
                continue
            vectors = _matrix(group.column("vector")).astype(np.float64)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            linked = vectors @ vectors.T >= threshold
            np.fill_diagonal(linked, False)
            blocks = group.column("block").to_numpy()
            if blocks.min() != blocks.max():
                linked &= blocks[:, None] != blocks
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            codes, table = _matrix(group.column("codes")), group.column("table")[0].as_py()
            met = np.zeros(len(a), bool)
            for earlier in range(table):
                met |= codes[a, earlier] == codes[b, earlier]
            linked[a[met], b[met]] = False
            ids, copies = group.column("rep").to_numpy(), group.column("copies").to_numpy()
            links, label = linked @ copies, spanning_labels(linked)
            kept = np.flatnonzero(links)
            columns = [pa.array(ids[kept]), pa.array(ids[label[kept]]), pa.array(links[kept])]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "links"])

    return run


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9, seed: int = 11) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings(vec_id, embedding)``.

    Two rows link when the cosine of their vectors, in double precision, is at
    least ``threshold``; vectors of different lengths never do. Vectors that
    are null, empty, zero or hold a null or non-finite component link with
    nothing. ``component_id`` is the smallest ``vec_id`` reachable by links and
    ``kept`` marks it. Every pair that shares a bucket in any table is
    compared; a pair exactly at the threshold is missed with a chance of
    1 - ``RECALL``, closer pairs far less often. Equal vectors are compared
    once. Rows that repeat a ``vec_id`` are vectors of their own; rows without
    one link with nothing and are not kept.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = embeddings.select("vec_id", F.when(valid, F.col("embedding")).alias("vector")).withColumns(
        {"key": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")}
    )
    classes = stored(
        rows.where(F.col("vector").isNotNull())
        .groupBy("key", "check")
        .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
        "vectors",
    )
    bits, tables = hash_plan(classes.count(), threshold)
    schema = f"rep bigint, copies bigint, vector {classes.schema['vector'].dataType.simpleString()}, codes array<bigint>"
    coded = stored(
        classes.select("rep", "copies", "vector").mapInArrow(_hash_codes(bits, tables, seed), schema), "codes"
    )
    placed = coded.select("*", F.posexplode("codes").alias("table", "code")).withColumn("size", F.size("vector"))
    place = ["size", "table", "code"]
    crowds = coded.select(F.size("vector").alias("size"), F.posexplode("codes").alias("table", "code"))
    crowds = crowds.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / PER_BLOCK).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (
        placed.join(crowds, place)
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .withColumn("task", F.xxhash64(*place, F.least("block", "other"), F.greatest("block", "other")))
        .select("task", "table", "block", "rep", "copies", "vector", "codes")
    )
    found = stored(
        tasks.repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_compare(threshold), "a bigint, b bigint, links bigint"),
        "near-vectors",
    )
    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "rep")
    by_class = classes.drop("vector").join(links, "rep", "left").join(components, "rep", "left")
    component = F.coalesce("component", "rep", "vec_id")
    return rows.drop("vector").join(by_class, ["key", "check"], "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
