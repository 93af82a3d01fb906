"""Cutting a corpus into shards of equal bytes with a k-d tree over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklag.llm.running import ROWS_PER_BUCKET, running_total
from linklag.llm.tables import stored
from linklag.operators.ranking import global_row_number

# Bins of one histogram of a cut; a cut refines the bin that holds the median.
BINS = 2048
# A cut may miss the exact middle by this share of one shard's bytes to keep equal texts together.
SLACK = 0.01
DIMENSIONS = ("length", "language", "origin")


def _ranked(rows: DataFrame, column: str, rank: str) -> DataFrame:
    """``rows`` with the place of ``column`` among its distinct values as a number in place of it; -1 for null."""
    values = rows.select(F.col(column).alias("_value")).where("_value is not null").distinct()
    places = global_row_number(values, ["_value"], "_place")
    return rows.join(places, F.col(column) == F.col("_value"), "left").select(
        *(c for c in rows.columns if c != column), F.coalesce("_place", F.lit(-1)).cast("double").alias(rank)
    )


def document_points(documents: DataFrame) -> DataFrame:
    """One row per document with its bytes and its place in metadata space.

    Documents with equal texts share one place, that of the smallest language
    and source among them, so that cuts keep them together.
    """
    base = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"),
        "lang",
        "source",
    )
    base = _ranked(_ranked(base, "lang", "_language"), "source", "_origin")
    places = base.groupBy("text_key").agg(F.min("_language").alias("language"), F.min("_origin").alias("origin"))
    return (
        base.join(places, "text_key")
        .withColumn("length", F.log2("size"))
        # Apart from its text's key, every row has one of its own for cuts through a very large group of copies.
        .withColumn("row_key", F.xxhash64("doc_id", "text_key").cast("double"))
        .withColumn("text_key", F.col("text_key").cast("double"))
        .drop("_language", "_origin")
    )


def _widest(rows: DataFrame, spans: dict[str, float] | None) -> tuple[dict[int, dict], dict[str, float]]:
    """For each node its bytes and the dimension that spreads widest, relative to the whole corpus."""
    stats = [f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("lo", F.min), ("hi", F.max))]
    found = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *stats).collect()}
    if spans is None:
        spans = {d: (r[f"hi_{d}"] - r[f"lo_{d}"]) or 1.0 for r in found.values() for d in DIMENSIONS}
    nodes = {}
    for node, r in found.items():
        widest = max(DIMENSIONS, key=lambda d: (r[f"hi_{d}"] - r[f"lo_{d}"]) / spans[d])
        nodes[node] = {"bytes": r["bytes"], "keys": (widest, "text_key", "row_key")}
    return nodes, spans


def _pick(nodes: dict[int, dict], value) -> Column:
    """A column that differs by node: ``value(node's state)``."""
    out = F.lit(None)
    for node, state in nodes.items():
        out = F.when(F.col("node") == node, value(state)).otherwise(out)
    return out


def _median_cuts(rows: DataFrame, nodes: dict[int, dict], share: dict[int, float], slack: float) -> None:
    """Find each node's weighted median: ``cut`` is a list of values of its first keys, in that order.

    Rows before the cut, compared key by key, go left. Every round sums the
    bytes of all open nodes in ``BINS`` bins and goes on inside the bin that
    holds the median, so the driver sees at most ``BINS`` sums a node.
    """
    for node, s in nodes.items():
        s |= {"cut": [], "left": 0.0, "goal": s["bytes"] * share[node], "range": None}
    open_nodes = dict(nodes)
    while open_nodes:
        inside = F.lit(False)
        for node, s in open_nodes.items():
            here = F.col("node") == node
            for key, value in zip(s["keys"], s["cut"]):
                here &= F.col(key) == value
            if s["range"]:
                key = F.col(s["keys"][len(s["cut"])])
                here &= (key >= s["range"][0]) & (key <= s["range"][1])
            inside |= here
        scope = rows.where(inside).withColumn("_key", _pick(open_nodes, lambda s: F.col(s["keys"][len(s["cut"])])))
        if any(s["range"] is None for s in open_nodes.values()):
            for r in scope.groupBy("node").agg(F.min("_key").alias("lo"), F.max("_key").alias("hi")).collect():
                open_nodes[r["node"]]["range"] = open_nodes[r["node"]]["range"] or (r["lo"], r["hi"])
        width = lambda s: (s["range"][1] - s["range"][0]) / BINS or 1.0
        place = (F.col("_key") - _pick(open_nodes, lambda s: F.lit(s["range"][0]))) / _pick(
            open_nodes, lambda s: F.lit(width(s))
        )
        bins = (
            scope.groupBy("node", F.least(F.floor(place), F.lit(BINS - 1)).alias("bin"))
            .agg(F.sum("size").alias("bytes"), F.min("_key").alias("lo"), F.max("_key").alias("hi"))
            .orderBy("node", "bin")
            .collect()
        )
        for node, s in list(open_nodes.items()):
            for r in (r for r in bins if r["node"] == node):
                if s["left"] + r["bytes"] < s["goal"]:
                    s["left"] += r["bytes"]
                    continue
                nearer_right = s["goal"] - s["left"] > r["bytes"] / 2
                if r["bytes"] / 2 <= slack or len(s["cut"]) == 2 and r["lo"] == r["hi"]:
                    # Cut beside this bin, on the nearer side.
                    s["cut"] = [*s["cut"], math.nextafter(r["hi"], math.inf) if nearer_right else r["lo"]]
                    del open_nodes[node]
                elif r["lo"] == r["hi"]:
                    s["cut"], s["range"] = [*s["cut"], r["lo"]], None
                else:
                    s["range"] = (r["lo"], r["hi"])
                break
            else:
                s["cut"] = [*s["cut"], math.inf]
                del open_nodes[node]


def _goes_right(s: dict) -> Column:
    """Whether a row lies at or after the cut, comparing key by key."""
    *equal, last = s["cut"]
    right = F.col(s["keys"][len(equal)]) >= last
    for key, value in reversed(list(zip(s["keys"], equal))):
        right = (F.col(key) > value) | ((F.col(key) == value) & right)
    return right


def shard_by_metadata(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; shards have nearly equal bytes.

    A row's size is its text's UTF-8 bytes plus 1 (a null text has no bytes
    and a checksum of 0). The tree cuts every node of more than one shard at
    its weighted median along the dimension (text length, language or source)
    in which it is widest, until each leaf holds one shard's bytes. Equal
    texts stay together, except for groups so large that the shards would
    differ by more than a few hundredths. ``slot`` numbers a shard's rows from
    0 without gaps, in an order that mixes all sources. An empty table gives
    an empty result.
    """
    rows = stored(document_points(documents), "points").withColumn("node", F.lit(0))
    leaves, spans, first = {0: shards}, None, {0: 0}
    while any(n > 1 for n in leaves.values()):
        nodes, spans = _widest(rows.where(F.col("node").isin([k for k, n in leaves.items() if n > 1])), spans)
        if not nodes:
            break
        if len(leaves) == 1:
            slack = SLACK * nodes[0]["bytes"] / shards
        _median_cuts(rows, nodes, {k: leaves[k] // 2 / leaves[k] for k in nodes}, slack)
        side = F.lit(0)
        for node, s in nodes.items():
            side = F.when(F.col("node") == node, _goes_right(s).cast("int")).otherwise(side)
        rows = rows.withColumn("node", F.col("node") * 2 + side)
        split = {k: (n // 2, n - n // 2) if n > 1 else (n, 0) for k, n in leaves.items()}
        first = {2 * k + i: first[k] + i * a for k, (a, b) in split.items() for i in (0, 1) if (a, b)[i]}
        leaves = {2 * k + i: ab[i] for k, ab in split.items() for i in (0, 1) if ab[i]}
    shard = F.lit(0)
    for node, number in first.items():
        shard = F.when(F.col("node") == node, number).otherwise(shard)
    rows = rows.withColumn("shard", shard.cast("int"))
    total = rows.count()
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(total // (shards * ROWS_PER_BUCKET) + 1)))
    order = [F.xxhash64("doc_id", F.lit(2)), F.col("doc_id")]
    rows = running_total(rows, "shard", "slice", order, F.lit(1).cast("long"), "slot")
    return rows.select("doc_id", "size", "text_crc32", "shard", "slot")
