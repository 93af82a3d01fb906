"""Counting the tokens of every document in flat token files without an index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Bytes of a file that are searched at once.
BLOCK_BYTES = 1 << 22


def _scan(separator: int, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.column("block")):
                tokens = np.frombuffer(block.as_buffer(), dtype)
                ends = np.flatnonzero(tokens == separator)
                # The first document may have begun in an earlier block, so only the others' lengths are known.
                row = [[len(tokens)], [int(ends[-1]) if len(ends) else None], [int(ends[0]) if len(ends) else None]]
                columns = [pa.array(v, pa.int64()) for v in row]
                inner = pa.array([np.diff(ends) - 1], pa.list_(pa.int64()))
                place = [batch.column(c).slice(i, 1) for c in ("file", "at")]
                yield pa.RecordBatch.from_arrays(
                    [*place, *columns, inner], ["file", "at", "tokens", "last_end", "first_end", "inner"]
                )

    return run


def count_document_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2") -> DataFrame:
    """``file, document, tokens`` for every document in the token files under ``path``.

    A file holds the token ids of its documents back to back as numbers of
    numpy type ``dtype``, each document followed by the ``separator`` id, which
    does not count. ``document`` numbers a file's documents from 0. Tokens
    after the last separator are a document too; an empty file has none, and
    two separators in a row enclose an empty document. Blocks are searched
    on their own; a running sum over each file's blocks then gives the length
    of documents that cross their borders. A file is read as one row, so it
    must stay below 2 GB.
    """
    width = np.dtype(dtype).itemsize
    size = BLOCK_BYTES // width * width
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))
    blocks = files.select(F.col("path").alias("file"), "content", F.explode(starts).alias("at")).select(
        "file", "at", F.expr(f"substring(content, int(at) + 1, {size})").alias("block")
    )
    scanned = blocks.mapInArrow(
        _scan(separator, dtype),
        "file string, at bigint, tokens bigint, last_end bigint, first_end bigint, inner array<bigint>",
    )
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.when(F.col("first_end").isNotNull(), F.size("inner") + 1).otherwise(0)
    start = F.col("at") / width
    placed = (
        scanned.withColumn("start", start.cast("long"))
        .withColumn("document", F.coalesce(F.sum(ended).over(before), F.lit(0)))
        # Where the document that is open at the block's start began.
        .withColumn("begun", F.coalesce(F.max(F.col("start") + F.col("last_end")).over(before) + 1, F.lit(0)))
        .withColumn("final", F.lead("at").over(Window.partitionBy("file").orderBy("at")).isNull())
    )
    crossing = F.array(F.col("start") + F.col("first_end") - F.col("begun"))
    closed = F.when(F.col("first_end").isNotNull(), F.concat(crossing, "inner")).otherwise(F.array().cast("array<bigint>"))
    open_from = F.coalesce(F.col("start") + F.col("last_end") + 1, F.col("begun"))
    rest = F.col("start") + F.col("tokens") - open_from
    lengths = F.when(F.col("final") & (rest > 0), F.concat(closed, F.array(rest))).otherwise(closed)
    return placed.select("file", "document", F.posexplode(lengths).alias("place", "tokens")).select(
        "file", (F.col("document") + F.col("place")).cast("long").alias("document"), "tokens"
    )
