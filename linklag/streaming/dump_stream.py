"""Dump lines parsed into rows continuously as they land.

A file's ``CREATE TABLE`` block arrives before its ``INSERT`` lines, possibly
in earlier micro-batches. Each batch therefore merges the column definitions
it sees into a small published table, parses its own
``INSERT`` lines against the merged lists and writes the rows to a folder
named by the batch id. A replayed batch overwrites its own folder, so rows are
neither lost nor repeated; the streaming checkpoint records progress.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linklag import schemas
from linklag.sources import dumps as DS
from linklag.sources.store import TableStore

COLUMNS = "dump_columns"


def _known_columns(store: TableStore) -> DataFrame:
    spark = store.spark
    if store.has(COLUMNS):
        return store.read(COLUMNS)
    return spark.createDataFrame([], "path string, line_no bigint, name string")


def process_batch(store: TableStore, batch: DataFrame, batch_id: int, table: str, schema: T.StructType) -> None:
    spark = store.spark
    lines = batch.where(F.col("path").endswith(f"-{table}.sql.gz")).select("path", "line_no", "line")
    version = f"batch-{batch_id:012d}"
    defined = _known_columns(store).unionByName(DS.column_lines(lines)).distinct()
    # A replayed batch reads what its first run published, so it writes beside that.
    columns_path = store.write(COLUMNS, defined, f"{version}-{uuid.uuid4().hex[:8]}")
    columns = DS.ordered_columns(spark.read.parquet(columns_path))
    used = lines.where(F.col("line").startswith("INSERT INTO ")).select("path").distinct()
    DS.check_columns(columns.join(used, "path"), schema)
    rows = DS.typed_rows(DS.parse_inserts(lines, columns), schema)
    rows.write.mode("overwrite").parquet(f"{store.root}/rows/{version}")
    store.publish({COLUMNS: columns_path})


def start_dump_stream(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    table: str = "categorylinks",
    schema: T.StructType = schemas.CATEGORYLINKS_DUMP,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.DUMP_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda batch, batch_id: process_batch(store, batch, batch_id, table, schema))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def parsed_rows(store: TableStore, schema: T.StructType = schemas.CATEGORYLINKS_DUMP) -> DataFrame:
    """Every row the stream has written so far."""
    spark = store.spark
    full = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("dump_date", T.DateType()), *schema.fields]
    )
    try:
        return spark.read.schema(full).parquet(f"{store.root}/rows/*")
    except AnalysisException:
        return spark.createDataFrame([], full)


def run_dump_stream(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    table: str = "categorylinks",
    schema: T.StructType = schemas.CATEGORYLINKS_DUMP,
) -> DataFrame:
    """Parse every line landed so far, then return all rows parsed."""
    start_dump_stream(spark, landing, store, checkpoint, table, schema).awaitTermination()
    return parsed_rows(store, schema)
