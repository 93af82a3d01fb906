"""Stale-table flags kept current while index-page fetches stream in.

The latest successful fetch per wiki is a streaming aggregation
(``max`` of ``(fetched_at, html)``), so Spark's state store keeps one row per
wiki and a fetch that arrives late can never replace a later one. Each
micro-batch publishes the aggregated listings (complete output: one row per
wiki) as a new table version; the flags are computed from the newest one.
Progress and aggregation state live in the streaming checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linklag import schemas
from linklag.operators.state import stale_in
from linklag.sources.store import TableStore

TABLE = "current_listings"


def latest_fetches(listing: DataFrame) -> DataFrame:
    """Per wiki, the successful fetch with the latest ``fetched_at``: ``wiki, fetched_at, html``."""
    best = listing.where(F.col("html").isNotNull()).groupBy("wiki").agg(
        F.max(F.struct("fetched_at", "html")).alias("_l")
    )
    return best.select("wiki", F.col("_l.fetched_at").alias("fetched_at"), F.col("_l.html").alias("html"))


def _publish(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    version = f"batch-{batch_id:012d}"
    path = f"{store.root}/tables/{TABLE}/{version}"
    # Overwriting the batch's own folder makes a replayed batch harmless.
    batch.write.mode("overwrite").parquet(path)
    store.publish({TABLE: path})


def start_listing_stream(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.DUMP_LISTING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fetches = reader.parquet(landing)
    writer = (
        latest_fetches(fetches)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: _publish(store, batch, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_stale_tables(store: TableStore, table_dates: DataFrame) -> DataFrame:
    """Stale-table flags from the newest published listings."""
    spark = store.spark
    if not store.has(TABLE):
        return spark.createDataFrame([], "wiki string, table_name string, last_modified date, date_inserted date, needs_update boolean")
    return stale_in(store.read(TABLE), table_dates)


def run_stale_tables_stream(
    spark: SparkSession, landing: str, table_dates: DataFrame, store: TableStore, checkpoint: str
) -> DataFrame:
    """Process every fetch landed so far, then return the stale-table flags."""
    start_listing_stream(spark, landing, store, checkpoint).awaitTermination()
    return current_stale_tables(store, table_dates)
