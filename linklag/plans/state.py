"""Jobs over dump index pages and the load state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklag.operators import state as S
from linklag.session import new_work_dir
from linklag.sources import listing as LS
from linklag.sources.store import TableStore, new_version
from linklag.sources.tables import Tables


def listing_dates(spark: SparkSession, root: str) -> DataFrame:
    return LS.listing_dates(Tables(spark, root).dump_listing)


def tracked_files(spark: SparkSession, root: str) -> DataFrame:
    return LS.tracked_files(Tables(spark, root).dump_listing)


def tracked_file_sizes(spark: SparkSession, root: str) -> DataFrame:
    return LS.tracked_file_sizes(Tables(spark, root).dump_listing)


def listing_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    return LS.listing_fetch_failures(Tables(spark, root).dump_listing)


def load_state_current(spark: SparkSession, root: str) -> DataFrame:
    return S.current_state(Tables(spark, root).table_dates)


def stale_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.stale_tables(t.dump_listing, t.table_dates)


def load_state_update(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the stale tables' listed dates and publish the result as the new load state."""
    t = Tables(spark, root)
    store = TableStore(spark, new_work_dir(spark, "load-state"))
    version = new_version()
    path = store.write("table_dates", S.load_state_update(t.dump_listing, t.table_dates), version)
    store.publish({"table_dates": path})
    return store.read("table_dates")


def load_intervals(spark: SparkSession, root: str) -> DataFrame:
    return S.load_intervals(Tables(spark, root).table_dates)
