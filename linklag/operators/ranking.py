"""Row numbering that stays balanced on skewed or global orders.

``row_number()`` over a window puts each partition key in one task, and a
window without a key puts every row in one task. Both break down when one key
holds a large share of the rows (one link target draws about a tenth of all
links) or when the ordered set is large. The helpers here number rows in
slices instead: every task numbers its own slice, and a small table of
per-slice row counts turns local positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklag.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1
# Rows of one key that a single task numbers.
WINDOW_ROWS = 1 << 20
# Keys that can be cut into slices at once; their table is broadcast.
LARGE_KEYS = 20_000
# Hexadecimal digits by which a selection goes deeper each round: at most 65,536 ranges and a few for short keys.
KEY_STEP = 4


def _sort_key(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_row_number(df: DataFrame, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Number all rows from 1 in ``order_by`` order without a single-task window.

    ``order_by`` should be a total order; ties are numbered in an arbitrary
    but consistent order. The sorted rows are checkpointed to the shared
    checkpoint folder once so that the per-slice counts and the final numbers
    come from the same materialised sort.
    """
    checkpoint_root(df.sparkSession)
    keys = [_sort_key(c) for c in order_by]
    sorted_rows = (
        df.orderBy(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    # One row per slice: the number of slices, never the data, bounds this table.
    offsets = (
        sorted_rows.groupBy("_slice")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_slice", "_offset")
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_slice")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_slice", "_local", "_offset")
    )


def row_number_by_key(
    df: DataFrame,
    key: str,
    by: str,
    order_by: Sequence[Column | str],
    name: str,
    sized_by: DataFrame | None = None,
    most: int = WINDOW_ROWS,
) -> DataFrame:
    """``row_number() OVER (PARTITION BY key ORDER BY by, order_by)`` without a task for a very large key.

    ``by`` is a whole number, such as an id, of which a key repeats few values.
    Keys of more than ``most`` rows are cut into slices by ranges of ``by``;
    the slices' row counts, summed in order, turn numbers within a slice into
    numbers within the key. All other keys are numbered in one piece. In a very
    large table ``most`` rises with the rows, so that the keys cut, and their
    slices, stay few enough to broadcast. ``sized_by`` may name a table with the
    same two columns that is cheaper to count and holds at least the same rows.
    Nulls come first in ``by``, and a null ``key`` is a key like any other.
    """
    sized_by = df if sized_by is None else sized_by
    most = max(most, sized_by.count() // LARGE_KEYS)
    slices = F.ceil(F.count(F.lit(1)) / F.lit(most))
    large = (
        sized_by.groupBy(F.col(key).alias("_key"))
        .agg(slices.alias("_slices"), F.min(by).alias("_low"), F.max(by).alias("_high"))
        .where(F.col("_slices") > 1)
        .select("_key", "_low", ((F.col("_high") - F.col("_low") + 1) / F.col("_slices")).alias("_width"))
    )
    same = F.col(key).eqNullSafe(F.col("_key"))
    place = F.coalesce(F.floor((F.col(by) - F.col("_low")) / F.col("_width")), F.lit(-1)).alias("_slice")
    earlier = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        # The half join reaches below a removal of copies in df, so only large keys' rows are read for it.
        df.join(F.broadcast(large), same, "left_semi")
        .join(F.broadcast(large), same)
        .groupBy(F.col(key).alias("_of"), place.alias("_at"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_of", "_at", F.sum("_rows").over(earlier).alias("_offset"))
    )
    within = Window.partitionBy(key, "_slice").orderBy(by, *order_by)
    return (
        df.join(F.broadcast(large), same, "left")
        .select(*df.columns, place)
        .withColumn("_number", F.row_number().over(within))
        .join(F.broadcast(offsets), F.col(key).eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_at")), "left")
        .select(*df.columns, (F.col("_number") + F.coalesce("_offset", F.lit(0))).cast("long").alias(name))
    )


def up_to_row(df: DataFrame, text: str, number: str, n: int) -> DataFrame:
    """The rows of ``df`` up to about the ``n``-th in order of ``text`` (by its UTF-8 bytes), then ``number``.

    Nothing is sorted: each round counts the rows by the next characters of
    their sort key and goes on inside the range that holds the ``n``-th row,
    until no more than ``n`` rows too many remain or the range is a single key.
    All rows before the cut are kept, so there are at least ``n`` if ``df`` has
    as many. Nulls come first; ``number`` is a long.
    """
    # Digits keep the order of the bytes; "!" sorts before them and ends the text, a blank stands for null.
    digits = F.lpad(F.hex(F.col(number).bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    sort_key = F.concat(F.coalesce(F.concat(F.hex(text), F.lit("!")), F.lit(" ")), F.coalesce(digits, F.lit("")))
    inside, prefix, before, depth = df, "", 0, 0
    while True:
        depth += KEY_STEP
        start = F.substring(sort_key, 1, depth)
        ranges = (
            inside.where(sort_key.startswith(prefix))
            .groupBy(start.alias("start"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(text).alias("low"), F.max(text).alias("high"))
        )
        for found in sorted(ranges.collect(), key=lambda r: r["start"]):
            if before + found["rows"] >= n:
                break
            before += found["rows"]
        else:
            return df
        low, high = found["low"], found["high"]
        # A start shorter than asked for is a whole key.
        if before + found["rows"] <= 2 * n or len(found["start"]) < depth:
            break
        # Comparing the text itself lets the scan skip what lies outside.
        inside = df.where(F.col(text).isNull() if high is None else F.col(text).between(low, high))
        prefix = found["start"]
    reached = F.col(text).isNull() if high is None else F.col(text).isNull() | (F.col(text) <= high)
    return df.where(reached & (start <= found["start"]))
