"""Balanced row numbering equals the plain window, hot keys included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from linklag.operators.ranking import global_row_number, row_number_by_key, up_to_row
from tests.compare import normalise


def skewed(spark):
    # One key holds most rows; the others are small, one of them a single row.
    rows = [("hot", i % 997, i) for i in range(3000)] + [(f"k{i % 7}", i, i) for i in range(200)] + [(None, 1, 1)]
    return spark.createDataFrame(rows, "key string, a long, b long").repartition(5)


@pytest.mark.parametrize("most", [1, 100, 1 << 20])
def test_sliced_numbers_equal_a_window(spark, most):
    df = skewed(spark).unionByName(spark.createDataFrame([("hot", None, 1), (None, 2, 1)], "key string, a long, b long"))
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("a", "b")))
    got = row_number_by_key(df, "key", "a", ["b"], "n", most=most)
    assert normalise(got.select("key", "a", "b", "n").collect()) == normalise(
        expected.select("key", "a", "b", "n").collect()
    )


def test_keys_are_sized_by_a_table_with_copies(spark):
    df = skewed(spark)
    got = row_number_by_key(df, "key", "a", ["b"], "n", sized_by=df.unionByName(df), most=500)
    assert sorted(r.n for r in got.where("key = 'hot'").collect()) == list(range(1, 3001))


# Made up: texts that begin alike, hold control or multi-byte characters, or are missing.
TEXTS = [None, "", "A", "A\x00", "A!", "AB", "ABCDEFGH", "ABCDEFGI", "a", "é", "塦", "\U0001f600"]


@pytest.mark.parametrize("n", [1, 7, 40, 300, 1199, 1200, 5000])
def test_a_cut_keeps_the_first_rows_and_few_more(spark, n):
    rng = random.Random(n)
    numbers = [None, -5, 0, 1, 1 << 40, *range(100, 195)]
    rows = [(t, i) for t in TEXTS for i in numbers]
    rng.shuffle(rows)
    place = lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0)
    got = sorted(map(tuple, up_to_row(spark.createDataFrame(rows, "t string, i long"), "t", "i", n).collect()), key=place)
    assert got == sorted(rows, key=place)[: len(got)]
    assert min(n, len(rows)) <= len(got) <= 2 * n


def test_a_cut_through_equal_rows_keeps_them_all(spark):
    rows = [("b", 2)] * 50 + [("a", 1), ("c", 3)]
    assert up_to_row(spark.createDataFrame(rows, "t string, i long"), "t", "i", 3).count() == 51
    assert up_to_row(spark.createDataFrame([], "t string, i long"), "t", "i", 3).count() == 0


def test_global_numbers_are_dense_and_ordered(spark):
    df = skewed(spark)
    got = global_row_number(df, [F.col("b").desc(), "key", "a"], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, df.count() + 1))
    keys = [(-r.b, r.key or "", r.a) for r in got]
    assert keys == sorted(keys)
