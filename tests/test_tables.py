"""Table maintenance: upsert, insert-if-absent, replace and retention."""

import datetime as dt

from pyspark.sql import functions as F

from citypulse.operators.tables import apply_retention, insert_if_absent, replace_where, upsert


def test_upsert_updates_listed_columns_and_null_overwrites(spark):
    old = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    new = spark.createDataFrame([(1, None, "z"), (3, "c", "q")], "k int, v string, w string")
    got = sorted(map(tuple, upsert(old, new, ["k"], ["v"]).collect()))
    assert got == [(1, None, "x"), (2, "b", "y"), (3, "c", "q")]


def test_insert_if_absent_keeps_stored_rows(spark):
    old = spark.createDataFrame([(1, "a")], "k int, v string")
    new = spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string")
    assert sorted(map(tuple, insert_if_absent(old, new, ["k"]).collect())) == [(2, "c")]


def test_replace_where_keeps_rows_with_null_predicate(spark):
    old = spark.createDataFrame([("2026-03-01", None), ("2026-03-01", "R1"), ("2026-02-01", None)],
                                "d string, route string")
    new = spark.createDataFrame([("2026-03-01", None)], "d string, route string")
    pred = (F.col("d") >= "2026-03-01") & F.col("route").isNull()
    got = sorted(map(tuple, replace_where(old, new, pred).collect()), key=str)
    assert got == sorted([("2026-03-01", "R1"), ("2026-02-01", None), ("2026-03-01", None)], key=str)


def test_retention_bound_is_kept(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2026, 3, 23, 0, 0),), (dt.datetime(2026, 3, 22, 23, 59),), (dt.datetime(2026, 4, 1),)],
        "t timestamp")
    kept = [r[0] for r in apply_retention(rows, "t", 7, "2026-03-30 00:00:00").collect()]
    assert sorted(kept) == [dt.datetime(2026, 3, 23, 0, 0), dt.datetime(2026, 4, 1)]
