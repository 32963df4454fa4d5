"""The range-sliced ordered scan against plain whole-group windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpath.operators.ordered import ordered_scan


def _rows(n=3000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about a third of the rows; NULL keys form a group too.
        key = "hot" if rnd.random() < 0.35 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 40)}")
        ts = rnd.randint(0, 500)
        val = None if rnd.random() < 0.2 else rnd.randint(0, 10_000)
        rows.append((key, ts, i, val))
    return rows


def test_matches_single_window(spark):
    df = spark.createDataFrame(_rows(), "k string, ts long, id long, v long")
    order = [F.col("ts").asc(), F.col("id").asc()]
    got = ordered_scan(
        df, by=["k"], order=order, row_number="rn",
        running_max={"run": "v"}, previous_max={"prev": "v"}, num_partitions=7,
    )
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select(
        "k", "ts", "id", "v",
        F.row_number().over(w).cast("long").alias("rn"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev"),
    )
    cols = ["k", "ts", "id", "v", "rn", "run", "prev"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(
        map(tuple, want.select(cols).collect()), key=str
    )


def test_hot_key_is_split(spark):
    df = spark.createDataFrame(_rows(), "k string, ts long, id long, v long")
    sliced = df.repartitionByRange(7, F.col("k").asc_nulls_first(), "ts", "id")
    parts = sliced.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, ts long")
    assert ordered_scan(df, by=["k"], order=[F.col("ts")], row_number="rn").count() == 0


def test_sessions_by_gap_across_slices(spark):
    from clickpath.operators.sessions import with_session_start

    random = __import__("random").Random(4)
    rows = [(f"u{int(random.random() ** 3 * 5)}", random.randrange(0, 4000)) for _ in range(3000)]
    expected, last, start = {}, {}, {}
    for user, ts in sorted(rows):
        if user not in last or ts - last[user] > 3:
            start[user] = ts
        last[user] = ts
        expected[user, ts] = start[user]
    df = spark.createDataFrame(rows, "user_pseudo_id string, ts long")
    found = with_session_start(df, 3).collect()
    assert len(found) == 3000 and all(expected[r.user_pseudo_id, r.ts] == r.start_ts for r in found)
