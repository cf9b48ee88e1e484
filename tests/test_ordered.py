"""Bucketed ordered scans equal plain per-key windows (made-up rows, one hot key)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from confsmith.operators.ordered import fill_backward, fill_forward, running_sums, with_bucket


def data(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{rng.randrange(20)}"
        t = base + dt.timedelta(minutes=rng.randrange(60 * 24 * 20))
        v = rng.choice([None, 1, 2, 5])
        rows.append((key, t, i, v))
    return spark.createDataFrame(rows, "key string, t timestamp_ntz, id long, v int")


def test_scans_match_plain_windows(spark):
    df = with_bucket(data(spark), "t", 3600 * 1_000_000 * 7)
    order = ["t", "id"]
    w = Window.partitionBy("key").orderBy(*order)
    got = running_sums(df, ["key"], order, {"s": F.coalesce("v", F.lit(0))}, inclusive=False)
    got = fill_forward(got, ["key"], order, {"ff": F.col("v")}, inclusive=False)
    got = fill_backward(got, ["key"], order, {"fb": F.col("v")}, inclusive=True)
    want = (df.withColumn("s", F.coalesce(F.sum(F.coalesce("v", F.lit(0))).over(
                w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("ff", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("fb", F.first("v", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))))
    cols = ["id", "s", "ff", "fb"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
