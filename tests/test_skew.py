"""Skew-safe running totals and predecessor lookups equal plain windows,
with one key holding most rows and spread over many slices."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from venuescope.operators.eventlog import previous_event, running_total


def events(spark):
    hot = [(i, "hot", i // 3, float(i % 5)) for i in range(400)]
    cold = [(1000 + i, f"k{i % 7}", i, None if i % 4 == 0 else 1.0) for i in range(60)]
    return spark.createDataFrame(hot + cold, "event_id long, name string, t long, value double")


def test_running_total_matches_window(spark):
    df = events(spark)
    got = running_total(df, ["name"], ["t", "event_id"], F.coalesce(F.col("value"), F.lit(0.0)), "run",
                        slices=9)
    w = Window.partitionBy("name").orderBy("t", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum(F.coalesce(F.col("value"), F.lit(0.0))).over(w))
    assert sorted(got.select("event_id", "run").collect()) == sorted(want.select("event_id", "run").collect())


def test_running_max_before_matches_window(spark):
    df = events(spark)
    got = running_total(df, ["name"], ["t", "event_id"], F.col("value"), "m", slices=7, how="max",
                        inclusive=False)
    w = Window.partitionBy("name").orderBy("t", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("value").over(w))
    assert sorted(got.select("event_id", "m").collect()) == sorted(want.select("event_id", "m").collect())


def test_previous_event_matches_lag(spark):
    df = events(spark)
    got = previous_event(df, ["name"], ["t", "event_id"], ["value", "t"], slices=11)
    w = Window.partitionBy("name").orderBy("t", "event_id")
    want = df.select("event_id", F.lag("value").over(w).alias("prev_value"), F.lag("t").over(w).alias("prev_t"))
    assert sorted(got.select("event_id", "prev_value", "prev_t").collect()) == sorted(want.collect())
