"""Monitoring queries over the structured log events of the crawl and load jobs.

Error types and operations are heavily skewed: one name can hold a large
share of all events. Per-name running counts and predecessor lookups
therefore avoid one window partition per name. The events are
range-partitioned on (name, time, id), which cuts a hot name into several
ordered slices; each slice is handled locally, and what crosses a slice
boundary (running offsets, the last event) comes from a small table with
one row per slice and name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Stager, checkpointed


def errors(app_log: DataFrame) -> DataFrame:
    return app_log.where(F.col("kind") == "error")


def error_summary(app_log: DataFrame) -> DataFrame:
    """Errors per error type (NULL is its own type), with the overall total
    and the number of types on every row."""
    per_type = errors(app_log).groupBy("name").agg(F.count(F.lit(1)).alias("errors"))
    # One row per error type: the totals over them need no partitioning.
    everything = Window.partitionBy()
    return per_type.select(
        "name", F.col("errors").cast("long"),
        F.sum("errors").over(everything).cast("long").alias("total_errors"),
        F.count(F.lit(1)).over(everything).cast("long").alias("error_types"))


def running_total(events: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                  out: str, slices: int | None = None, cut: Stager = checkpointed,
                  how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Adds ``out``: the sum (or max) of ``value`` over each key's events up
    to this one in ``order`` (before it when not ``inclusive``).

    Skew-safe: a hot key is split across range partitions. Steps:
    range-partition on keys + order and tag each row with its slice; total
    per (slice, key) into a small table; turn that into per-slice offsets with
    a window over the slices of one key (at most ``slices`` rows per key);
    combine each row's running value within its slice with its slice offset.
    """
    spark = events.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    order = list(order)
    agg = {"sum": F.sum, "max": F.max}[how]
    tagged = (events.withColumn("_v", value)
              .repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys + order])
              .withColumn("_slice", F.spark_partition_id()))
    # Fix the slice of every row before two branches read it.
    tagged = cut(tagged)
    totals = tagged.groupBy("_slice", *keys).agg(agg("_v").alias("_slice_total"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *keys, agg("_slice_total").over(before).alias("_offset"))
    last = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    local = tagged.withColumn("_local", agg("_v").over(within))
    joined = local.join(offsets, ["_slice", *keys], "left")
    if how == "sum":
        combined = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0))
    else:
        combined = F.greatest(F.col("_local"), F.col("_offset"))
    return joined.withColumn(out, combined).drop("_v", "_slice", "_local", "_offset")


def error_alerts(app_log: DataFrame, threshold: int = 10, cut: Stager = checkpointed) -> DataFrame:
    """An alert at the ``threshold``-th and every later error of a type; the
    count never resets."""
    errs = errors(app_log).where(F.col("name").isNotNull()).select("event_id", "name", "ts")
    counted = running_total(errs, ["name"], ["ts", "event_id"], F.lit(1).cast("long"),
                            "error_count", cut=cut)
    return (counted.where(F.col("error_count") >= threshold)
            .select("event_id", "name", "ts", F.col("error_count").cast("long")))


def running_counters(app_log: DataFrame, cut: Stager = checkpointed) -> DataFrame:
    """Running total of each counter within each job run (NULL increments as 0)."""
    counters = app_log.where(F.col("kind") == "counter").select("event_id", "run_id", "name", "ts", "value")
    counted = running_total(counters, ["run_id", "name"], ["ts", "event_id"],
                            F.coalesce(F.col("value"), F.lit(0.0)).cast("double"), "running_total", cut=cut)
    return counted.select("event_id", "run_id", "name", "ts", F.col("running_total").cast("double"))


def previous_event(events: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                   slices: int | None = None, cut: Stager = checkpointed) -> DataFrame:
    """Adds ``prev_<c>`` for each column in ``carry``: its value on the key's
    event just before this one in ``order`` (NULL for the first).

    Skew-safe like ``running_total``: a hot key is cut into range slices;
    within a slice the predecessor comes from ``lag``, and the first event of
    a slice takes the last event of the key's previous slice, found in a
    small table of one row per (slice, key).
    """
    spark = events.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, order, carry = list(keys), list(order), list(carry)
    tagged = cut(events.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys + order])
                 .withColumn("_slice", F.spark_partition_id()))
    last = tagged.groupBy("_slice", *keys).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    slice_order = Window.partitionBy(*keys).orderBy("_slice")
    handover = last.select("_slice", *keys, F.lag("_last").over(slice_order).alias("_handover"))
    within = Window.partitionBy("_slice", *keys).orderBy(*order)
    local = tagged.select("*", *[F.lag(c).over(within).alias(f"_p_{c}") for c in carry],
                          (F.row_number().over(within) == 1).alias("_first"))
    joined = local.join(handover, ["_slice", *keys], "left")
    out = joined.select(*events.columns, *[
        F.when(F.col("_first"), F.col(f"_handover.{c}")).otherwise(F.col(f"_p_{c}")).alias(f"prev_{c}")
        for c in carry])
    return out


def operation_durations(app_log: DataFrame, cut: Stager = checkpointed) -> DataFrame:
    """Seconds from each timer end back to its open start.

    A start opens the slot (replacing an open one) and an end closes it, so
    an end is paired exactly when the event just before it, among the
    operation's timer events of the run, is a start.
    """
    timers = app_log.where(F.col("kind").isin("timer_start", "timer_end")).select(
        "event_id", "run_id", "name", "ts", "kind")
    staged = previous_event(timers, ["run_id", "name"], ["ts", "event_id"], ["kind", "ts"], cut=cut)
    seconds = (F.unix_micros("ts") - F.unix_micros("prev_ts")).cast("double") / 1_000_000.0
    return (staged.where(F.col("kind") == "timer_end")
            .select("event_id", "run_id", "name", "ts",
                    F.when(F.col("prev_kind") == "timer_start", seconds).alias("seconds")))


def run_report(app_log: DataFrame, cut: Stager = checkpointed) -> DataFrame:
    """One row per job run: its duration, work and throughput, seconds per
    operation, operations left unfinished, and errors.

    Events are first summed per run and name, however many there are; a run
    has few names.
    """
    def counted(name: str) -> Column:
        mine = (F.col("kind") == "counter") & (F.col("name") == name)
        return F.sum(F.when(mine, F.coalesce("value", F.lit(0.0))).otherwise(0.0)).alias(name)

    timer = F.col("kind").isin("timer_start", "timer_end")
    names = app_log.groupBy("run_id", "name").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), counted("posts_processed"), counted("mentions_found"),
        F.count_if(F.col("kind") == "error").alias("errors"),
        F.max_by("kind", F.when(timer, F.struct("ts", "event_id"))).alias("timer"))
    spent = (operation_durations(app_log, cut).where("name IS NOT NULL AND seconds IS NOT NULL")
             .groupBy("run_id", "name").agg(F.sum("seconds").alias("spent")))
    runs = names.unionByName(spent, allowMissingColumns=True).groupBy("run_id").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("posts_processed", "mentions_found", "errors")],
        F.map_from_entries(F.collect_list(F.when(F.col("spent").isNotNull(), F.struct("name", "spent"))))
        .alias("operation_seconds"),
        F.array_sort(F.collect_set(F.when(F.col("timer") == "timer_start", F.col("name")))).alias("unfinished"),
        F.min_by("name", F.when((F.col("errors") > 0) & F.col("name").isNotNull(),
                                F.struct(-F.col("errors"), F.col("name")))).alias("top_error"))
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000.0
    return runs.withColumn("seconds", seconds.cast("double")).select(
        "run_id", "started_at", "ended_at", "seconds", "posts_processed", "mentions_found",
        F.try_divide("posts_processed", "seconds").alias("posts_per_second"),
        "operation_seconds", "unfinished", "errors", "top_error")
