"""Queries over the stored quality runs and analytics snapshots.

A run appended twice is stored as identical rows, so each run id is taken
once (``dropDuplicates`` on the id, a partial aggregate per run id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .analytics import distinct_runs


def quality_score_of(valid: Column, total: Column, confidence: Column) -> Column:
    """0.7 * valid / total + 0.3 * confidence (NULL as 0); 0 when total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.lit(0.7) * F.try_divide(valid.cast("double"), total)
        + F.lit(0.3) * F.coalesce(confidence, F.lit(0.0)))


def quality_score(runs: DataFrame) -> DataFrame:
    return distinct_runs(runs).select(
        "run_id", quality_score_of(F.col("valid_posts"), F.col("total_posts_processed"),
                                   F.col("average_confidence")).alias("score"))


def band(score: Column) -> Column:
    """'success' from 0.8, 'warning' from 0.6, otherwise (or NULL) 'error'."""
    return (F.when(score >= 0.8, F.lit("success")).when(score >= 0.6, F.lit("warning"))
            .otherwise(F.lit("error")))


def quality_bands(runs: DataFrame) -> DataFrame:
    total = F.col("total_posts_processed")
    pct = F.when(total == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("valid_posts") * F.lit(100.0), total))
    return distinct_runs(runs).select("run_id", pct.alias("valid_pct"), band(F.col("data_quality_score")).alias("band"))


def recent_quality_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest runs (ties by run id), ranked; a bounded top-k."""
    newest = [F.col("processing_date").desc_nulls_last(), F.col("run_id")]
    top = distinct_runs(runs).orderBy(*newest).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*newest)).cast("long").alias("rank"), *runs.columns)


def run_totals(runs: DataFrame) -> DataFrame:
    return distinct_runs(runs).agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.sum("total_posts_processed").cast("long").alias("posts_processed"),
        F.sum("mentions_found").cast("long").alias("mentions_found"),
        F.avg("data_quality_score").alias("avg_quality"),
        F.avg("average_confidence").alias("avg_confidence"),
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot (latest analysis date, then creation time), or nothing."""
    return snapshots.orderBy(F.col("analysis_date").desc_nulls_last(),
                             F.col("created_at").desc_nulls_last()).limit(1)

