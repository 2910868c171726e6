"""Physical plans: filters reach the scan, columns are pruned, no Python runs
in the scoring path, and the hot thread is not gathered by a window."""

from pyspark.sql import functions as F

from venuescope import jobs
from venuescope.operators import scoring
from venuescope.plans import mention_jobs as M
from venuescope.session import lazy


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_filters_are_pushed_to_the_scan(spark, small_dir):
    plan = plan_of(jobs.recent_quality_avg(spark, small_dir))
    assert "PushedFilters: [IsNotNull(processing_date), GreaterThanOrEqual(processing_date" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.error_summary(spark, small_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<kind:string,name:string>" in scan


def test_scoring_stays_in_the_jvm(spark, small_dir):
    posts, replies = jobs.crawl(spark, small_dir)
    batch = M.process_posts(posts, replies, jobs.vocabulary(spark, small_dir), cut=lazy)
    plan = plan_of(batch.mentions)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_comments_are_deduplicated_by_comment_id(spark, small_dir):
    plan = plan_of(jobs.flatten_threads(spark, small_dir))
    windows = [line for line in plan.split("\n") if "Window [row_number()" in line]
    assert any("windowspecdefinition(id#" in w for w in windows)
    assert not any("windowspecdefinition(post_id#" in w for w in windows)


def test_texts_are_normalised_and_searched_once(spark, small_dir):
    vocab = jobs.vocabulary(spark, small_dir)
    texts = spark.createDataFrame([("The Wren was lovely",)], "text string")
    matched = M.with_matches(texts, vocab).where("has_match")
    plan = plan_of(matched.select("norm", F.explode("entities")))
    assert plan.count("regexp_replace(") == 1
    assert plan.count("regexp_extract_all(") == 0


def test_each_word_is_scored_once(spark, small_dir):
    texts = spark.createDataFrame([("lovely", "lovely")], "text string, norm string")
    scored = scoring.score_texts(texts, jobs.vocabulary(spark, small_dir)).where("sentiment_score > 0")
    assert plan_of(scored).count("split(") == 1
