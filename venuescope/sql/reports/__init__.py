"""Reference SQL (DuckDB dialect) of the reports over the mention table.

Each statement reads a view ``mentions`` holding the validated job's output
(and ``quality_runs`` where needed), and is used by the tests to check the
report functions.
"""

from __future__ import annotations

from importlib import resources

REPORTS = ("entity_stats", "daily_sentiment", "sentiment_trends", "sentiment_trends_weekly",
           "sentiment_trends_monthly", "compare_entities", "label_counts",
           "label_distribution", "period_summary", "top_entities_items", "trending_items",
           "entity_leaderboard", "filter_mentions", "page_mentions", "item_sentiment")


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
