"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the crawl tables registered as views under their own
names and is used by the tests to check the Spark jobs. The texts live in
``.sql`` files beside this module, named for the query they state.
"""

from __future__ import annotations

from importlib import resources

STATED = (
    "ingest_posts", "nest_comments", "validate_posts", "validate_comments", "topic_filter",
    "sample_listings", "dedupe_posts", "flatten_threads", "normalize_text", "match_entities", "tag_items",
    "length_filter", "spam_flag", "relevance_score", "content_gate", "entity_match_keys",
    "attach_specialties", "validate_quality_runs", "quality_score", "quality_bands",
    "recent_quality_avg", "recent_quality_runs", "run_totals", "latest_snapshot",
    "error_summary", "error_alerts", "running_counters", "operation_durations",
    "probs_to_polarity",
)


# Statements whose result has only scalar columns, comparable row by row in
# any engine.
SCALAR = (
    "flatten_threads", "normalize_text", "match_entities", "length_filter", "spam_flag",
    "relevance_score", "content_gate", "entity_match_keys", "sample_listings", "quality_score",
    "quality_bands", "recent_quality_avg", "recent_quality_runs", "run_totals", "error_summary",
    "error_alerts", "running_counters", "operation_durations", "probs_to_polarity",
)


def statement(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    flat = resources.files(__package__).joinpath("_flatten.sql").read_text()
    return text.replace("{flatten}", flat)


def statements(scalar_only: bool = False) -> dict[str, str]:
    return {name: statement(name) for name in (SCALAR if scalar_only else STATED)}
