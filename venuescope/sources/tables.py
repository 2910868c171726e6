"""Readers for the crawl tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Readers apply the declared schema, so Catalyst can prune columns and push
filters into the Parquet scan, and a drifting file layout is caught early.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

DECLARED = {
    "posts": schemas.POSTS,
    "replies": schemas.REPLIES,
    "gazetteer": schemas.GAZETTEER,
    "term_lists": schemas.TERM_LISTS,
    "lexicon": schemas.LEXICON,
    "annotations": schemas.ANNOTATIONS,
    "app_log": schemas.APP_LOG,
    "quality_runs": schemas.QUALITY_RUNS,
    "snapshots": schemas.SNAPSHOTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (or as stored if it has none)."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one crawl folder."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DECLARED:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def open_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Handles on the tables under ``base_dir``; the session is set to UTC,
    the zone every timestamp of the data model is in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, base_dir)
