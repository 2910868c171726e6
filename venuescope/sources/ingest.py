"""Ingest of raw thread dumps.

Dumps are read with the declared thread schema, never inferred. Each row
gets ``ingest_errors``, the codes of the structural checks it fails; rows
with codes form the quarantine and the rest the accepted set. Text is never
altered and every input row is kept, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.text import strip_ws
from ..operators.validation import error_codes
from ..session import new_run_dir
from .tables import table_path


def ingest_rules() -> list[tuple[str, Column]]:
    t = F.col("created_utc")
    return [
        ("missing_id", F.col("id").isNull() | (strip_ws(F.col("id")) == "")),
        ("bad_created", t.isNull() | F.isnan(t) | (F.abs(t) == float("inf"))),
        ("bad_comment", F.coalesce(F.exists("comments", lambda c: c.isNull() | c["id"].isNull()),
                                   F.lit(False))),
    ]


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a dump with the declared schema. JSON dumps are read
    permissively: a line that does not parse keeps its raw text in
    ``_corrupt_record`` and its fields NULL, so it is quarantined, not lost."""
    if fmt == "json":
        schema = T.StructType([*schemas.POSTS.fields, T.StructField("_corrupt_record", T.StringType())])
        return (spark.read.schema(schema).option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))
    return spark.read.schema(schemas.POSTS).format(fmt).load(path)


def check_threads(dump: DataFrame) -> DataFrame:
    return dump.withColumn("ingest_errors", error_codes(*ingest_rules()))


def ingest_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checks the ``posts`` dump, writes accepted and quarantined rows, and
    returns every row with its codes."""
    checked = check_threads(read_posts(spark, table_path(base_dir, "posts")))
    out = out_dir or new_run_dir(spark, "ingest")
    checked.write.mode("errorifexists").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.where(F.size("ingest_errors") == 0).drop("ingest_errors") \
        .write.mode("errorifexists").parquet(f"{out}/accepted")
    stored.where(F.size("ingest_errors") > 0).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return stored
