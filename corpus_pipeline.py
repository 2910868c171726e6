"""Prepares the documents table for language-model training.

Each stage reads what the stage before it wrote, works on all of it, and all
but the last return the columns of ``documents``; others are left out.
Repeated rows are one document; rows without an id are documents too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.llm.bpe import default_tokenizer, encode_texts
from venuescope.llm.decontamination import drop_leaks
from venuescope.llm.language_id import fit_languages, identify_languages
from venuescope.llm.repeated_text import remove_repeats
from venuescope.llm.shingle_join import link_documents
from venuescope.llm.texts import read_corpus, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def recognised_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; letterless and unclear texts go."""
    model = fit_languages(docs)
    return identify_languages(docs, model, keep=tuple(COLUMNS)).where(~F.col("rejected")).select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of every group of near-duplicates, the document with the smallest id."""
    # Rows without an id get one of their own, above all real ids.
    own = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    keyed = docs.select(COLUMNS).withColumn("_key", F.coalesce("doc_id", own))
    groups = link_documents(keyed, key="_key")
    first = groups.where("component_id = _key").select("_key").distinct()
    return (keyed.withColumn("_text", F.xxhash64("text")).join(first, "_key", "left_semi")
            .dropDuplicates(["_key", "_text"]).select(COLUMNS))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without the passages that an earlier one holds."""
    out = remove_repeats(docs.select(COLUMNS), as_text=True)
    return out.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}).select(COLUMNS)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return drop_leaks(docs.select(COLUMNS), read_corpus(spark, base_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's token ids, as little-endian 32-bit integers."""
    encoded = encode_texts(docs, default_tokenizer())
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", recognised_languages),
    ("near-duplicate groups", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next begins."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
