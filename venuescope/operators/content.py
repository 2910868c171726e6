"""Content filter over analysed texts: length, spam and relevance.

Each check is a column expression over one text, so the whole filter is one
narrow projection. Word lists come from the vocabulary (see ``config``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import GateConfig, Vocabulary
from ..functions.text import code_points, count_terms_present, word_count


def length_columns(text: Column, cfg: GateConfig = GateConfig()) -> dict[str, Column]:
    length = code_points(text)
    return {"length": length, "passes": length.between(cfg.min_length, cfg.max_length)}


def spam_columns(text: Column, spam_terms, cfg: GateConfig = GateConfig()) -> dict[str, Column]:
    """Distinct spam phrases as substrings, and the share of upper-case
    letters among all characters."""
    t = F.coalesce(text, F.lit(""))
    length = F.length(t)
    hits = count_terms_present(F.lower(t), spam_terms)
    uppers = F.regexp_count(t, F.lit(r"\p{Lu}"))
    share = F.when(length == 0, F.lit(0.0)).otherwise(F.try_divide(uppers.cast("double"), length))
    is_spam = (hits >= cfg.spam_min_hits) | ((length > cfg.caps_min_length) & (share > cfg.caps_max_share))
    return {"spam_hits": hits, "upper_share": share, "is_spam": is_spam}


def relevance_columns(text: Column, vocab: Vocabulary) -> dict[str, Column]:
    """(distinct keywords + 2 * venue names) per word, capped at 1.

    Keywords and full venue names are matched as substrings of the
    lower-cased text, without normalising it.
    """
    t = F.coalesce(text, F.lit(""))
    lowered = F.lower(t)
    words = word_count(t)
    keywords = count_terms_present(lowered, vocab.terms("relevance"))
    names = count_terms_present(lowered, [e.lower_name for e in vocab.entities])
    # Without words there is nothing to divide by, and the text is not relevant.
    relevance = F.least(F.lit(1.0), F.coalesce(F.try_divide((keywords + 2 * names).cast("double"), words), F.lit(0.0)))
    return {"words": words, "keywords": keywords, "names": names, "relevance": relevance}


def gate_columns(text: Column, vocab: Vocabulary, cfg: GateConfig = GateConfig()) -> dict[str, Column]:
    """passes, reason and relevance: the first failing check wins, in the
    order length, spam, relevance; a pass has reason ''."""
    length_ok = length_columns(text, cfg)["passes"]
    spam = spam_columns(text, vocab.terms("spam"), cfg)["is_spam"]
    relevance = relevance_columns(text, vocab)["relevance"]
    reason = (F.when(~length_ok, F.lit("length"))
              .when(spam, F.lit("spam"))
              .when(relevance < cfg.relevance_threshold, F.lit("relevance"))
              .otherwise(F.lit("")))
    return {"passes": reason == "", "reason": reason, "relevance": relevance}


def with_gate(texts: DataFrame, vocab: Vocabulary, cfg: GateConfig = GateConfig()) -> DataFrame:
    """Adds gate_passes, gate_reason and relevance.

    The three checks are computed side by side in one projection and the
    reason in the next, so each check runs once per text."""
    staged = texts.select(
        "*",
        length_columns(F.col("text"), cfg)["passes"].alias("_length_ok"),
        spam_columns(F.col("text"), vocab.terms("spam"), cfg)["is_spam"].alias("_spam"),
        relevance_columns(F.col("text"), vocab)["relevance"].alias("relevance"),
    )
    reason = (F.when(~F.col("_length_ok"), F.lit("length"))
              .when(F.col("_spam"), F.lit("spam"))
              .when(F.col("relevance") < cfg.relevance_threshold, F.lit("relevance"))
              .otherwise(F.lit("")))
    return (staged.withColumn("gate_reason", reason)
            .withColumn("gate_passes", F.col("gate_reason") == "")
            .drop("_length_ok", "_spam"))


def with_columns(df: DataFrame, cols: dict[str, Column], keep: list[str]) -> DataFrame:
    return df.select(*keep, *[c.alias(n) for n, c in cols.items()])


def length_filter(texts: DataFrame, cfg: GateConfig = GateConfig()) -> DataFrame:
    return with_columns(texts, length_columns(F.col("text"), cfg), ["text_id"])


def spam_flag(texts: DataFrame, vocab: Vocabulary, cfg: GateConfig = GateConfig()) -> DataFrame:
    return with_columns(texts, spam_columns(F.col("text"), vocab.terms("spam"), cfg), ["text_id"])


def relevance_score(texts: DataFrame, vocab: Vocabulary) -> DataFrame:
    return with_columns(texts, relevance_columns(F.col("text"), vocab), ["text_id"])


def content_gate(texts: DataFrame, vocab: Vocabulary, cfg: GateConfig = GateConfig()) -> DataFrame:
    return with_gate(texts.select("text_id", "text"), vocab, cfg).select(
        "text_id", F.col("gate_passes").alias("passes"), F.col("gate_reason").alias("reason"), "relevance")
