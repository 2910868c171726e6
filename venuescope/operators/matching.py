"""Venue matching and item tagging over normalised texts.

A venue matches a text when the text's normalised form contains the venue's
distinctive token as a substring, with no word boundaries (so 'spot' also
matches 'spotted'). Items are food and drink terms found the same way.

How the keys are searched for depends on their number (see ``functions/terms.py``);
the plan stays small for ten thousand venues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import Vocabulary
from ..functions.terms import constant_table, terms_within
from ..functions.text import normalize, terms_present


def matched_entities(norm: Column, vocab: Vocabulary) -> Column:
    """Sorted names of the venues whose key occurs in ``norm``."""
    names: dict[str, list[str]] = {}
    for venue in vocab.entities:
        if venue.key:
            names.setdefault(venue.key, []).append(venue.entity)
    owners = constant_table(names, "array<string>")
    return F.sort_array(F.flatten(F.transform(terms_within(norm, names), owners.get)))


def item_tags(norm: Column, vocab: Vocabulary) -> Column:
    """Sorted distinct food and drink terms occurring in ``norm``."""
    return terms_present(norm, vocab.item_terms)


def with_norm(texts: DataFrame) -> DataFrame:
    """Adds ``norm``, computed once per row in its own projection so that
    the many term tests reading it do not repeat the normalisation."""
    return texts.withColumn("norm", normalize(F.col("text")))


def match_entities(texts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per (text_id, entity) whose key occurs in the text's norm."""
    normed = with_norm(texts).select("text_id", "norm")
    return normed.select("text_id", F.explode(matched_entities(F.col("norm"), vocab)).alias("entity"))


def tag_items(texts: DataFrame, vocab: Vocabulary) -> DataFrame:
    return with_norm(texts).select("text_id", item_tags(F.col("norm"), vocab).alias("items"))
