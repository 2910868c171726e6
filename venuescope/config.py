"""Parameters of the jobs and the vocabulary they match against.

Word lists, the valence lexicon and the venue gazetteer are settings of the
jobs: people maintain them, and they do not grow with the crawl. They are read
once per job and become constants of its column expressions, so matching and
scoring need no join and no shuffle. The plan is the same for every length.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .functions.text import normalize

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

LABELS = ("positive", "negative", "neutral")


@dataclass(frozen=True)
class GateConfig:
    """Content filter: length bounds, spam rule and relevance threshold."""

    min_length: int = 10
    max_length: int = 10_000
    spam_min_hits: int = 2
    caps_min_length: int = 10
    caps_max_share: float = 0.5
    relevance_threshold: float = 0.1


@dataclass(frozen=True)
class ValenceConfig:
    """Rule-based valence scorer (after Hutto and Gilbert, ICWSM 2014)."""

    booster_step: float = 0.293
    negation_factor: float = -0.74
    negation_window: int = 3
    alpha: float = 15.0


@dataclass(frozen=True)
class EnsembleConfig:
    """Blend weights per model, renormalised over the models present."""

    weights: tuple[tuple[str, float], ...] = (("vader", 0.3), ("textblob", 0.2), ("roberta", 0.5))
    single_model_confidence: float = 0.7
    positive_above: float = 0.1
    negative_below: float = -0.1


@dataclass(frozen=True)
class DomainConfig:
    """Hospitality adjustment: step per indicator and relabel threshold."""

    step: float = 0.1
    relabel_threshold: float = 0.15


@dataclass(frozen=True)
class EntityKey:
    entity: str
    norm_name: str
    key: str
    lower_name: str


@dataclass(frozen=True)
class Vocabulary:
    """Word lists, lexicon and venue keys, collected from their tables."""

    lists: dict[str, tuple[str, ...]] = field(default_factory=dict)
    lexicon: tuple[tuple[str, float], ...] = ()
    entities: tuple[EntityKey, ...] = ()

    def terms(self, name: str) -> tuple[str, ...]:
        return self.lists.get(name, ())

    @property
    def item_terms(self) -> tuple[str, ...]:
        return tuple(sorted(set(self.terms("food")) | set(self.terms("drink"))))

    @property
    def entity_names(self) -> tuple[str, ...]:
        return tuple(e.entity for e in self.entities)


def entity_match_keys(gazetteer: DataFrame) -> DataFrame:
    """Each venue's normalised name and its distinctive matching token.

    The token is the first word of the normalised name when it is longer than
    three characters, otherwise the last word ('The Wren' gives 'wren').
    """
    norm = normalize(F.col("entity"))
    words = F.split(norm, " ")
    first = F.element_at(words, 1)
    last = F.element_at(words, -1)
    return gazetteer.select(
        F.col("entity"),
        norm.alias("norm_name"),
        F.when(F.length(first) > 3, first).otherwise(last).alias("key"),
    )


def _entity_keys_with_lower(gazetteer: DataFrame) -> DataFrame:
    return entity_match_keys(gazetteer).withColumn("lower_name", F.lower("entity"))


def load_vocabulary(term_lists: DataFrame | None = None, lexicon: DataFrame | None = None,
                    gazetteer: DataFrame | None = None) -> Vocabulary:
    lists: dict[str, set[str]] = {}
    if term_lists is not None:
        rows = (term_lists.where(F.col("list").isNotNull() & F.col("term").isNotNull())
                .select("list", "term").collect())
        for r in rows:
            lists.setdefault(r["list"], set()).add(r["term"])
    lex: tuple[tuple[str, float], ...] = ()
    if lexicon is not None:
        rows = (lexicon.where(F.col("term").isNotNull() & F.col("valence").isNotNull())
                .select("term", "valence").collect())
        # One valence per term; should a term repeat, the highest valence is kept.
        lex = tuple(sorted(dict(sorted((r["term"], float(r["valence"])) for r in rows)).items()))
    ents: tuple[EntityKey, ...] = ()
    if gazetteer is not None:
        rows = _entity_keys_with_lower(gazetteer.where(F.col("entity").isNotNull())).collect()
        ents = tuple(sorted({EntityKey(r["entity"], r["norm_name"], r["key"], r["lower_name"])
                             for r in rows}, key=lambda e: e.entity))
    return Vocabulary({k: tuple(sorted(v)) for k, v in lists.items()}, lex, ents)
