"""Column-level sentiment arithmetic: lexicon scorers, blending and labels.

The lexicon scorers run over the token array of a normalised text with
higher-order array functions, so a text is scored in place, with no explode
and no shuffle. The lexicon itself is a constant of the expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DomainConfig, EnsembleConfig, ValenceConfig
from .terms import ConstantTable
from .text import count_terms_present


def tokens(norm: Column) -> Column:
    """Words of a normalised text; an empty text has no words."""
    return F.array_remove(F.split(norm, " "), "")


def _is_in(value: Column, terms: Iterable[str]) -> Column:
    terms = sorted(set(terms))
    if not terms:
        return F.lit(False)
    return F.coalesce(value.isin(terms), F.lit(False))


def lexicon_words(toks: Column, lex: ConstantTable, boosters: Iterable[str], negations: Iterable[str],
                  cfg: ValenceConfig = ValenceConfig(), scale: float = 4.0) -> Column:
    """The tokens that the lexicon knows, in order, as struct(valence, polarity).

    ``valence`` follows the booster and negation rules; ``polarity`` is the plain
    valence / scale, its sign flipped after a negation word. Every token is looked
    up once, and only known ones are compared with the words before them.
    """
    boosters = list(boosters)
    negations = list(negations)

    def one(ts: Column, i: Column, base: Column) -> Column:
        before = [F.get(ts, i - k) for k in range(1, max(cfg.negation_window, 1) + 1)]
        boosted = F.when(_is_in(before[0], boosters),
                         base + F.lit(cfg.booster_step) * F.signum(base)).otherwise(base)
        negated = F.lit(False)
        for word in before[:cfg.negation_window]:
            negated = negated | _is_in(word, negations)
        polarity = base / F.lit(scale)
        ruled = F.struct(
            F.when(negated, boosted * F.lit(cfg.negation_factor)).otherwise(boosted).alias("valence"),
            F.when(_is_in(before[0], negations), -polarity).otherwise(polarity).alias("polarity"))
        # Most words have neither a booster nor a negation before them, and keep their valence.
        plain = F.struct(base.alias("valence"), polarity.alias("polarity"))
        affected = reduce(or_, [_is_in(word, [*boosters, *negations]) for word in before])
        return F.when(affected, ruled).otherwise(plain)

    def known(ts: Column) -> Column:
        places = F.array_compact(F.transform(ts, lambda t, i: F.when(lex.has(t), i)))
        found = F.transform(places, lambda i: F.struct(i.alias("i"), lex.get(F.get(ts, i)).alias("base")))
        return F.transform(found, lambda s: one(ts, s["i"], s["base"]))

    # As an element of an array, the tokens are computed once and not for every word.
    return F.get(F.transform(F.array(toks), known), 0)


def _sum(values: Column, fn) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.coalesce(fn(v), F.lit(0.0)))


def valence_parts(values: Column, words: Column, cfg: ValenceConfig = ValenceConfig()) -> dict[str, Column]:
    """compound, pos, neg and neu from the valences of the known words and the number of all words."""
    # The squashing is part of the sum, so that the sum is computed once.
    compound = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v,
                           lambda total: F.try_divide(total, F.sqrt(total * total + F.lit(cfg.alpha))))
    positive = _sum(values, lambda v: F.when(v > 0, v))
    negative = _sum(values, lambda v: F.when(v < 0, -v))
    unknown = (words - F.size(values)).cast("double")
    mass = _sum(values, lambda v: F.abs(v)) + unknown
    empty = words == 0

    def share(x: Column) -> Column:
        return F.when(empty | (mass == 0), F.lit(0.0)).otherwise(F.try_divide(x, mass))

    return {
        "compound": F.when(empty, F.lit(0.0)).otherwise(compound),
        "pos": share(positive),
        "neg": share(negative),
        "neu": share(unknown),
    }


def mean_polarity(values: Column) -> Column:
    """Mean polarity of the known words, 0 without any."""
    n = F.size(values)
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(n == 0, F.lit(0.0)).otherwise(F.try_divide(total, n))


def ensemble(scores: Mapping[str, Column], cfg: EnsembleConfig = EnsembleConfig()) -> dict[str, Column]:
    """Weighted mean over present models and agreement confidence.

    A model is present when its score is not NULL. With no model the score is
    0; the confidence is 0 with none, ``single_model_confidence`` with one,
    and ``max(0, 1 - sigma / 2)`` with more, sigma being the population
    standard deviation of the present scores.
    """
    weights = dict(cfg.weights)
    names = [n for n in weights if n in scores]
    present = [scores[n].isNotNull() for n in names]
    count = sum((F.when(p, F.lit(1)).otherwise(F.lit(0)) for p in present), F.lit(0))
    wsum = sum((F.when(p, F.lit(weights[n])).otherwise(F.lit(0.0)) for n, p in zip(names, present)),
               F.lit(0.0))
    wscore = sum((F.coalesce(scores[n] * F.lit(weights[n]), F.lit(0.0)) for n in names), F.lit(0.0))
    raw_sum = sum((F.coalesce(scores[n], F.lit(0.0)) for n in names), F.lit(0.0))
    mean = F.try_divide(raw_sum, count)
    sq = sum((F.when(scores[n].isNotNull(), (scores[n] - mean) * (scores[n] - mean))
              .otherwise(F.lit(0.0)) for n in names), F.lit(0.0))
    sigma = F.sqrt(F.try_divide(sq, count))
    score = F.when(count == 0, F.lit(0.0)).otherwise(F.try_divide(wscore, wsum))
    confidence = (F.when(count == 0, F.lit(0.0))
                  .when(count == 1, F.lit(cfg.single_model_confidence))
                  .otherwise(F.greatest(F.lit(0.0), F.lit(1.0) - sigma / 2)))
    model_map = F.map_filter(
        F.create_map(*[x for n in names for x in (F.lit(n), scores[n])]),
        lambda k, v: v.isNotNull()) if names else F.create_map().cast("map<string,double>")
    return {"models": count.cast("long"), "score": score, "confidence": confidence,
            "model_scores": model_map}


def sentiment_label(score: Column, cfg: EnsembleConfig = EnsembleConfig()) -> Column:
    """'positive' above +0.1, 'negative' below -0.1, otherwise 'neutral'."""
    return (F.when(score > cfg.positive_above, F.lit("positive"))
            .when(score < cfg.negative_below, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def display_label(score: Column, cfg: EnsembleConfig = EnsembleConfig()) -> Column:
    """Capitalised label for reports; a missing score is 'Unknown'."""
    return (F.when(score.isNull(), F.lit("Unknown"))
            .when(score > cfg.positive_above, F.lit("Positive"))
            .when(score < cfg.negative_below, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def clip(x: Column, lo: float = -1.0, hi: float = 1.0) -> Column:
    """Clip to [lo, hi]; NULL and NaN stay as they are."""
    return (F.when(x.isNull() | F.isnan(x), x)
            .when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x))


def probs_to_polarity(p_negative: Column, p_neutral: Column, p_positive: Column) -> Column:
    """(positive - negative) * (1 - neutral), clipped to [-1, 1]; a missing class is 0."""
    neg = F.coalesce(p_negative, F.lit(0.0))
    neu = F.coalesce(p_neutral, F.lit(0.0))
    pos = F.coalesce(p_positive, F.lit(0.0))
    return clip((pos - neg) * (F.lit(1.0) - neu))


def domain_counts(text: Column, positive: Iterable[str], negative: Iterable[str]) -> tuple[Column, Column]:
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return count_terms_present(lowered, positive), count_terms_present(lowered, negative)


def domain_adjust(base: Column, pos: Column, neg: Column, cfg: DomainConfig = DomainConfig()) -> Column:
    return clip(base + F.lit(cfg.step) * (pos - neg).cast("double"))
