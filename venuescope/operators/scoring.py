"""Sentiment scoring of analysed texts.

Two lexicon scorers run natively over each text's token array:

* valence: rule-based valence with boosters and negation, squashed to
  [-1, 1] (after Hutto and Gilbert, ICWSM 2014);
* polarity: the mean scaled lexicon valence of the tokens, sign-flipped
  after a negation word.

Their blend, the confidence from their agreement, the label and the
hospitality adjustment are column arithmetic. Each text is scored once,
before it is fanned out to the venues it mentions.

The work is staged in successive projections (tokens, per-token values,
per-model scores, blend, adjustment) so that each expensive array
expression is evaluated once per row and then referenced by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DomainConfig, EnsembleConfig, ValenceConfig, Vocabulary
from ..functions import sentiment as S
from ..functions.frames import computed_once
from ..functions.terms import constant_table
from ..functions.text import NON_WS_RUN


def blank(text: Column) -> Column:
    """NULL, empty or only white space."""
    return text.isNull() | ~text.rlike(NON_WS_RUN)


def with_token_values(texts: DataFrame, vocab: Vocabulary, norm_col: str = "norm",
                      cfg: ValenceConfig = ValenceConfig()) -> DataFrame:
    """Adds _words (number of tokens) and _known (valence and polarity of those in the lexicon)."""
    lex = constant_table(dict(vocab.lexicon), "double")
    staged = computed_once(texts, _tokens=S.tokens(F.col(norm_col)))
    known = S.lexicon_words(F.col("_tokens"), lex, vocab.terms("booster"), vocab.terms("negation"), cfg)
    return computed_once(staged, _words=F.size("_tokens"), _known=known).drop("_tokens")


def valence_scores(texts: DataFrame, vocab: Vocabulary, norm_col: str = "norm",
                   cfg: ValenceConfig = ValenceConfig()) -> DataFrame:
    """Adds compound, pos, neg and neu."""
    staged = with_token_values(texts, vocab, norm_col, cfg)
    parts = S.valence_parts(F.col("_known.valence"), F.col("_words"), cfg)
    return staged.select("*", *[c.alias(n) for n, c in parts.items()]).drop("_words", "_known")


def polarity_scores(texts: DataFrame, vocab: Vocabulary, norm_col: str = "norm") -> DataFrame:
    """Adds polarity."""
    staged = with_token_values(texts, vocab, norm_col)
    return (staged.select("*", S.mean_polarity(F.col("_known.polarity")).alias("polarity"))
            .drop("_words", "_known"))


def model_scores(texts: DataFrame, vocab: Vocabulary, norm_col: str = "norm",
                 cfg: ValenceConfig = ValenceConfig()) -> DataFrame:
    """Adds vader (valence compound) and textblob (polarity)."""
    staged = with_token_values(texts, vocab, norm_col, cfg)
    parts = S.valence_parts(F.col("_known.valence"), F.col("_words"), cfg)
    return (staged.select("*", parts["compound"].alias("vader"),
                          S.mean_polarity(F.col("_known.polarity")).alias("textblob"))
            .drop("_words", "_known"))


def analyze(texts: DataFrame, vocab: Vocabulary, norm_col: str = "norm",
            extra_models: tuple[str, ...] = (),
            ensemble_cfg: EnsembleConfig = EnsembleConfig()) -> DataFrame:
    """Adds score, confidence, model_scores, sentiment_label, emotion_scores.

    Models are the columns vader, textblob and any ``extra_models`` columns;
    a NULL model score means the model is absent. A blank text gives the
    neutral result: 0, 0, an empty map, 'neutral'.
    """
    staged = model_scores(texts, vocab, norm_col)
    blend = S.ensemble({n: F.col(n) for n in ("vader", "textblob", *extra_models)}, ensemble_cfg)
    empty = blank(F.col("text"))
    scored = staged.select(
        "*",
        F.when(empty, F.lit(0.0)).otherwise(blend["score"]).alias("score"),
        F.when(empty, F.lit(0.0)).otherwise(blend["confidence"]).alias("confidence"),
        F.when(empty, F.create_map().cast("map<string,double>"))
        .otherwise(blend["model_scores"]).alias("model_scores"),
        F.lit(None).cast("map<string,double>").alias("emotion_scores"),
    )
    return scored.withColumn("sentiment_label", S.sentiment_label(F.col("score"), ensemble_cfg))


def domain_sentiment(scored: DataFrame, vocab: Vocabulary, cfg: DomainConfig = DomainConfig(),
                     ensemble_cfg: EnsembleConfig = EnsembleConfig()) -> DataFrame:
    """From ``analyze`` output: adds pos, neg, sentiment_score (adjusted) and
    replaces sentiment_label, changed only on a move above the threshold.
    The base score and label stay as base_score and base_label."""
    pos, neg = S.domain_counts(F.col("text"), vocab.terms("positive"), vocab.terms("negative"))
    staged = (scored.withColumnRenamed("score", "base_score")
              .withColumnRenamed("sentiment_label", "base_label")
              .withColumnRenamed("confidence", "sentiment_confidence")
              .select("*", pos.alias("pos"), neg.alias("neg")))
    staged = staged.withColumn("sentiment_score",
                               S.domain_adjust(F.col("base_score"), F.col("pos"), F.col("neg"), cfg))
    moved = F.abs(F.col("sentiment_score") - F.col("base_score")) > cfg.relabel_threshold
    return staged.withColumn(
        "sentiment_label",
        F.when(moved, S.sentiment_label(F.col("sentiment_score"), ensemble_cfg)).otherwise(F.col("base_label")))


def score_texts(texts: DataFrame, vocab: Vocabulary, norm_col: str = "norm") -> DataFrame:
    """Hospitality sentiment of each text (needs ``text`` and its normalised
    form): sentiment_score, sentiment_confidence, sentiment_label,
    model_scores and emotion_scores, plus the intermediate columns."""
    return domain_sentiment(analyze(texts, vocab, norm_col), vocab)
