"""Lexicon-based polarity of short texts, as a join against a word table.

Tokens are the maximal runs of Unicode letters, digits and apostrophes of the
lower-cased text.  A token scores when the lexicon gives it a polarity ``p``; its value
is ``p`` times the intensity of the token before it (1 when that token has none),
clamped to [-1, 1], then multiplied by -0.5 when the token before it is a negation
word, or is an intensifier that itself follows a negation word.  A text's score is the
mean value of its scoring tokens, 0.0 when none score.

Texts are exploded into (text, position, token, previous, one before) rows and joined to
the lexicon twice (the token's polarity, the previous token's intensity).  Spark sizes
the lexicon itself and broadcasts it while it is small, falling back to a shuffle join
when it is not.  The texts stay hash-partitioned on the text from their ``distinct``,
so the final per-text average needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{Nd}']+"

# Words that flip and halve the polarity of what follows them.
NEGATIONS = ["not", "no", "never"]
NEGATION_FACTOR = -0.5


def tokens(c: F.Column) -> F.Column:
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def score_texts(texts: DataFrame, text_col: str, lexicon: DataFrame, out_col: str) -> DataFrame:
    """One row per distinct non-null ``text_col`` value with its score in ``out_col``."""
    distinct = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    toks = distinct.select(text_col, tokens(F.col(text_col)).alias("_toks"))
    exploded = toks.select(
        text_col,
        F.posexplode_outer("_toks").alias("_pos", "_tok"),
        "_toks",
    ).select(
        text_col,
        "_tok",
        F.get(F.col("_toks"), F.col("_pos") - 1).alias("_prev"),
        F.get(F.col("_toks"), F.col("_pos") - 2).alias("_prev2"),
    )
    words = lexicon.select(
        F.col("word").alias("_w"), F.col("polarity").alias("_p")
    ).where(F.col("_p").isNotNull())
    boosts = lexicon.select(
        F.col("word").alias("_iw"), F.col("intensity").alias("_i")
    ).where(F.col("_i").isNotNull())
    scored = exploded.join(words, exploded["_tok"] == words["_w"], "left")
    scored = scored.join(boosts, scored["_prev"] == boosts["_iw"], "left")
    negated = F.col("_prev").isin(NEGATIONS) | (
        F.col("_i").isNotNull() & F.col("_prev2").isin(NEGATIONS)
    )
    raw_value = F.col("_p") * F.coalesce(F.col("_i"), F.lit(1.0))
    # greatest/least skip nulls, so only tokens with a polarity are clamped and scored.
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_value))
    signed = F.when(negated, clamped * F.lit(NEGATION_FACTOR)).otherwise(clamped)
    value = F.when(F.col("_p").isNotNull(), signed)
    return scored.groupBy(text_col).agg(
        F.coalesce(F.avg(value), F.lit(0.0)).alias(out_col)
    )
