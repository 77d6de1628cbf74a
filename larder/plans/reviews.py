"""The review fact, the reviewer dimension and summary sentiment.

Rows are typed, rows without a reviewer, score or summary are dropped, and the rest are
deduplicated on (reviewer, score, time, summary) before any summary is scored, so a
review listed under several products counts once and each distinct summary is scored
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import numbers, text
from larder.operators.lookup import lookup, materialise
from larder.operators.sentiment import score_texts

L = schemas.LINE_NO

REJECT_REASONS = ["missing_user", "bad_score", "missing_summary"]


def review_time(c: F.Column, number: F.Column) -> F.Column:
    """Integer part of a numeric time in plain digits, else the stripped text; ``number`` is what ``c`` reads as."""
    whole = numbers.truncate(number).cast("decimal(38,0)").cast("string")
    return F.when(number.isNotNull(), whole).otherwise(text.strip(text.present(c)))


def typed_reviews(raw: DataFrame) -> DataFrame:
    user = text.present(F.col("user_id"))
    # The number is read once, in a step of its own; the time uses it several times.
    return raw.withColumn("_time", numbers.number(F.col("time"))).select(
        L,
        F.col("review_id"),
        text.prefixed("REV_", user).alias("reviewer_id"),
        numbers.whole_number(F.col("score")).alias("score"),
        review_time(F.col("time"), F.col("_time")).alias("time"),
        text.present(F.col("summary")).alias("summary"),
    )


def review_rows(raw: DataFrame) -> DataFrame:
    """Distinct kept (reviewer_id, score, time, summary) rows, without sentiment."""
    typed = typed_reviews(raw)
    kept = typed.where(
        F.col("reviewer_id").isNotNull() & F.col("score").isNotNull() & F.col("summary").isNotNull()
    )
    return kept.select("reviewer_id", "score", "time", "summary").distinct()


def review_sentiment(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score of every distinct present summary of the review source."""
    summaries = raw.select(text.present(F.col("summary")).alias("summary"))
    return score_texts(summaries, "summary", lexicon, "sentiment_score")


class ReviewStar:
    """fact_reviews and dim_reviewer from one read, with the deduplicated rows reused."""

    def __init__(self, raw: DataFrame, lexicon: DataFrame):
        self.raw = raw
        self.lexicon = lexicon
        self._rows: DataFrame | None = None

    def rows(self) -> DataFrame:
        if self._rows is None:
            self._rows = materialise(review_rows(self.raw))
        return self._rows

    def fact(self) -> DataFrame:
        """Each distinct review with the score of its summary.

        Summaries are scored once each; the score is attached with a lookup that
        broadcasts summaries carrying a large share of reviews (a stock headline can be
        very common) and shuffles the rest.
        """
        rows = self.rows()
        weights = rows.groupBy("summary").agg(F.count(F.lit(1)).alias("_rows"))
        scores = score_texts(rows, "summary", self.lexicon, "sentiment_score")
        scored = materialise(
            scores.join(weights, "summary").select(
                F.col("summary").alias("_s"), "sentiment_score", "_rows"
            )
        )
        n = scored.count()
        joined = lookup(
            rows, scored, [("summary", "_s")], ["sentiment_score"],
            how="left", weight_col="_rows", rows=n,
        )
        return joined.select(*schemas.FACT_REVIEWS.fieldNames())

    def dim_reviewer(self) -> DataFrame:
        return self.rows().select("reviewer_id").distinct()


def fact_reviews(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    return ReviewStar(raw, lexicon).fact()


def dim_reviewer(raw: DataFrame) -> DataFrame:
    return review_rows(raw).select("reviewer_id").distinct()


def rejected_reviews(raw: DataFrame) -> DataFrame:
    typed = typed_reviews(raw)
    reason = (
        F.when(F.col("reviewer_id").isNull(), F.lit("missing_user"))
        .when(F.col("score").isNull(), F.lit("bad_score"))
        .when(F.col("summary").isNull(), F.lit("missing_summary"))
    )
    return typed.select(L, "review_id", reason.alias("reason")).where(F.col("reason").isNotNull())
