"""Review analyses over the review fact and the raw review source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import numbers, text, times

WHOLE = r"^[+-]?\d+$"


def whole_time(c: F.Column) -> F.Column:
    """The review time as a whole number of seconds, else null."""
    return F.when(c.rlike(WHOLE), c.try_cast("bigint"))


def reviewer_activity(fact: DataFrame) -> DataFrame:
    t = whole_time(F.col("time"))
    return fact.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
    )


def product_review_scores(raw: DataFrame) -> DataFrame:
    scored = raw.select(
        text.present(F.col("product_id")).alias("product_id"),
        numbers.whole_number(F.col("score")).alias("score"),
    ).where(F.col("product_id").isNotNull() & F.col("score").isNotNull())
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.count_if(F.col("score") == F.lit(5)).alias("five_star"),
    )


def sentiment_score_disagreement(fact: DataFrame) -> DataFrame:
    s, p = F.col("score"), F.col("sentiment_score")
    return fact.where(((s >= 4) & (p < 0)) | ((s <= 2) & (p > 0)))


def review_helpfulness(raw: DataFrame) -> DataFrame:
    rows = raw.select(
        numbers.whole_number(F.col("score")).alias("score"),
        numbers.round_half_away(numbers.number(F.col("helpfulness_numerator")), 0)
        .try_cast("bigint").alias("_num"),
        numbers.round_half_away(numbers.number(F.col("helpfulness_denominator")), 0)
        .try_cast("bigint").alias("_den"),
    ).where(F.col("score").isNotNull() & F.col("_num").isNotNull() & F.col("_den").isNotNull())
    agg = rows.groupBy("score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("_num").cast("bigint").alias("helpful_votes"),
        F.sum("_den").cast("bigint").alias("total_votes"),
    )
    ratio = F.when(
        F.col("total_votes") != 0, F.col("helpful_votes").cast("double") / F.col("total_votes")
    )
    return agg.select("score", "reviews", "helpful_votes", "total_votes", ratio.alias("helpful_ratio"))


def reviews_monthly(fact: DataFrame) -> DataFrame:
    t = whole_time(F.col("time"))
    month = times.month_start(times.utc_date_of_seconds(t))
    return fact.where(t.isNotNull()).groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.avg("sentiment_score").alias("avg_sentiment"),
    )


def reviewer_sentiment_drift(fact: DataFrame) -> DataFrame:
    """Change of a reviewer's mean sentiment from their first to their last year of reviews."""
    year = F.year(times.utc_date_of_seconds(whole_time(F.col("time"))))
    yearly = fact.withColumn("_year", year).where(F.col("_year").between(1, 9999)).groupBy(
        "reviewer_id", "_year"
    ).agg(F.avg("sentiment_score").alias("_mean"))
    ends = yearly.groupBy("reviewer_id").agg(
        F.min("_year").alias("first_year"), F.max("_year").alias("last_year"),
        F.min_by("_mean", "_year").alias("_first"), F.max_by("_mean", "_year").alias("_last"),
    )
    return ends.where(F.col("first_year") < F.col("last_year")).select(
        "reviewer_id", "first_year", "last_year",
        F.round("_first", 9).alias("first_sentiment"), F.round("_last", 9).alias("last_sentiment"),
        F.round(F.col("_last") - F.col("_first"), 9).alias("drift"),
    )
