"""A sentiment model for review summaries, learned from the reviewers' own star scores.

A logistic regression on words and pairs of words tells favourable reviews from others.  Reviews are
first counted per summary, so a headline that very many reviews share is one row with a weight.  To
judge a summary, a model is used that has seen none of its rows: summaries are dealt to folds by a
hash of their text, and each fold is scored by a model fitted on the others.  The model that is saved
learns from all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.lookup import materialise
from larder.operators.sentiment import TOKEN_PATTERN
from larder.session import run_token, warehouse_dir

FOLDS = 4
FAVOURABLE, UNFAVOURABLE = 4, 2

# Slots that words and pairs of words are hashed to.
FEATURES = 1 << 14


def summary_counts(fact: DataFrame) -> DataFrame:
    """Each distinct summary with its favourable and unfavourable reviews; middle scores count as neither."""
    return fact.where("summary is not null").groupBy("summary").agg(
        F.count_if(F.col("score") >= FAVOURABLE).alias("good"), F.count_if(F.col("score") <= UNFAVOURABLE).alias("bad"))


def _examples(counts: DataFrame) -> DataFrame:
    """A weighted row for each summary and kind of review that it has."""
    kinds = F.array(*[F.struct(F.lit(label).alias("label"), F.col(c).cast("double").alias("weight")) for label, c in ((1.0, "good"), (0.0, "bad"))])
    return counts.select("summary", "fold", F.explode(kinds).alias("kind")).select("summary", "fold", "kind.*").where("weight > 0")


def _pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="summary", outputCol="words", pattern=TOKEN_PATTERN, gaps=False)
    pairs = NGram(inputCol="words", outputCol="pairs", n=2)
    hashed = [HashingTF(inputCol=c, outputCol=f"{c}_hashed", numFeatures=FEATURES, binary=True) for c in ("words", "pairs")]
    features = VectorAssembler(inputCols=["words_hashed", "pairs_hashed"], outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=15, tol=1e-4, standardization=False)
    return Pipeline(stages=[words, pairs, *hashed, features, model])


def fit(examples: DataFrame, path: str) -> PipelineModel | None:
    """A model, saved in the new folder ``path``, or none if the examples lack one of the two kinds.

    It is read back from there: a model fresh from fitting holds its session, and tasks that score with it
    could not be sent out once the session has observed a metric.
    """
    if examples.select("label").distinct().count() < 2:
        return None
    _pipeline().fit(examples).save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel | None, summaries: DataFrame) -> DataFrame:
    """``summaries`` with ``positive_probability``, the favourable share that the model expects."""
    if model is None:
        return summaries.withColumn("positive_probability", F.lit(None).cast("double"))
    # Sums of different order differ in their last digits.
    share = F.round(vector_to_array("probability")[1], 6)
    return model.transform(summaries).select(*summaries.columns, share.alias("positive_probability"))


def separation(scored: DataFrame, column: str) -> float | None:
    """The chance that a favourable review has a higher value than an unfavourable one; equal values count half.

    ``scored`` has a row per summary with ``good`` and ``bad`` reviews.  Values are grouped and summed up in
    order within ranges of them, so no task orders all rows.
    """
    by_value = scored.groupBy(F.col(column).alias("value")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    by_value = by_value.withColumn("range", F.floor(F.col("value") * 1000))
    inside = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("good") * (F.coalesce(F.sum("bad").over(inside), F.lit(0)) + F.col("bad") / 2)
    parts = by_value.withColumn("won", won).groupBy("range").agg(*[F.sum(c).alias(c) for c in ("won", "good", "bad")])
    total = good = bad = 0
    # A bounded number of ranges: values lie between -1 and 1.
    for part in parts.where("range is not null").orderBy("range").collect():
        total += part.won + part.good * bad
        good, bad = good + part.good, bad + part.bad
    return total / (good * bad) if good and bad else None


def train_sentiment_model(spark: SparkSession, fact: DataFrame, path: str | None = None) -> DataFrame:
    """Train on ``fact_reviews`` rows, save the model and judge every distinct summary.

    Returns ``summary`` and ``positive_probability`` by a model that has not seen the summary; null if the
    rows to learn from lack favourable or unfavourable ones.  The model (``model``), those that judged the folds
    (``folds``) and its quality on unseen summaries beside that of the word list (``quality``) are stored below
    ``path``, a new folder.
    """
    path = path or f"{warehouse_dir(spark)}/models/review-sentiment-{run_token()}"
    fold = F.pmod(F.xxhash64("summary"), F.lit(FOLDS)).alias("fold")
    counts = materialise(summary_counts(fact).select("*", fold))
    examples = _examples(counts).persist()
    try:
        scored = materialise(reduce(DataFrame.unionByName, [
            score(fit(examples.where(F.col("fold") != k), f"{path}/folds/{k}"), counts.where(F.col("fold") == k)) for k in range(FOLDS)]))
        fit(examples, f"{path}/model")
    finally:
        examples.unpersist()
    by_words = fact.where("summary is not null").groupBy("summary").agg(F.max("sentiment_score").alias("sentiment_score"))
    row = (separation(scored, "positive_probability"), separation(counts.join(by_words, "summary"), "sentiment_score"))
    spark.createDataFrame([row], "model_separation double, word_list_separation double").coalesce(1).write.parquet(f"{path}/quality")
    return scored.select("summary", "positive_probability")
