"""The learned sentiment of summaries.  All summaries are made up."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from larder.plans.sentiment_model import fit, score, separation, train_sentiment_model

FACT = "reviewer_id string, score int, time string, summary string, sentiment_score double"


def reviews(changed=None):
    pick = random.Random(4)
    good, bad, other = ["great", "tasty", "love it"], ["awful", "stale", "not great"], ["tea", "box", "coffee", "dog food", "the"]
    rows = []
    for i in range(300):
        kind = pick.choice([good, bad])
        summary = f"{pick.choice(other)} {pick.choice(kind)} {pick.choice(other)} {i % 150}"
        rows.append((f"REV_{i}", pick.choice([4, 5] if kind is good else [1, 2]), "0", summary, 0.0))
    rows += [("REV_x", 3, "0", "only middling", 0.0), ("REV_y", 5, "0", "", 0.0)]
    return [(r, 6 - s if text == changed else s, t, text, x) for r, s, t, text, x in rows]


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "sentiment")
    return path, {r.summary: r.positive_probability for r in train_sentiment_model(spark, spark.createDataFrame(reviews(), FACT), path).collect()}


def test_every_summary_is_judged_and_favourable_ones_higher(spark, trained):
    path, found = trained
    assert set(found) == {r[3] for r in reviews()} and all(0 <= p <= 1 for p in found.values())
    quality = spark.read.parquet(f"{path}/quality").first()
    assert quality.model_separation > 0.95 and quality.word_list_separation == 0.5


def test_own_scores_do_not_matter(spark, trained, tmp_path):
    summary = reviews()[0][3]
    again = train_sentiment_model(spark, spark.createDataFrame(reviews(changed=summary), FACT), str(tmp_path / "again"))
    assert again.where(F.col("summary") == summary).first().positive_probability == pytest.approx(trained[1][summary], abs=1e-5)


def test_the_saved_model_scores_new_summaries(spark, trained):
    new = spark.createDataFrame([("great tasty",), ("awful stale",)], "summary string")
    great, awful = [r.positive_probability for r in score(PipelineModel.load(f"{trained[0]}/model"), new).collect()]
    assert great > 0.8 > 0.2 > awful


def test_a_session_that_observed_metrics_can_score(spark, tmp_path):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    examples = spark.createDataFrame([("great tea", 1.0, 1.0), ("awful tea", 0.0, 1.0)], "summary string, label double, weight double")
    found = {r.summary: r.positive_probability for r in score(fit(examples, str(tmp_path / "model")), examples).collect()}
    assert seen.get == {"rows": 3} and found["great tea"] > found["awful tea"]


def test_one_kind_of_review_teaches_nothing(spark, tmp_path):
    fact = spark.createDataFrame([r for r in reviews() if r[1] > 2][:20], FACT)
    assert {r.positive_probability for r in train_sentiment_model(spark, fact, str(tmp_path / "none")).collect()} == {None}
    assert train_sentiment_model(spark, fact.limit(0), str(tmp_path / "empty")).count() == 0


def test_separation_counts_pairs(spark):
    rows = [(0.1, 1, 2), (0.5, 3, 1), (0.5001, 0, 2), (0.9, 2, 0), (0.5, 1, 1), (None, 5, 5)]
    pairs = [(g, b) for g, n, _ in rows[:5] for _ in range(n) for b, _, m in rows[:5] for _ in range(m)]
    plain = sum((g > b) + (g == b) / 2 for g, b in pairs) / len(pairs)
    assert separation(spark.createDataFrame(rows, "value double, good long, bad long"), "value") == pytest.approx(plain)
