"""Lexicon scoring: intensifiers, negation, case and punctuation."""

import pytest

from larder.operators.sentiment import score_texts


@pytest.fixture()
def lexicon(spark):
    # A made-up lexicon for these checks.
    return spark.createDataFrame(
        [("good", 0.6, None), ("very", None, 1.5), ("awful", -1.0, None), ("super", 0.5, 1.6)],
        "word string, polarity double, intensity double",
    )


def scores(spark, lexicon, texts):
    df = spark.createDataFrame([(t,) for t in texts], "summary string")
    return {r.summary: r.s for r in score_texts(df, "summary", lexicon, "s").collect()}


def test_examples(spark, lexicon):
    got = scores(spark, lexicon, ["good", "not good", "VERY good!", "table", "  ", "not very good"])
    assert got["good"] == pytest.approx(0.6)
    assert got["not good"] == pytest.approx(-0.3)
    assert got["VERY good!"] == pytest.approx(0.9)
    assert got["table"] == 0.0
    assert got["  "] == 0.0
    assert got["not very good"] == pytest.approx(-0.45)


def test_clamping_and_mean(spark, lexicon):
    got = scores(spark, lexicon, ["very awful", "good awful", "super good", None])
    assert got["very awful"] == pytest.approx(-1.0)
    assert got["good awful"] == pytest.approx(-0.2)
    # "super" scores itself (0.5) and boosts "good" to 0.96.
    assert got["super good"] == pytest.approx((0.5 + 0.96) / 2)
    assert None not in got


def test_matches_brute_force(spark, lexicon):
    import re

    words = {r.word: (r.polarity, r.intensity) for r in lexicon.collect()}
    texts = ["Not super good, never awful", "so so", "it's good... good?", "no very good", "Très good"]

    def brute(t):
        toks = re.findall(r"[\w']+", t.lower())
        toks = [x for x in toks if "_" not in x]
        vals = []
        for i, tok in enumerate(toks):
            p = words.get(tok, (None, None))[0]
            if p is None:
                continue
            prev = toks[i - 1] if i >= 1 else None
            inten = words.get(prev, (None, None))[1] if prev else None
            v = max(-1.0, min(1.0, p * (inten if inten is not None else 1.0)))
            before = toks[i - 2] if i >= 2 else None
            if prev in ("not", "no", "never") or (inten is not None and before in ("not", "no", "never")):
                v *= -0.5
            vals.append(v)
        return sum(vals) / len(vals) if vals else 0.0

    got = scores(spark, lexicon, texts)
    for t in texts:
        assert got[t] == pytest.approx(brute(t)), t
