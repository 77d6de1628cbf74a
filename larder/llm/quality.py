"""Scoring text quality with a Bradley-Terry model learned from preference pairs.

A labelled good text is preferred to a labelled bad one.  The model gives each text a strength,
linear in features of its characters, such that the difference of two strengths is the log-odds of
the first being preferred; logistic loss on all pairs of a good and a bad text fits it.  Strengths are then
mapped to the probability of the label 1, and a text is rejected where its score lies below a
cut-off, given as a number or as a quantile of labelled scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from larder.llm.columns import with_text_column
from larder.llm.storage import keep
from larder.llm.words import WHITE_SPACE, alphabet, hash_words, slices
from larder.operators.keys import number_rows

# The scale on which strengths are summed up while fitting, in log-odds around the mean text's.
STEP, STEPS = 1 / 16, 512
_SCALE = np.arange(-STEPS, STEPS + 1) * STEP

# Most rounds of Newton's method, and the weight of the squared weights beside the mean loss of a pair.
ROUNDS = 15
PENALTY = 1 / 30_000

CUT_OFF = 0.3

# Kinds of characters; other marks each have a kind of their own.
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KIND = np.zeros(256, dtype=np.int64)
_KIND[list(_MARKS)] = np.arange(len(_MARKS)) + 7
for _kind, _bytes in enumerate((b" ", b"\n", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(128, 256))), 1):
    _KIND[list(_bytes)] = _kind
_KINDS = len(_MARKS) + 7
_COARSE = np.minimum(_KIND, 7)
_FEATURES = _KINDS + 68

_WORDS = alphabet(WHITE_SPACE, fold_case=True)


def features(texts: pa.Array) -> np.ndarray:
    """Per text: shares of each kind of character, of neighbouring kinds and of repeated words, and its length."""
    out = [np.zeros((0, _FEATURES))]
    for _, _, data, offsets in slices(texts):
        n, size = len(offsets) - 1, np.diff(offsets)
        text = np.repeat(np.arange(n), size)
        single = np.bincount(text * _KINDS + _KIND[data], minlength=n * _KINDS).reshape(n, _KINDS)
        coarse = _COARSE[data]
        inner = text[1:] == text[:-1]
        pairs = np.bincount((text[1:] * 64 + coarse[:-1] * 8 + coarse[1:])[inner], minlength=n * 64).reshape(n, 64)
        shares = np.sqrt(np.concatenate([single, pairs], axis=1) / np.maximum(size, 1)[:, None])
        words = hash_words(data, offsets, _WORDS)
        doc = words.doc_of()
        again = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
        repeated = np.sqrt(np.bincount(doc[1:][again], minlength=n) / np.maximum(np.diff(words.first), 1))
        rest = [repeated, np.log1p(size) / 10, np.minimum(size, 50) / 50, np.minimum(size, 200) / 200]
        out.append(np.concatenate([shares, np.stack(rest, axis=1)], axis=1))
    return np.concatenate(out)


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    slope: float
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return _probability(x @ self.weights * self.slope + self.base)


def _total(described: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``add(x, good)`` over all labelled texts; tasks send one array each, summed up on the executors."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(-1, _FEATURES).astype(float)
                part = add(x, batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    arrays = described.select("x", "label").mapInArrow(parts, "part binary").rdd.map(lambda r: np.frombuffer(r.part))
    return arrays.treeAggregate(np.zeros(1), lambda a, b: a + b, lambda a, b: a + b)


def _step(x: np.ndarray, weights: np.ndarray, middle: float) -> np.ndarray:
    """The step of the scale of strengths that each text stands on."""
    return np.clip(np.rint((x @ weights - middle) / STEP), -STEPS, STEPS).astype(int) + STEPS


def _by_strength(described: DataFrame, weights: np.ndarray, middle: float) -> np.ndarray:
    """Per label and step of strength: the sum of its texts' features and, last, their number."""
    def add(x: np.ndarray, label: np.ndarray) -> np.ndarray:
        place = (label == 1) * len(_SCALE) + _step(x, weights, middle)
        order = np.argsort(place, kind="stable")
        found, first = np.unique(place[order], return_index=True)
        out = np.zeros((2 * len(_SCALE), _FEATURES + 1))
        out[found] = np.add.reduceat(np.concatenate([x, np.ones((len(x), 1))], axis=1)[order], first)
        return out.ravel()

    return (_total(described, add) + np.zeros(2 * len(_SCALE) * (_FEATURES + 1))).reshape(2, len(_SCALE), _FEATURES + 1)


def _calibrate(good: np.ndarray, bad: np.ndarray) -> tuple[float, float]:
    """Slope and base that turn strengths into the log-odds of the label 1, from the texts on each step."""
    x, w = np.stack([_SCALE, np.ones(len(_SCALE))], axis=1), np.zeros(2)
    for _ in range(ROUNDS):
        p = _probability(x @ w)
        curve = (x * ((good + bad) * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        w -= np.linalg.solve(curve, x.T @ ((good + bad) * p - good) + 0.01 * w)
    return float(w[0]), float(w[1])


def fit(described: DataFrame) -> QualityModel:
    """Learn from all pairs of a good and a bad text among rows with features ``x`` and a ``label``.

    Newton's method.  A text's part in the loss depends on its strength and on how many texts of the other
    kind have which strength, so each round sums up texts by small steps of strength instead of forming pairs.
    With labels of one kind only there is no preference, and every text gets their share.
    """
    weights, middle = np.zeros(_FEATURES), 0.0
    sums = _by_strength(described, weights, middle)
    bad, good = sums[:, :, -1]
    if not good.any() or not bad.any():
        return QualityModel(weights, 0.0, -3.0 if bad.any() else 3.0)
    pairs, mean = good.sum() * bad.sum(), sums[:, :, :-1].sum(axis=(0, 1)) / sums[:, :, -1].sum()
    wrong = _probability(_SCALE[None, :] - _SCALE[:, None])
    curve = wrong * (1 - wrong)
    for _ in range(ROUNDS):
        (bad_x, good_x), (bad, good) = sums[:, :, :-1], sums[:, :, -1]
        slope = (good @ wrong @ bad_x - (wrong @ bad) @ good_x) / pairs
        share = np.stack([good @ curve, curve @ bad]) / pairs

        def add(x: np.ndarray, label: np.ndarray, weights=weights, middle=middle, share=share) -> np.ndarray:
            return ((x * share[(label == 1).astype(int), _step(x, weights, middle)][:, None]).T @ x).ravel()

        across = good_x.T @ curve @ bad_x / pairs
        bend = _total(described, add).reshape(_FEATURES, _FEATURES) - across - across.T
        change = np.linalg.solve(bend + PENALTY * np.eye(_FEATURES), slope + PENALTY * weights)
        # Sums of different order differ in their last digits.
        weights = np.round(weights - change, 6)
        middle = float(mean @ weights)
        sums = _by_strength(described, weights, middle)
        if np.abs(change).max() < 0.01:
            break
    bad, good = sums[:, :, -1]
    slope, base = _calibrate(good, bad)
    return QualityModel(weights, slope, base - slope * middle)


def fit_labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "quality") -> tuple[QualityModel, DataFrame, float]:
    """Fit on all labelled texts.

    Also returns their scores (``score``) and the share of bad ones among them.  Labels are 0 or 1; rows whose id or label is null don't count.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).na.drop()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Features are smaller than texts, so they are what a join moves.
    described = with_text_column(texts, "x", ArrayType(FloatType()), "text", lambda t: pa.array(list(features(t).astype(np.float32)), pa.list_(pa.float32())))
    described = keep(described.drop("text").join(known, "id").select("x", "label"))
    model = fit(described)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, _FEATURES).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(model.score(x), pa.float64())], ["score"])

    bad = described.agg(F.avg((F.col("label") != 1).cast("double"))).first()[0]
    return model, described.select("x").mapInArrow(score, "score double"), bad or 0.0


def quantile_cut_off(scores: DataFrame, rejected: float) -> float:
    """The score below which the share ``rejected`` of the labelled texts lies; 0 without any."""
    ranked = number_rows(scores, "score", "rank", start=0)
    place = rejected * (ranked.rows - 1)
    around = ranked.frame.where(F.col("rank").isin(math.floor(place), math.ceil(place)))
    return around.agg(F.avg("score")).first()[0] or 0.0


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with column ``name``: how likely each whole text is a good one, from 0 to 1.

    Null and empty texts are scored alike, by the model's value for no characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_column(docs, name, DoubleType(), text_col, lambda t: pa.array(shared.value.score(features(t)), pa.float64()))


def quality_scores(spark, source_dir: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from four fifths of ``labels``."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model, _, _ = fit_labelled(docs, spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT_OFF).cast("int").alias("predicted"))
