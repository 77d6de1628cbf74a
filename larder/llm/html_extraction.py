"""Extracting the main text of web pages with a recurrent block labeller.

A page is a sequence of blocks.  Each block is described by its tag path and its hashed words, and
a bidirectional LSTM reads the whole sequence in both directions, so the label of a block depends on
everything before and behind it.  The network is written in numpy and learns from pages in many
layouts whose article is known, filled with text of the pages at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from larder.llm.columns import with_text_column
from larder.llm.html_blocks import Block, blocks
from larder.llm.html_layouts import make_page
from larder.llm.words import PUNCTUATION, alphabet, hash_words, slices

# Pages that lend their text for learning, pages made from it, and passes over those.
SAMPLE_PAGES = 100
MADE_PAGES = 1500
PASSES = 8

_PATH, _WORDS, _OTHER = 96, 24, 6
_INPUTS = _PATH + _WORDS + _OTHER
_HIDDEN = 16
_TOGETHER = 20_000

_LETTERS = alphabet(PUNCTUATION, fold_case=True)


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(_PATH, dtype=np.float32)
    for step in path:
        vector[crc32(step.encode()) % _PATH] = 1
    return vector


def describe(found: list[Block]) -> np.ndarray:
    """One row of inputs for each block."""
    out = np.zeros((len(found), _INPUTS), dtype=np.float32)
    if not found:
        return out
    out[:, :_PATH] = [_path_vector(b.path) for b in found]
    row = 0
    for _, _, data, offsets in slices(pa.array([b.text for b in found], pa.string())):
        words, n = hash_words(data, offsets, _LETTERS), len(offsets) - 1
        slot = words.doc_of() * _WORDS + (words.hashes % np.uint64(_WORDS)).astype(np.int64)
        counts = np.bincount(slot, minlength=n * _WORDS).reshape(n, _WORDS)
        many = np.diff(words.first)
        out[row : row + n, _PATH : _PATH + _WORDS] = np.sqrt(counts / np.maximum(many, 1)[:, None])
        out[row : row + n, -1] = np.log1p(many) / 5
        row += n
    size = np.array([len(b.text) for b in found])
    out[:, -2] = np.minimum(1, [b.link_chars for b in found] / size)
    out[:, -3] = np.log1p(size) / 8
    out[:, -4] = [b.text[-1] in ".!?:\"'" for b in found]
    out[:, -5] = size < 25
    out[:, -6] = [b.text[0] in "©&|·" for b in found]
    return out


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights of the two directions (inputs, state, bias) and of the output."""

    weights: dict[str, np.ndarray]

    def _read(self, x: np.ndarray, there: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction for inputs (step, page, value); ``there`` marks real blocks."""
        w, u, b = (self.weights[k + way] for k in "wub")
        inputs = x @ w + b
        h = c = np.zeros((x.shape[1], _HIDDEN), dtype=np.float32)
        states, trace = np.zeros((*x.shape[:2], _HIDDEN), dtype=np.float32), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            z = inputs[t] + h @ u
            gates, new = _squash(z[:, : 3 * _HIDDEN]), np.tanh(z[:, 3 * _HIDDEN :])
            i, f, o = np.split(gates, 3, axis=1)
            before = h, c
            c = np.where(there[t], f * c + i * new, c)
            out = np.tanh(c)
            h = np.where(there[t], o * out, h)
            states[t] = h
            trace.append((t, i, f, o, new, out, *before))
        return states, trace

    def chances(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(x, there, way)[0] for way in "fr"], axis=2)
        return _squash(both @ self.weights["v"] + self.weights["a"])

    def gradients(self, x: np.ndarray, there: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over all real blocks."""
        read = {way: self._read(x, there, way) for way in "fr"}
        both = np.concatenate([read["f"][0], read["r"][0]], axis=2)
        error = (_squash(both @ self.weights["v"] + self.weights["a"]) - y) * there[:, :, 0] / there.sum()
        out = {"v": np.einsum("tbh,tb->h", both, error), "a": error.sum()}
        for way, own in zip("fr", np.split(error[:, :, None] * self.weights["v"], 2, axis=2)):
            u = self.weights["u" + way]
            dz = np.zeros((*x.shape[:2], 4 * _HIDDEN), dtype=np.float32)
            du, dh, dc = np.zeros_like(u), 0, np.zeros((x.shape[1], _HIDDEN))
            for t, i, f, o, new, tanh_c, h, c in reversed(read[way][1]):
                real = there[t]
                dh = dh + own[t]
                inner = real * (dh * o * (1 - tanh_c**2) + dc)
                dz[t] = np.concatenate([inner * new * i * (1 - i), inner * c * f * (1 - f), real * dh * tanh_c * o * (1 - o), inner * i * (1 - new**2)], axis=1)
                du += h.T @ dz[t]
                dh = dz[t] @ u.T + ~real * dh
                dc = inner * f + ~real * dc
            out |= {"w" + way: np.einsum("tbd,tbz->dz", x, dz, optimize=True), "u" + way: du, "b" + way: dz.sum(axis=(0, 1))}
        return out

    def keep(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        kept = [np.zeros(len(p), dtype=bool) for p in pages]
        for group in _groups([len(p) for p in pages]):
            x, there = _batch([describe(pages[i]) for i in group])
            chances = self.chances(x, there)
            for column, i in enumerate(group):
                kept[i] = chances[: len(pages[i]), column] > 0.5
        return kept


def _groups(sizes: list[int]) -> Iterator[list[int]]:
    """Pages of like length, as many as fit in memory together."""
    group: list[int] = []
    for i in sorted(range(len(sizes)), key=sizes.__getitem__):
        if sizes[i]:
            if group and sizes[i] * (len(group) + 1) > _TOGETHER:
                yield group
                group = []
            group.append(i)
    if group:
        yield group


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), _INPUTS), dtype=np.float32)
    there = np.zeros((*x.shape[:2], 1), dtype=bool)
    for i, page in enumerate(pages):
        x[: len(page), i], there[: len(page), i] = page, True
    return x, there


def fit(texts: list[str], seed: int = 1) -> Labeller:
    """Learn from made pages that hold the given texts."""
    random, numbers = Random(seed), np.random.default_rng(seed)
    texts = [t for t in texts if t.strip()] or ["Some words of text.", "More text, and more words to read here."]
    made = [make_page(random.sample(texts, min(len(texts), 30)), random) for _ in range(MADE_PAGES)]
    examples = [(describe(b), labels) for b, labels in ((blocks(page), labels) for page, labels in made) if len(b) == len(labels)]
    scale = lambda *shape: (numbers.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"v": scale(2 * _HIDDEN), "a": np.float32(0)}
    for way in "fr":
        weights |= {"w" + way: scale(_INPUTS, 4 * _HIDDEN), "u" + way: scale(_HIDDEN, 4 * _HIDDEN), "b" + way: np.zeros(4 * _HIDDEN, np.float32)}
    model, step = Labeller(weights), 0
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for _ in range(PASSES):
        random.shuffle(examples)
        for at in range(0, len(examples), 32):
            part, step = examples[at : at + 32], step + 1
            x, there = _batch([e[0] for e in part])
            y = np.zeros(x.shape[:2], dtype=np.float32)
            for i, (_, labels) in enumerate(part):
                y[: len(labels), i] = labels
            for k, g in model.gradients(x, there, y).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                weights[k] = (weights[k] - 0.01 * change).astype(np.float32)
    return model


def fit_on_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most: int = SAMPLE_PAGES) -> Labeller:
    """Learn with the texts of at most ``most`` pages, chosen by a hash of their ids."""
    ids = [r[0] for r in pages.where(F.col(html_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(most).collect()]
    # Only the chosen pages are fetched, one for each id.
    rows = pages.where(F.col(id_col).isin(ids)).groupBy(id_col).agg(F.max(html_col)).orderBy(id_col).collect()
    return fit([b.text for _, html in rows for b in blocks(html)])


def extract_text(pages: DataFrame, model: Labeller, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each in column ``name``.

    White space inside a block becomes one space, and blocks are joined by one space in page order.
    Null and empty pages, and pages without an article, get an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def texts(html: pa.Array) -> pa.Array:
        out = []
        for lo in range(0, len(html), 500):
            found = [blocks(page or "") for page in html.slice(lo, 500).to_pylist()]
            out += [" ".join(b.text for b, own in zip(page, kept) if own) for page, kept in zip(found, shared.value.keep(found))]
        return pa.array(out, pa.string())

    return with_text_column(pages, name, StringType(), html_col, texts)


def page_texts(spark, source_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, fit_on_pages(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
