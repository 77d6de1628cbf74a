"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A word can be cut
into pieces in many ways; the forward algorithm adds up the probabilities of all of them, so no
single segmentation has to be right.  The probabilities are learned by expectation maximisation
over the words of labelled texts.

Texts are handled as bytes, and each byte is a piece too, so every word has a segmentation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from larder.llm.columns import with_text_column
from larder.llm.words import alphabet, hash_words, slices

# Labelled texts of each language that the model is fitted on, and rounds of fitting.
TRAINING_TEXTS = 600
ROUNDS = 4

UNKNOWN = "und"

_LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalpha()), fold_case=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# A word starts with this byte.
_START = 1

# Longer words take no part in fitting; their sums would be too small for a number.
FITTED_BYTES = 60

_SLOTS = 18
_BASE = np.uint64(0x9E3779B97F4A7C15)

# After so many bytes, only those places go on that end like a longer piece.
_DOORS = (4, 6, 9, 13)


def vocabulary(model_file: str) -> list[bytes]:
    """All pieces of a sentencepiece model as bytes, in lower case, and all single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower().replace("▁", chr(_START)).encode() for i in range(3, len(model))}
    return sorted(pieces | {bytes([b]) for b in range(256)})


def _key(piece: bytes) -> int:
    """A hash of 64 bits, built from the last byte to the first."""
    key = 0
    for byte in reversed(piece):
        key = (key * int(_BASE) + byte + 1) % 2**64
    return key


class _Table:
    """Finds the number of a key, for many keys at once."""

    def __init__(self, keys: list[int]):
        self.count = len(keys)
        self._levels = []
        keys, numbers = np.array(keys, dtype=np.uint64), np.arange(len(keys))
        while len(keys):
            slots, first = np.unique(self._slot(keys), return_index=True)
            held = np.zeros(1 << _SLOTS, dtype=np.uint64)
            number = np.full(1 << _SLOTS, self.count, dtype=np.int32)
            held[slots], number[slots] = keys[first], numbers[first]
            self._levels.append((held, number))
            keys, numbers = np.delete(keys, first), np.delete(numbers, first)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * _BASE >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; ``count`` where there is none."""
        slots = self._slot(keys)
        found = np.full(len(keys), self.count, dtype=np.int32)
        for held, number in self._levels:
            np.copyto(found, number[slots], where=held[slots] == keys)
        return found


class Pieces:
    """Finds the pieces in words, at one place of many words at once."""

    def __init__(self, pieces: list[bytes]):
        self.count, self.longest = len(pieces), max(map(len, pieces))
        self._all = _Table([_key(p) for p in pieces])
        self._doors = {size: _Table(sorted({_key(p[-size:]) for p in pieces if len(p) > size})) for size in _DOORS}

    def ending(self, letters: np.ndarray) -> Iterator[tuple[int, list[tuple[int, np.ndarray, np.ndarray]]]]:
        """For each end, the pieces that end there: their length, the rows of ``letters`` that have one, and its number."""
        columns = np.ascontiguousarray(letters.T).astype(np.uint64) + np.uint64(1)
        for end in range(1, len(columns) + 1):
            rows, key, found = np.arange(len(letters)), np.zeros(len(letters), dtype=np.uint64), []
            for size in range(1, min(end, self.longest) + 1):
                column = columns[end - size]
                key = key * _BASE + (column if len(rows) == len(column) else column[rows])
                number = self._all.find(key)
                some = np.flatnonzero(number < self.count)
                if len(some):
                    found.append((size, rows[some], number[some]))
                if size in self._doors:
                    on = np.flatnonzero(self._doors[size].find(key) < self._doors[size].count)
                    rows, key = rows[on], key[on]
                    if not len(rows):
                        break
            yield end, found


@dataclass(frozen=True)
class DistinctWords:
    """Distinct words of some texts in groups of like length, and where the texts have them."""

    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    which: np.ndarray
    text: np.ndarray
    count: int


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> DistinctWords:
    """Whole words, lower-cased in ASCII; each group has their numbers, letters and lengths."""
    words = hash_words(data, offsets, _LETTERS)
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    start, length = words.byte_start[first], (words.byte_end - words.byte_start)[first]
    bounds = [0, 6, 10, 16, 32]
    while bounds[-1] < length.max(initial=0):
        bounds.append(2 * bounds[-1])
    padded = np.append(_LOWER[data], np.zeros(bounds[-1], dtype=np.uint8))
    groups = []
    for low, high in zip(bounds, bounds[1:]):
        own = np.flatnonzero((length > low) & (length <= high))
        if len(own):
            letters = np.full((len(own), high + 1), _START, dtype=np.uint8)
            letters[:, 1:] = padded[start[own, None] + np.arange(high)]
            groups.append((own, letters, length[own] + 1))
    return DistinctWords(groups, which, words.doc_of(), len(first))


def log_sums(pieces: Pieces, letters: np.ndarray, length: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log of the probability of each row, summed over all its segmentations, by language.

    Only the sums that the longest piece reaches back to are held.  Those of a long word get very
    small, so they are scaled up together from time to time.
    """
    sums = np.zeros((pieces.longest + 1, len(letters), p.shape[1]))
    sums[0] = 1
    scale, total = np.zeros((2, *sums.shape[1:]))
    for end, found in pieces.ending(letters):
        now = sums[end % len(sums)]
        now[:] = 0
        for size, rows, number in found:
            now[rows] += sums[(end - size) % len(sums), rows] * p[number]
        done = length == end
        total[done] = np.log(now[done]) + scale[done]
        if end % 8 == 0 and (small := now < 1e-100).any():
            sums[:, small] *= 1e100
            scale[small] -= np.log(1e100)
    return total


def _forward(pieces: Pieces, letters: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, list]:
    """Summed probability of each prefix of each row in one language, and the pieces met."""
    sums = np.zeros((letters.shape[1] + 1, len(letters)))
    sums[0] = 1
    edges = []
    for end, found in pieces.ending(letters):
        for size, rows, number in found:
            sums[end, rows] += sums[end - size, rows] * p[number]
            edges.append((end, size, rows, number))
    return sums, edges


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
        languages, scores, row = [], [], 0
        for _, _, data, offsets in slices(texts):
            seen = _distinct_words(data, offsets)
            by_word = np.zeros((seen.count, len(self.languages)))
            for own, letters, length in seen.groups:
                by_word[own] = log_sums(self.pieces, letters, length, self.probabilities)
            n = len(offsets) - 1
            total = np.stack([np.bincount(seen.text, by_word[seen.which, k], n) for k in range(len(self.languages))], axis=1)
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            ascii_letters = np.append(0, np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122)))[offsets]
            for i in range(n):
                known = ascii_letters[i + 1] > ascii_letters[i] or any(map(str.isalpha, texts[row + i].as_py() or ""))
                languages.append(self.languages[best[i]] if known else UNKNOWN)
                scores.append(float(share[i]) if known else 0.0)
            row += n
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def fit(texts: list[tuple[str, str]], vocabulary: list[bytes], rounds: int = ROUNDS) -> LanguageModel:
    """Learn piece probabilities of each language from (language, text) rows."""
    pieces, languages = Pieces(vocabulary), sorted({lang for lang, _ in texts})
    sizes = np.array([len(p) for p in vocabulary] + [1])
    learned = []
    for language in languages:
        _, _, data, offsets = next(_whole([t for lang, t in texts if lang == language]))
        seen = _distinct_words(data, offsets)
        weight = np.bincount(seen.which, minlength=seen.count)
        p = 1e-4 ** sizes.astype(float) ** 0.5
        for _ in range(rounds):
            counts = np.full(pieces.count + 1, 0.01)
            for own, letters, length in seen.groups:
                short = length <= FITTED_BYTES
                own, letters, length = own[short], letters[short, :FITTED_BYTES], length[short]
                sums, edges = _forward(pieces, letters, p)
                rows = np.arange(len(own))
                after = np.zeros(sums.shape)
                after[length, rows] = weight[own] / sums[length, rows]
                for end, size, some, found in sorted(edges, key=lambda e: -e[0]):
                    share = p[found] * after[end, some]
                    after[end - size, some] += share
                    counts += np.bincount(found, share * sums[end - size, some], len(counts))
            p = counts / counts[:-1].sum()
        learned.append(p)
    return LanguageModel(languages, pieces, np.stack(learned, axis=1) if learned else np.zeros((pieces.count + 1, 0)))


def _whole(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """All texts as one slice."""
    coded = [t.encode() for t in texts]
    yield 0, len(texts), np.frombuffer(b"".join(coded), dtype=np.uint8), np.append(0, np.cumsum([len(c) for c in coded]))


def training_texts(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int) -> list[tuple[str, str]]:
    """At most ``per_language`` texts of each language, chosen by a hash of their ids."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("id is not null and text is not null and lang is not null")
    chosen = rows.select("id", "lang").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    # Only the chosen texts are fetched, one for each id.
    ids = [r.id for r in chosen.select("id").distinct().collect()]
    return [(r.lang, r.text) for r in rows.where(F.col("id").isin(ids)).groupBy("id").agg(F.min_by("lang", "text").alias("lang"), F.min("text").alias("text")).orderBy("id").collect()]


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with struct ``name``: ``lang`` and its ``score``, the probability given the text.

    Texts that are null or have no letter get language ``und`` and score 0, as all do if the model
    was fitted on no text.  Whole texts count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])
    return with_text_column(docs, name, kind, text_col, lambda texts: shared.value.predict(texts))


def language_id(spark, source_dir: str) -> DataFrame:
    """Language of every text of ``documents``, learned from four fifths of their labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = training_texts(docs.where(~held_out), "doc_id", "text", "lang", TRAINING_TEXTS)
    model = fit(rows, vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language")["lang"].alias("lang_pred"), F.col("language")["score"].alias("score"))
