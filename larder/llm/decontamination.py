"""Finding benchmark passages in documents with multi-pattern search over words.

The patterns are all windows of ten consecutive words of the benchmark items; an item that
is shorter is one pattern.  The search is Wu and Manber's, with words as its characters:

* A shift table holds, for each pair of neighbouring words, how far the search may move
  without passing the end of a pattern.  Pairs that occur in no pattern allow the longest
  step, so most words of a clean document are never looked at.
* Where the shift is zero, the pair ends some patterns.  A table by final pair selects them,
  and their words are compared one by one with the document's.

Many stretches of text are searched side by side, each moving by its own shifts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from larder.llm.columns import with_text_column
from larder.llm.words import PUNCTUATION, Words, alphabet, hash_words, slices

_LETTERS = alphabet(PUNCTUATION, fold_case=True)

# Text of benchmark items that one pass over the documents searches for.
BLOCK_BYTES = 16_000_000

_TABLE_BITS = 20
_STRETCH = 256

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("items", ArrayType(StringType())),
    StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("stop", LongType())]))),
])


def _pair(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    return before * np.uint64(0x9E3779B97F4A7C15) ^ last


def _slot(pair: np.ndarray) -> np.ndarray:
    return (pair * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


@dataclass(frozen=True)
class Patterns:
    """Patterns of one length: their words, sorted by final pair, and the items that have them."""

    words: np.ndarray
    last_pair: np.ndarray
    items: list[tuple[str, ...]]
    shift: np.ndarray

    def search(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: the word at which it starts, and its pattern."""
        length = self.words.shape[1]
        pair = lambda at: _pair(text.hashes[at - 1], text.hashes[at]) if length > 1 else text.hashes[at]
        # Places where a pattern can end, in stretches that are searched side by side.
        low, high = text.first[:-1] + length - 1, text.first[1:]
        parts = np.maximum(0, -(-(high - low) // _STRETCH))
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at = np.repeat(low, parts) + within * _STRETCH
        stop = np.minimum(at + _STRETCH, np.repeat(high, parts))
        found = []
        while len(at):
            step = self.shift[_slot(pair(at))]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(found) if found else np.zeros(0, np.int64)
        keys = pair(ends)
        lo, hi = (np.searchsorted(self.last_pair, keys, side) for side in ("left", "right"))
        starts = np.repeat(ends, hi - lo) - (length - 1)
        pattern = np.repeat(lo - np.cumsum(hi - lo) + (hi - lo), hi - lo) + np.arange((hi - lo).sum())
        for word in range(length):
            same = text.hashes[starts + word] == self.words[pattern, word]
            starts, pattern = starts[same], pattern[same]
        return starts, pattern


def _patterns(items: list[tuple[str, str]], window: int, short_items: bool) -> list[Patterns]:
    """Search tables for each pattern length that occurs (only ``window`` for longer items)."""
    texts = pa.array([text for _, text in items], pa.string())
    owners: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for lo, _, data, offsets in slices(texts):
        words = hash_words(data, offsets, _LETTERS)
        for i in range(len(offsets) - 1):
            own = words.hashes[words.first[i] : words.first[i + 1]].tolist()
            length = min(window, len(own))
            if length < window and not short_items:
                continue
            for start in range(len(own) - length + 1 if own else 0):
                owners[length][tuple(own[start : start + length])].add(items[lo + i][0])
    tables = []
    for length, found in owners.items():
        words = np.array(list(found), dtype=np.uint64).reshape(len(found), length)
        pairs = _pair(words[:, :-1], words[:, 1:]) if length > 1 else words
        order = np.argsort(pairs[:, -1], kind="stable")
        shift = np.full(1 << _TABLE_BITS, pairs.shape[1], dtype=np.int64)
        for column in range(pairs.shape[1]):
            np.minimum.at(shift, _slot(pairs[:, column]), pairs.shape[1] - 1 - column)
        owned = [tuple(sorted(x)) for x in found.values()]
        tables.append(Patterns(words[order], pairs[order, -1], [owned[i] for i in order], shift))
    return tables


def _search(tables: list[Patterns], texts: pa.Array) -> pa.Array:
    counts, hits, items, spans, runs = [], [], [], [], [0]
    for _, _, data, offsets in slices(texts):
        words = hash_words(data, offsets, _LETTERS)
        edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        own: dict[int, set[str]] = defaultdict(set)
        for table in tables:
            starts, pattern = table.search(words)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + table.words.shape[1], -1)
            docs = np.searchsorted(words.first, starts, side="right") - 1
            for doc, which in set(zip(docs.tolist(), pattern.tolist())):
                own[doc].update(table.items[which])
        inside = np.cumsum(edge[:-1]) > 0
        covered = np.append(0, np.cumsum(inside))
        doc = words.doc_of()
        cut = inside[1:] & inside[:-1] & (doc[1:] == doc[:-1])
        begin = np.flatnonzero(inside & ~np.append(False, cut)[: len(inside)])
        end = np.flatnonzero(inside & ~np.append(cut, False)[: len(inside)]) + 1
        spans.append(np.stack([begin, end]) - words.first[doc[begin]])
        runs += (runs[-1] + np.cumsum(np.bincount(doc[begin], minlength=len(offsets) - 1))).tolist()
        counts.append(np.diff(words.first))
        hits.append(np.diff(covered[words.first]))
        items += [sorted(own.get(i, ())) for i in range(len(offsets) - 1)]
    whole = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
    start, stop = np.concatenate(spans, axis=1) if spans else np.zeros((2, 0), np.int64)
    ranges = pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pa.StructArray.from_arrays([start, stop], ["start", "stop"]))
    return pa.StructArray.from_arrays(
        [whole(counts), whole(hits), pa.array(items, pa.list_(pa.string())), ranges], FOUND.names)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of bounded size."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).na.drop()
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", window: int = 10, name: str = "found",
                   short_items: bool = True) -> DataFrame:
    """``docs`` with the benchmark passages that each text contains.

    Adds the struct ``name`` (replacing a column so called): ``n_words``, ``n_hit`` (words inside
    an occurrence), ``items`` (ids of the items that occur, sorted as strings) and ``spans`` (the
    ranges of words hit).  Words are runs of ASCII letters and digits and of all characters
    outside ASCII; A-Z count as a-z.  Null texts have no words; items with a null id or text, or
    without words, never occur, nor do items of fewer than ``window`` words unless ``short_items``.
    A benchmark larger than ``BLOCK_BYTES`` is searched for in several passes, whose hits are
    merged, so no broadcast grows with it.
    """
    spark, parts = docs.sparkSession, []
    for number, block in enumerate(_blocks(benchmark, item_col, item_text_col)):
        tables = spark.sparkContext.broadcast(_patterns(block, window, short_items))
        parts.append(f"{name}_{number}" if number else name)
        docs = with_text_column(docs, parts[-1], FOUND, text_col, lambda texts, tables=tables: _search(tables.value, texts))
    if len(parts) > 1:
        all_of = lambda field: F.flatten(F.array(*[F.col(p)[field] for p in parts]))
        words = F.array_distinct(F.flatten(F.transform(all_of("spans"), lambda s: F.sequence(s["start"], s["stop"] - 1))))
        docs = docs.withColumn(name, F.struct(
            F.col(name)["n_words"].alias("n_words"), F.size(words).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(all_of("items"))).alias("items"), F.array_distinct(all_of("spans")).alias("spans")))
    return docs.drop(*parts[1:])


def benchmark_decontamination(spark, source_dir: str) -> DataFrame:
    """Benchmark passages of ten words found in ``documents``, one row per document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    items = F.col("found")["items"]
    return found.select(
        "doc_id", F.col("found")["n_words"].alias("n_words"), F.col("found")["n_hit"].alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found")["n_hit"] > 0).alias("contaminated"))
