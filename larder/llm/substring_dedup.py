"""Removing passages that an earlier document already has.

A passage counts as repeated when at least ``window`` consecutive words of a document also
stand, in the same order, in a document with a smaller id.  The method is seed and extend:

1. Every window of words is represented by one anchor, the smallest hash among its short
   word sequences (winnowing).  Equal windows have equal anchors, so documents that share a
   passage meet when they are joined on anchors; neighbouring windows mostly share theirs,
   which leaves about one row for twenty words.
2. The windows around one anchor form a seed.  Seeds whose whole text agrees extend over
   the same words at both ends, and everything but the first document's copy is repeated.
3. Where seeds of one anchor differ, the repeat ends inside them.  One seed of each kind is
   opened and compared window by window, which finds the exact word at which it ends.

Overlapping windows together give the maximal repeats.  A passage shared by very many
documents costs each of them one row per seed, never a row per pair of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larder.llm.storage import keep_table
from larder.llm.words import WHITE_SPACE, Words, alphabet, hash_words, slices

_LETTERS = alphabet(WHITE_SPACE, fold_case=False)

ANCHOR_WORDS = 10


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _seeds(words: Words, window: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, hash of all their words, text, word, count."""
    grams = len(words.hashes) - anchor_words + 1
    starts = words.gram_starts(window)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(grams)
    anchor = _sliding_min(words.sequence_hashes(at, at + anchor_words), window - anchor_words + 1)[starts]
    doc = words.doc_of()[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(starts)))
    first = starts[head]
    content = words.sequence_hashes(first, first + count + window - 1)
    return anchor[head].view(np.int64), content.view(np.int64), doc[head], first - words.first[doc[head]], count


def _seed_rows(window: int, anchor_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for lo, hi, data, offsets in slices(batch.column("text")):
                anchor, content, doc, start, count = _seeds(hash_words(data, offsets, _LETTERS), window, anchor_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(content), ids.slice(lo, hi - lo).take(pa.array(doc)),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["anchor", "content", "id", "start", "windows"])
    return rows


def _open_windows(window: int):
    """Every window of the seeds listed for each document, with its own hash."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seeds = batch.column("id"), batch.column("seeds")
            for lo, hi, data, offsets in slices(batch.column("text")):
                words = hash_words(data, offsets, _LETTERS)
                listed = seeds.slice(lo, hi - lo)
                doc = np.repeat(np.arange(hi - lo), np.diff(listed.offsets.to_numpy()))
                flat = listed.flatten()
                start, count = (flat.field(i).to_numpy() for i in (0, 1))
                doc = np.repeat(doc, count)
                within = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(start, count) + within
                at = words.first[doc] + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.sequence_hashes(at, at + window).view(np.int64)),
                     ids.slice(lo, hi - lo).take(pa.array(doc)), pa.array(start.astype(np.int32))],
                    ["content", "id", "start"])
    return rows


def _cut(text: str | None, spans: list[dict] | None, window: int) -> tuple[str | None, int, int]:
    """Text without the words that the spans of windows cover, its words and removed words."""
    if text is None:
        return None, 0, 0
    data = text.encode()
    if not spans:
        return text, len(data.split()), 0
    array = np.frombuffer(data, dtype=np.uint8)
    words = hash_words(array, np.array([0, len(data)]), _LETTERS)
    n = len(words.hashes)
    edge = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edge, [s["start"] for s in spans], 1)
    np.add.at(edge, [s["start"] + s["windows"] + window - 1 for s in spans], -1)
    gone = np.cumsum(edge[:n]) > 0
    # Each word goes with the white space behind it, so what stays keeps its own layout.
    ends = np.append(words.byte_start[1:], len(data))
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    kept, at = [], 0
    for first, last in zip(edges[::2], edges[1::2]):
        kept.append(data[at : words.byte_start[first]])
        at = ends[last - 1]
    kept.append(data[at:])
    return b"".join(kept).decode(), n, int(gone.sum())


def _cut_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [_cut(t.as_py(), s.as_py(), window) for t, s in zip(batch.column("text"), batch.column("spans"))]
            text, words, removed = zip(*cut) if cut else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), pa.array(text, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                ["others", "text", "n_words", "n_removed"])
    return rows


def _after_first(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` with ``first``, the smallest id that has the same key."""
    return rows.join(rows.groupBy(*key).agg(F.min("id").alias("first")), list(key))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 50, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Cut every word covered by ``window`` words that a smaller id also has in that order.

    Words are runs of bytes other than ASCII white space.  Repeats are judged on the input
    texts.  Returns the columns of ``docs``, with the texts that are left (and their own white
    space), and ``n_words`` and ``n_removed``, which replace columns so called.  Ids are unique
    whole numbers; a row with a null id stays as it is and changes no other.  Null texts stay
    null and have no words.  Repeats within one document stay.
    """
    others = F.struct(*[c for c in docs.columns if c not in (text_col, "n_words", "n_removed")])
    source = docs.select(others.alias("others"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = source.select("id", "text").where("id is not null")
    id_text = "anchor long, content long, id long, start int, windows int"
    seeds = keep_table(known.mapInArrow(_seed_rows(window, anchor_words), id_text), "seeds")
    shared = seeds.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor")
    kinds = keep_table(_after_first(seeds.join(shared, "anchor"), "anchor", "content"), "seed-kinds")
    # An anchor needs a closer look where the first copies of its kinds lie in several documents.
    mixed = (kinds.groupBy("anchor").agg(F.min("first").alias("a"), F.max("first").alias("b"))
             .where("a < b").select("anchor"))
    whole = kinds.where("first < id").select("id", "start", "windows")
    to_open = (kinds.where("first = id").join(mixed, "anchor")
               .groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("seeds")))
    opened = keep_table(known.join(to_open, "id").select("id", "text", "seeds")
                        .mapInArrow(_open_windows(window), "content long, id long, start int"), "opened-seeds")
    partly = (_after_first(opened, "content").where("first < id")
              .select("id", "start", F.lit(1).alias("windows")))
    spans = whole.unionByName(partly).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    joined = source.join(spans, "id", "left").select("others", "text", "spans")
    counted = StructType([*joined.schema.fields[:2], StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return (joined.mapInArrow(_cut_rows(window), counted)
            .select("others.*", F.col("text").alias(text_col), "n_words", "n_removed"))


def substring_dedup(spark, source_dir: str) -> DataFrame:
    """Repeated passages of 50 or more words removed from ``documents``: digest of what is left.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the SHA-256 of the
    kept words joined by single spaces.
    """
    left = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
