"""Grouping near-copies by circulant MinHash, banding and exact Jaccard similarity.

A document stands for the set of its word shingles.  One permutation scatters the shingles;
a second one, circularly shifted by 0, 1, 2, ... places, gives all coordinates of the
signature, so two permutations replace one per coordinate.  Documents that agree in a whole
band of coordinates are candidates, and their full sets decide.

Large groups are never compared pair by pair:

* Documents with equal sets form one class, and only its smallest id is compared further.
* All buckets with the same most central member, their hub, form one neighbourhood.  Similar texts share
  a bucket and so its hub, and a text has few hubs although it has many buckets.
* A neighbourhood is cut into blocks of bounded size.  Each pair of blocks is one small task, which
  compares full sets and returns just enough links to connect what is similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.storage import keep
from larder.llm.tokens import release_encoders
from larder.llm.words import WHITE_SPACE, Words, alphabet, hash_words, mix, slices

_LETTERS = alphabet(WHITE_SPACE, fold_case=True)

# 32 bands of 6 coordinates miss a pair of similarity 0.8 once in 16,000, and one of 0.85 once in
# four million.
BANDS = 32
ROWS = 6

# Texts of a neighbourhood that are compared together with as many others.
BLOCK = 250

_SIGNED = "id long, n long, digest_a long, digest_b long, bands array<long>"


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles in order, and where each text's begin.

    A text with fewer words than a shingle has one, made of all its words.
    """
    counts = np.diff(words.first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.append(0, np.cumsum(n))
    within = np.arange(first[-1]) - np.repeat(first[:-1], n)
    start = np.repeat(words.first[:-1], n) + within
    return words.sequence_hashes(start, start + np.repeat(np.minimum(counts, size), n)), first


def _signed(size: int):
    """Per text: size of its shingle set, two digests of the set, and its band keys."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column("text")):
                hashes, first = _shingles(hash_words(data, offsets, _LETTERS), size)
                some = np.flatnonzero(np.diff(first))
                starts = first[some]
                n = np.zeros(hi - lo, dtype=np.int64)
                digest = np.zeros((2, hi - lo), dtype=np.uint64)
                for i, a in zip(some, starts):
                    own = np.unique(hashes[a : first[i + 1]])
                    n[i] = len(own)
                    digest[0, i] = own.sum()
                    digest[1, i] = mix(own).sum()
                keys = np.zeros((len(some), BANDS), dtype=np.uint64)
                if len(some):
                    scattered = _permuted((hashes >> np.uint64(32)).astype(np.uint32))
                    for band in range(BANDS):
                        key = np.full(len(some), band, dtype=np.uint64)
                        for row in range(ROWS):
                            shifted = scattered + np.uint32(band * ROWS + row)
                            key = mix(key + np.minimum.reduceat(_permuted(shifted), starts))
                        keys[:, band] = key
                lengths = np.zeros(hi - lo + 1, dtype=np.int32)
                lengths[some + 1] = BANDS
                bands = pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32), keys.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), pa.array(n), *map(pa.array, digest.view(np.int64)), bands],
                    ["id", "n", "digest_a", "digest_b", "bands"])
    return rows


def _sets(size: int):
    """The sorted shingle set of each text, as bytes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column("text")):
                hashes, first = _shingles(hash_words(data, offsets, _LETTERS), size)
                own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo), pa.array(own, pa.binary())], ["id", "shingles"])
    return rows


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    doc = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(shingles := np.concatenate(sets), kind="stable")
    shingles, doc = shingles[order], doc[order]
    new = np.append(True, shingles[1:] != shingles[:-1])
    column = np.cumsum(new) - 1
    several = np.bincount(column) > 1
    column, doc = (np.cumsum(several) - 1)[column][several[column]], doc[several[column]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(several.sum()), 4096):
        lo, hi = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[doc[lo:hi], column[lo:hi] - start] = 1
        common += part @ part.T
    return common


def _linked(percent: int):
    """Links from each text of two blocks to the smallest id that similar texts lead to."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                ids = members.values.field("id").to_numpy()
                order = np.argsort(ids)
                ids, stored = ids[order], members.values.field("shingles").take(pa.array(order))
                sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in stored]
                size = np.array([len(x) for x in sets])
                common = _common(sets)
                linked = 100 * common >= percent * (size[:, None] + size - common)
                np.fill_diagonal(linked, True)
                lowest, before = np.arange(len(ids)), None
                while not np.array_equal(lowest, before):
                    before, lowest = lowest, np.where(linked, lowest[None, :], len(ids)).min(axis=1)
                moved = np.flatnonzero(lowest < np.arange(len(ids)))
                a.append(ids[lowest[moved]])
                b.append(ids[moved])
            whole = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([whole(a), whole(b)], ["a", "b"])
    return rows


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of ``links`` (``a``, ``b``): ``id``, ``component``.

    Alternates the large-star and small-star steps, which need a number of rounds that grows with
    the logarithm of the largest component; the links of a busy id are summed up before they move.
    """
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        low = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low)
        links = keep(small.where("a <> b").distinct())
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
        before = state


def _links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between class representatives that connect all similar ones."""
    rows = classes.select("id", F.explode("bands").alias("bucket"))
    several = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = keep(rows.join(several, "bucket"))
    # A text at the centre of a group shares the most and largest buckets.
    weights = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = shared.join(weights, "id").groupBy("bucket").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("hub"))
    around = keep(shared.join(hubs, "bucket").select("hub", "id").distinct())
    blocks = around.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # A text goes to every pair of blocks that its own is in; most neighbourhoods have one block.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (around.join(blocks, "hub").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("hub", "id", F.least("block", "other").alias("lower"), F.greatest("block", "other").alias("upper")))
    sets = docs.join(shared.select("id").distinct(), "id").select("id", "text").mapInArrow(_sets(size), "id long, shingles binary")
    together = placed.join(sets, "id").groupBy("hub", "lower", "upper").agg(F.collect_list(F.struct("id", "shingles")).alias("members"))
    return keep(together.select("members").mapInArrow(_linked(percent), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of bytes other than ASCII white space, with A-Z as a-z.  Returns ``id_col``
    (unique whole numbers), ``n_shingles``, ``component_id`` (smallest id that links lead to) and
    ``kept`` (true for that id itself).  Null and blank texts have no shingles and no links;
    rows with a null id have no component and are not kept.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = keep(source.mapInArrow(_signed(shingle_words), _SIGNED))
    same = ["n", "digest_a", "digest_b"]
    classes = keep(signed.where("n > 0 and id is not null").groupBy(*same).agg(F.min(F.struct("id", "bands")).alias("r")).select(*same, "r.*"))
    groups = components(_links(source, classes, shingle_words, percent))
    whole = classes.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (signed.select("id", *same).join(whole, same, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(False)).alias("kept")))


def minhash_near_duplicates(spark, source_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=3, percent=85)
