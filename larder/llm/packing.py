"""Packing documents into training sequences of fixed length with few gaps.

A grouping genetic algorithm evolves whole sequences rather than single placements.  Crossover
puts the well-filled sequences of one solution into another, removes the sequences that now hold
a document twice, and lets the displaced documents find the gap that fits them best.

The population is spread over islands, groups of pieces of bounded size that evolve in parallel.
In the next epoch the islands' best solutions migrate: their well-filled sequences are final, and
the others meet those of other islands, where they seed a new population.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.storage import keep
from larder.llm.tokens import encoder, tokenizer_file

ISLAND_PIECES = 4000
EPOCHS = 3
POPULATION = 6
GENERATIONS = 12
WELL_FILLED = 0.998

Bins = list[list[int]]


def _best_fit(bins: Bins, pieces: list[int], lengths: list[int], capacity: int) -> Bins:
    """``bins`` with each piece added where it leaves the smallest gap, longest first."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - sum(lengths[p] for p in b), i) for i, b in enumerate(bins))
    for piece in sorted(pieces, key=lambda p: (-lengths[p], p)):
        at = bisect_left(room, (lengths[piece], -1))
        if at < len(room):
            gap, i = room.pop(at)
            bins[i].append(piece)
        else:
            gap, i = capacity, len(bins)
            bins.append([piece])
        insort(room, (gap - lengths[piece], i))
    return bins


def _fitness(bins: Bins, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; among equals, full ones beside one that is nearly empty."""
    return -len(bins), sum((sum(lengths[p] for p in b) / capacity) ** 2 for b in bins)


def _cross(giver: Bins, taker: Bins, lengths: list[int], capacity: int, random: Random) -> Bins:
    full = [b for b in giver if sum(lengths[p] for p in b) >= WELL_FILLED * capacity]
    injected = random.sample(full, (len(full) + 1) // 2)
    inside = {p for b in injected for p in b}
    untouched, displaced = [], []
    for b in taker:
        if inside.isdisjoint(b):
            untouched.append(b)
        else:
            displaced += [p for p in b if p not in inside]
    return _best_fit(injected + untouched, displaced, lengths, capacity)


def evolve(lengths: list[int], capacity: int, elite: Bins | None = None, seed: int = 0) -> Bins:
    """Pack pieces of the given lengths (at most ``capacity``) into few bins."""
    least = -(-sum(lengths) // capacity)
    everything = list(range(len(lengths)))
    people = [_best_fit([], everything, lengths, capacity)] + ([elite] if elite else [])
    random = Random(seed)
    while len(people) < POPULATION and len(min(people, key=len)) > least:
        # A random part is placed first, the rest by best fit around it.
        early = random.sample(everything, len(everything) // 4)
        start = _best_fit([], early, lengths, capacity)
        people.append(_best_fit(start, list(set(everything) - set(early)), lengths, capacity))
    rank = lambda b: _fitness(b, lengths, capacity)
    for _ in range(GENERATIONS):
        people.sort(key=rank, reverse=True)
        if len(people[0]) <= least:
            break
        giver, taker = people[0], people[random.randrange(1, len(people))]
        people[-2:] = [_cross(giver, taker, lengths, capacity, random), _cross(taker, giver, lengths, capacity, random)]
    return max(people, key=rank)


def _island(capacity: int, last: bool):
    """Pack one island; ``bin`` becomes the new sequence, and ``done`` tells whether it is final."""
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["id", "piece"], ignore_index=True)
        elite = [list(own) for own in pieces.groupby("bin").indices.values()]
        lengths = pieces["length"].tolist()
        bins = evolve(lengths, capacity, elite, seed=int(key[0]))
        place = np.zeros((3, len(pieces)), dtype=np.int64)
        for number, own in enumerate(bins):
            size = np.array([lengths[p] for p in own])
            done = last or size.sum() >= WELL_FILLED * capacity
            place[0, own], place[1, own], place[2, own] = (int(key[0]) << 32) + number, np.cumsum(size) - size, done
        return pieces.assign(bin=place[0], offset=place[1], done=place[2] > 0)
    return pack


def _pieces(path: str, capacity: int, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path)
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = np.append(tokens.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    out.append((doc, piece, start, len(own), zlib.crc32(own.tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5)], ["id", "piece", "start", "length", "ids_crc32"])
    return rows


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode all texts, end each with ``end_id`` and pack them into sequences of ``capacity`` ids.

    Only documents longer than a sequence are cut, into full pieces and a rest.  Returns one row per
    piece: ``id_col`` (whole numbers), ``piece``, ``start`` and ``length`` within its document,
    ``ids_crc32``, and its ``sequence_id`` and ``offset`` there.  Null texts count as empty and have
    the end id alone.  Rows may repeat or have a null id; each is packed.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = "id long, piece long, start long, length long, ids_crc32 long"
    pieces = keep(source.mapInArrow(_pieces(tokenizer, capacity, end_id), columns)
                  .withColumn("bin", F.monotonically_increasing_id()))
    final = [pieces.where(F.col("length") == capacity).select("*", F.lit(0).cast("long").alias("offset"), F.lit(-1).alias("epoch"))]
    open_pieces = pieces.where(F.col("length") < capacity)
    schema = f"{columns}, bin long, offset long, done boolean"
    for epoch in range(EPOCHS):
        islands = max(1, round(open_pieces.count() / ISLAND_PIECES))
        # Pieces that share a sequence stay together, so solutions migrate whole.
        packed = keep(open_pieces.withColumns({"offset": F.lit(0).cast("long"), "done": F.lit(False)})
                      .groupBy(F.pmod(F.xxhash64("bin"), F.lit(islands)).alias("island"))
                      .applyInPandas(_island(capacity, epoch == EPOCHS - 1), schema))
        final.append(packed.where("done").drop("done").withColumn("epoch", F.lit(epoch)))
        open_pieces = packed.where("not done").drop("offset", "done")
    rows = final[0]
    for more in final[1:]:
        rows = rows.unionByName(more)
    number = F.col("bin") * (EPOCHS + 1) + F.col("epoch") + 1
    return rows.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", number.alias("sequence_id"), "offset")


def best_fit_packing(spark, source_dir: str) -> DataFrame:
    """All ``documents`` packed into training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
