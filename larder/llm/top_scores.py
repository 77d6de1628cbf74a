"""Exact search for the largest inner products, in three phases with one uniform threshold.

The components of all vectors are split into a few lists, stored as columns of their own.  A list
knows a vector's partial score for a query; its score is the sum over the lists.

1. Each list names its vectors with the best partial scores.  The k-th best score among them is a
   cut-off that the k best of all vectors surely reach.
2. A vector that reaches the cut-off reaches an equal share of it in one list at least.  So each
   list gives all entries from that share on, and no other vector can be among the k best.
3. Some entries lack a list's partial score.  Those that could still reach the k-th best score known
   by now are scored exactly.

The lists are searched in blocks, for a bounded number of queries at a time, which all tasks share.
Only names and entries move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from larder.llm.storage import keep, keep_table

LISTS = 2

# Queries searched for together, and those compared with a block of vectors at once.
QUERIES = 50_000
CHUNK = 256

# So many vectors for each one asked for are named by a list in the first phase.
NAMED = 4

# Below every score.
NONE = -(2**62)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(column), width), dtype=np.int64)
    values[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return values


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, as the smallest kind of number that holds all sums exactly."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return left.astype(kind) @ right.astype(kind).T


def _partial_scores(batch: pa.RecordBatch, queries: np.ndarray, asking: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Partial scores of a block for each chunk of queries, and where a query meets its own row."""
    rows, values = batch.column("row").to_numpy(), _matrix(batch.column("part"), queries.shape[1])
    for start in range(0, len(queries), CHUNK):
        yield start, products(queries[start : start + CHUNK], values), asking[start : start + CHUNK, None] == rows


def _named(queries: np.ndarray, asking: np.ndarray, count: int):
    """Phase 1: the rows with the best partial scores that a task has met, for each query."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(queries), count), NONE, dtype=np.int64)
        names = np.full((len(queries), count), -1, dtype=np.int64)
        for batch in batches:
            block = batch.column("row").to_numpy()
            for start, scores, own in _partial_scores(batch, queries, asking):
                to = slice(start, start + len(scores))
                if scores.shape[1] > count:
                    # One more than needed, as a query's own row may be among them.
                    top = np.argpartition(scores, -count - 1 if scores.shape[1] > count + 1 else 0, axis=1)[:, -count - 1 :]
                else:
                    top = np.tile(np.arange(scores.shape[1]), (len(scores), 1))
                more = np.where(np.take_along_axis(own, top, axis=1), NONE, np.take_along_axis(scores, top, axis=1).astype(np.int64))
                more, found = np.hstack([best[to], more]), np.hstack([names[to], block[top]])
                top = np.argsort(-more, axis=1, kind="stable")[:, :count]
                best[to], names[to] = np.take_along_axis(more, top, axis=1), np.take_along_axis(found, top, axis=1)
        query, place = np.nonzero(best > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(names[query, place]), pa.array(best[query, place])], ["query", "row", "score"])
    return rows


def _entries(queries: np.ndarray, asking: np.ndarray, least: np.ndarray):
    """Phase 2: all entries of a list with at least the partial score that each query's cut-off asks for."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, scores, own in _partial_scores(batch, queries, asking):
                query, row = np.nonzero((scores >= least[start : start + len(scores), None]) & ~own)
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((start + query).astype(np.int32)), batch.column("row").take(at), batch.column("id").take(at),
                     pa.array(scores[query, row].astype(np.int64))], ["query", "row", "id", "score"])
    return rows


def _whole_scores(queries: np.ndarray, width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.hstack([_matrix(batch.column(f"part{i}"), width) for i in range(LISTS)])
            asked = [own.values.to_numpy() for own in batch.column("queries")]
            if asked:
                at = np.repeat(np.arange(len(asked)), [len(own) for own in asked])
                scores = np.concatenate([queries[own] @ vector for own, vector in zip(asked, values)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(asked)), batch.column("row").take(pa.array(at)), batch.column("id").take(pa.array(at)), pa.array(scores)],
                    ["query", "row", "id", "score"])
    return rows


def _search(stored: DataFrame, queries: np.ndarray, asking: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best rows for each query: ``query`` (its place in ``queries``), ``rank``, ``id`` and ``score``."""
    width, id_type = queries.shape[1] // LISTS, stored.schema["id"].dataType.simpleString()
    lists = [stored.select("row", "id", F.col(f"part{i}").alias("part")) for i in range(LISTS)]
    parts = [queries[:, i * width : (i + 1) * width] for i in range(LISTS)]
    best_first = Window.partitionBy("query").orderBy(F.desc("score"))

    def scored(pairs: DataFrame) -> DataFrame:
        """Exact scores of pairs of ``query`` and ``row``; a row has at most all queries of a search."""
        asked = pairs.groupBy("row").agg(F.collect_set("query").alias("queries"))
        return stored.join(asked, "row").mapInArrow(_whole_scores(queries, width), f"query int, row long, id {id_type}, score long")

    def kth_best(scores: DataFrame) -> np.ndarray:
        """One number for each query."""
        found = np.full(len(queries), NONE, dtype=np.int64)
        for query, score in scores.withColumn("place", F.row_number().over(best_first)).where(F.col("place") == k).select("query", "score").collect():
            found[query] = score
        return found

    named = None
    for own, part in zip(lists, parts):
        top = own.mapInArrow(_named(part, asking, NAMED * k), "query int, row long, score long")
        top = top.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= NAMED * k).select("query", "row")
        named = top if named is None else named.union(top)
    named = keep(scored(named))
    cut_off = kth_best(named)

    # Lists whose partial scores are all below an equal share of the cut-off don't add up to it.
    least = np.where(cut_off > NONE, -(-cut_off // LISTS), NONE)
    entries = None
    for own, part in zip(lists, parts):
        more = own.mapInArrow(_entries(part, asking, least), f"query int, row long, id {id_type}, score long")
        entries = more if entries is None else entries.union(more)
    seen = keep_table(entries.groupBy("query", "row", "id").agg(F.sum("score").alias("score"), F.count("*").alias("lists")), "entries")
    complete = seen.where(F.col("lists") == LISTS).select("query", "row", "id", "score")

    known = kth_best(complete.union(named.select(complete.columns)).dropDuplicates(["query", "row"]))
    bounds = stored.sparkSession.createDataFrame(
        pd.DataFrame({"query": np.arange(len(queries), dtype=np.int32), "least": least, "known": known}), "query int, least long, known long")
    # One row for each query of this search.
    possible = F.col("score") + (LISTS - F.col("lists")) * (F.col("least") - 1) >= F.col("known")
    open_pairs = seen.where(F.col("lists") < LISTS).join(F.broadcast(bounds), "query").where(possible)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id", "row"))
    return complete.union(scored(open_pairs)).withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    Component ``x`` counts as ``floor(scale * x)``, so scores are whole numbers; they are exact while
    they fit in 62 bits.  Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, ties to the
    smaller id; fewer than ``k`` only if there are fewer other rows.  A row isn't its own result, but
    one that repeats it is.  Vectors that are null or hold a null or non-finite component take no part.
    A shorter vector counts as ended by zeros.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(sound).select(
        F.col(id_col).alias("id"), F.transform(vector, lambda x: F.floor(scale * x)).alias("values"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    width = -(-(rows.agg(F.max(F.size("values"))).first()[0] or 1) // LISTS)
    parts = {f"part{i}": F.slice("values", i * width + 1, width) for i in range(LISTS)}
    stored = keep_table(rows.withColumns({"row": F.monotonically_increasing_id(), **parts}).drop("values"), "score-lists")

    asking = stored.where("asks")
    groups = -(-asking.count() // QUERIES)
    found = stored.limit(0).select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0).cast("long").alias("score"))
    for group in range(groups):
        own = asking.where(F.pmod(F.xxhash64("row"), F.lit(groups)) == group).toArrow().combine_chunks()
        queries = np.hstack([_matrix(own.column(f"part{i}").combine_chunks(), width) for i in range(LISTS)])
        best = _search(stored, queries, own.column("row").to_numpy(), k)
        names = stored.sparkSession.createDataFrame(pa.table({"query": pa.array(np.arange(len(own), dtype=np.int32)), "query_id": own.column("id")}))
        found = found.union(keep(best.join(F.broadcast(names), "query").select("query_id", "rank", F.col("id").alias(id_col), "score")))
    return found


def top_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 best of all ``embeddings`` for every fiftieth of them."""
    return largest_products(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
