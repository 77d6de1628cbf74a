"""Approximate nearest neighbours by multiprobe hashing with 2-stable projections.

Each table hashes a vector to a bucket: it projects the vector on a few Gaussian directions, adds
a random offset and cuts each projection into steps.  A near neighbour often lies one step away in
some direction, so a query also visits perturbed buckets, in the order in which they are expected to
hold a neighbour: by the squared distance between the query's projections and the bucket.
Candidates from all tables are merged and ranked by their exact score.

The largest inner product is sought.  Vectors are taken in ranges of similar norm, and get one more
component that brings all of a range to the same norm; among those, the largest inner product is the
smallest distance.  The longest vectors can be neighbours in any direction, so a few of them are
stored in every bucket of one table.

A query that has met too few vectors visits further buckets, until it has all the neighbours it asks
for or has seen every vector.

Buckets are stored as blocks of bounded size, and so are the queries that visit a bucket, so a very
popular bucket is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.llm.storage import keep

# Vectors or queries that are handled together.
BLOCK = 2000
# Ratio of the norms at the ends of a range.
RANGE = 1.1
# So many of the longest vectors for each neighbour asked for are compared with every query.
LONGEST = 10

_PACK = "table int, bucket int, id long, vector array<float>"


@dataclass(frozen=True)
class Tables:
    """Hash tables; each of ``projections`` per table falls into one of ``2 * reach`` steps."""

    tables: int = 3
    projections: int = 3
    step: float = 1.2
    reach: int = 2
    probes: int = 20
    seed: int = 7

    @property
    def cells(self) -> int:
        """Buckets of a table."""
        return (2 * self.reach) ** self.projections

    def _places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Projections in steps, for vectors of norm 1."""
        random = np.random.default_rng([self.seed, table])
        directions = random.normal(size=(vectors.shape[1], self.projections))
        return vectors @ directions * np.sqrt(vectors.shape[1]) / np.linalg.norm(directions, axis=0) / self.step + random.uniform(-0.5, 0.5, self.projections)

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        steps = np.clip(np.floor(self._places(vectors, table)), -self.reach, self.reach - 1).astype(np.int64) + self.reach
        return steps @ (2 * self.reach) ** np.arange(self.projections)

    def visits(self, queries: np.ndarray, table: int, start: int, stop: int) -> np.ndarray:
        """The buckets that each query visits from its ``start``-th to its ``stop``-th, most promising first."""
        places = self._places(queries, table)[:, :, None]
        low = np.arange(-self.reach, self.reach, dtype=float)
        high = low + 1
        low[0], high[-1] = -np.inf, np.inf
        away = np.maximum(np.maximum(low - places, places - high), 0) ** 2
        total = np.zeros((len(queries), 1))
        for projection in range(self.projections):
            # The last projection counts most in a bucket's number.
            total = (away[:, projection, :, None] + total[:, None, :]).reshape(len(queries), -1)
        return np.argsort(total, axis=1, kind="stable")[:, start:stop]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _stored(tables: Tables, largest: np.ndarray, few: int):
    """Places of vectors in a table; ``largest`` has each range's largest norm, those from ``few`` on are in all buckets."""
    def places(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        norms = np.linalg.norm(vectors, axis=1)
        # A norm may differ in its last digits from the same one in ``largest``.
        own = np.minimum(np.searchsorted(largest, norms * (1 - 1e-9)), len(largest) - 1)
        rest = np.sqrt(np.maximum(0, 1 - (norms / largest[own]) ** 2))
        buckets = tables.buckets(np.column_stack([vectors / largest[own, None], rest]), table)
        everywhere = (own >= few) & (table == 0)
        once, often = np.flatnonzero(~everywhere), np.flatnonzero(everywhere)
        return np.append(once, np.repeat(often, tables.cells)), np.append(buckets[once], np.tile(np.arange(tables.cells), len(often)))
    return places


def _visiting(tables: Tables, start: int, stop: int):
    """Places that queries visit in a table."""
    def places(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        even = np.column_stack([vectors / np.linalg.norm(vectors, axis=1)[:, None], np.zeros(len(vectors))])
        own = tables.visits(even, table, start, stop)
        return np.repeat(np.arange(len(vectors)), own.shape[1]), own.ravel()
    return places


def _hashed(tables: Tables, places):
    """A row for each table and bucket in which a vector is stored, or that a query visits."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("vector"))
            for table in range(tables.tables):
                row, bucket = places(vectors, table)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), table, np.int32)), pa.array(bucket.astype(np.int32)),
                     batch.column("id").take(pa.array(row)), batch.column("vector").take(pa.array(row))],
                    ["table", "bucket", "id", "vector"])
    return rows


def _packed(rows: DataFrame, name: str) -> DataFrame:
    """Rows of a bucket gathered in blocks of about ``BLOCK``."""
    blocks = rows.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return (rows.join(F.broadcast(blocks), ["table", "bucket"]).groupBy("table", "bucket", block.alias(f"{name}_block"))
            .agg(F.collect_list(F.struct("id", "vector")).alias(name)))


def _best(k: int):
    """The ``k`` best of a block of vectors for each query of a block."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, stored in zip(batch.column("queries"), batch.column("stored")):
                queries, stored = queries.values, stored.values
                q, ids = queries.field("id").to_numpy(), stored.field("id").to_numpy()
                order = np.argsort(ids, kind="stable")
                ids = ids[order]
                scores = _matrix(queries.field("vector")) @ _matrix(stored.field("vector"))[order].T
                scores[q[:, None] == ids] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, top, axis=1).ravel()
                real = found > -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(q, top.shape[1])[real]), pa.array(ids[top].ravel()[real]), pa.array(found[real])],
                    ["query_id", "id", "score"])
    return rows


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", tables: Tables = Tables()) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, ties to the smaller id; a row isn't
    its own neighbour.  Ids are unique whole numbers.  Vectors that are null, zero or hold a null or
    non-finite component, as 32-bit numbers, take no part, nor do rows with a null id; all others have one length.
    Rows outside the buckets visited are not found, so a result may hold others in place of some true
    neighbours, but never fewer than ``k`` where there are as many.
    """
    vector = F.col(vector_col).cast("array<float>")
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = (vectors.where(F.col(id_col).isNotNull() & sound & F.exists(vector, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    ranges = sorted(rows.groupBy(F.round(F.log(norm) / np.log(RANGE)).alias("range")).agg(F.max(norm), F.count("*")).collect())
    largest, counts = np.array([r[1] for r in ranges]), np.array([r[2] for r in ranges], dtype=np.int64)
    few = np.count_nonzero(np.cumsum(counts[::-1]) > LONGEST * k)
    stored = _packed(rows.drop("asks").mapInArrow(_hashed(tables, _stored(tables, largest, few)), _PACK), "stored")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    asking, found, start, stop = rows.where("asks").drop("asks"), None, 0, tables.probes
    while True:
        queries = _packed(keep(asking.mapInArrow(_hashed(tables, _visiting(tables, start, stop)), _PACK)), "queries")
        more = (queries.join(stored, ["table", "bucket"]).select("queries", "stored")
                .mapInArrow(_best(k), "query_id long, id long, score double"))
        more = more if found is None else more.union(found.select(more.columns))
        best = more.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
        found = keep(best.where(F.col("rank") <= k))
        start, stop = stop, 2 * stop
        if start >= tables.cells:
            break
        done = found.where(F.col("rank") == min(k, counts.sum() - 1)).select(F.col("query_id").alias("id"))
        asking = keep(asking.join(done, "id", "left_anti"))
        if asking.isEmpty():
            break
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_neighbours(spark, source_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth of them."""
    return nearest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
