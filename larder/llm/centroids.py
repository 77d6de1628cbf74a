"""Clustering vectors around centroids in exact whole-number arithmetic on bit planes.

Components become whole numbers in two's complement.  Bit ``b`` of all 64 components of a vector
makes one 64-bit word, its plane ``b``, so a few planes hold the whole vector.  The dot product of
two vectors is the sum over pairs of planes of ``2**(b + c)`` times the number of bits that both
planes have set; planes of signs count negatively.  Distances follow from dot products, all without
rounding, so the result doesn't depend on how rows are dealt to tasks.

The planes are stored once.  A round reads them, assigns every vector in place and returns one
sum per cluster and component, so neither vectors nor groups move between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.storage import keep_table

SIZE = 64

# Behind the components' sums stand the number of a cluster's vectors and the sum of their distances.
MEMBERS, INERTIA = SIZE, SIZE + 1


def to_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of whole numbers, a row of 64 each; the last plane holds the signs."""
    largest = max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1)
    bits = values[:, None, :] >> np.arange(largest.bit_length() + 1)[:, None] & 1
    return np.packbits(bits.astype(bool), axis=2, bitorder="little").view("<u8")[:, :, 0]


def _weights(planes: np.ndarray) -> np.ndarray:
    weights = np.int64(1) << np.arange(planes.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return weights


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum of the vectors, component by component."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little")
    return _weights(planes) @ bits.sum(axis=0, dtype=np.int64).reshape(-1, SIZE)


def dots(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot product of each vector with each of the others."""
    total = np.zeros((len(planes), len(others)), dtype=np.int64)
    for b, weight in enumerate(_weights(planes)):
        for c, other in enumerate(_weights(others)):
            total += weight * other * np.bitwise_count(planes[:, b, None] & others[:, c]).astype(np.int64)
    return total


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of each batch that have equally many planes, with these."""
    for batch in batches:
        counts = batch.column("planes").value_lengths().to_numpy(zero_copy_only=False)
        for count in np.unique(counts):
            rows = batch.filter(pa.array(counts == count))
            yield rows, rows.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, count)


def _assigned(centroids: np.ndarray):
    """Nearest centroid of each vector, the first among equals, and its squared distance."""
    planes, norms = to_planes(centroids), (centroids * centroids).sum(axis=1)

    def nearest(rows: pa.RecordBatch, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = rows.column("norm").to_numpy()[:, None] - 2 * dots(own, planes) + norms
        cluster = distances.argmin(axis=1)
        return cluster, distances[np.arange(len(own)), cluster]
    return nearest


def _packed(scale: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = batch.column("vector").flatten().to_numpy().reshape(-1, SIZE)
                values = np.floor(scale * values).astype(np.int64)
                planes = to_planes(values)
                ends = pa.array(np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(planes.ravel().view(np.int64))), pa.array((values * values).sum(axis=1))],
                    ["id", "planes", "norm"])
    return rows


def _round_sums(centroids: np.ndarray):
    """A task's sums for each cluster."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, sums = _assigned(centroids), np.zeros((len(centroids), SIZE + 2), dtype=np.int64)
        for batch, planes in _vectors(batches):
            cluster, distance = nearest(batch, planes)
            for number in np.unique(cluster):
                own = cluster == number
                sums[number] += np.concatenate([component_sums(planes[own]), [own.sum(), distance[own].sum()]])
        number, part = np.indices(sums.shape, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (number, part, sums)], ["cluster", "part", "total"])
    return rows


def _sums(stored: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sums over all vectors: one number for each cluster and component, whatever the table's size."""
    parts = stored.mapInArrow(_round_sums(centroids), "cluster int, part int, total long")
    total = np.zeros((len(centroids), SIZE + 2), dtype=np.int64)
    for cluster, part, own in parts.groupBy("cluster", "part").agg(F.sum("total")).collect():
        total[cluster, part] = own
    return total


def _labels(centroids: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = _assigned(centroids)
        for batch, planes in _vectors(batches):
            cluster, distance = nearest(batch, planes)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])
    return rows


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int = 16, rounds: int = 3, scale: float = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of ``clusters`` centroids, moved ``rounds`` times to the mean of theirs.

    Component ``x`` counts as ``floor(scale * x)``.  The centroids start as the vectors with the
    smallest ``first``, an expression over ``id_col`` (null last, equal ones by their components); with
    fewer vectors there are fewer centroids.  Means are rounded down, a cluster without vectors keeps
    its centroid, and of equally near centroids the one with the smallest number counts.

    Returns the vectors with ``id_col``, ``cluster`` and ``distance`` (squared), and the centroids with
    ``cluster``, ``centroid``, ``members`` and ``inertia`` (the sum of ``distance``).  Only vectors of
    64 components take part, none of them null or non-finite.  Repeated rows count each, also those
    with a null id.  Distances are exact up to 2**62.
    """
    spark, vector = vectors.sparkSession, F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where((F.size(vector) == SIZE) & sound).select(F.col(id_col).alias("id"), vector.alias("vector"), first.alias("first"))
    stored = keep_table(rows.select("id", "vector").mapInArrow(_packed(scale), f"id {rows.schema['id'].dataType.simpleString()}, planes array<long>, norm long"), "bit-planes")
    start = rows.orderBy(F.asc_nulls_last("first"), "vector").limit(clusters).collect()
    centroids = np.floor(scale * np.array([r.vector for r in start]).reshape(-1, SIZE)).astype(np.int64)
    for _ in range(rounds):
        sums = _sums(stored, centroids)
        members = sums[:, MEMBERS, None]
        centroids = np.where(members > 0, sums[:, :SIZE] // np.maximum(members, 1), centroids)
    sums = _sums(stored, centroids)
    found = [(i, c.tolist(), int(s[MEMBERS]), int(s[INERTIA])) for i, (c, s) in enumerate(zip(centroids, sums))]
    labels = stored.mapInArrow(_labels(centroids), f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long")
    return (labels.withColumnRenamed("id", id_col),
            spark.createDataFrame(found, "cluster int, centroid array<long>, members long, inertia long"))


def centroid_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``embeddings`` in 16 clusters, with the inertia and a digest of each one's centroid."""
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    labels, centroids = cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), first)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    whole = F.lit(centroids.agg(F.sum("inertia")).first()[0]).cast("long").alias("inertia")
    # One row for each centroid.
    about = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), whole, digest.alias("centroid_sha256"))
    return labels.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
