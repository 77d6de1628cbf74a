"""Dense numbering in a given order without funnelling rows through one task.

An unpartitioned ``row_number()`` window sends every row to a single task.  Instead the
rows are range-partitioned on the ordering column, sorted inside each partition and
checkpointed, so partition membership and order are fixed.  Counting each partition
gives one number per partition (a list bounded by the partition count, not the data);
a row's number is its partition's offset plus its position inside the partition, which
``monotonically_increasing_id`` exposes in its low 33 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir, shuffle_partitions

_LOCAL_BITS = 33


@dataclass(frozen=True)
class Numbered:
    """A numbered frame and facts about it known without another pass."""

    frame: DataFrame
    rows: int
    weight: int | None = None


def number_rows(
    df: DataFrame,
    order_col: str,
    out_col: str,
    start: int = 1,
    partitions: int | None = None,
    weight_col: str | None = None,
) -> Numbered:
    """Add ``out_col`` = ``start`` + rank of ``order_col`` (its values must be unique).

    The result is read from a reliable checkpoint, so it survives executor loss and is
    cheap to reuse.  ``weight_col``, when given, is summed while counting partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    laid_out = (
        df.repartitionByRange(n, F.col(order_col))
        .sortWithinPartitions(F.col(order_col))
        .checkpoint(eager=True)
    )
    pid = F.spark_partition_id()
    aggs = [F.count(F.lit(1)).alias("rows")]
    if weight_col:
        aggs.append(F.sum(weight_col).alias("weight"))
    stats = laid_out.groupBy(pid.alias("pid")).agg(*aggs).collect()
    counts = {r["pid"]: r["rows"] for r in stats}
    offsets = []
    running = 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    weight = sum((r["weight"] or 0) for r in stats) if weight_col else None
    numbered = laid_out.withColumn(out_col, _row_number(offsets, start))
    return Numbered(numbered, running, weight)


def _row_number(offsets: list[int], start: int) -> Column:
    mid = F.monotonically_increasing_id()
    pid = F.shiftright(mid, _LOCAL_BITS)
    local = mid - F.shiftleft(pid, _LOCAL_BITS)
    if not offsets:
        return local + F.lit(start)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (pid + 1).cast("int"))
    return offset + local + F.lit(start)


def number_by_first_appearance(
    df: DataFrame,
    key: str,
    position: str,
    out_col: str,
    partitions: int | None = None,
) -> Numbered:
    """One row per distinct ``key`` (null is a key too), numbered by its first position.

    The output has ``key``, ``_first`` (smallest position), ``_rows`` (rows carrying the
    key, used to spot hot keys) and ``out_col``.  The grouping is partially aggregated
    before the shuffle, so a key holding a third of all rows costs one row per task.
    """
    firsts = df.groupBy(key).agg(
        F.min(position).alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    return number_rows(firsts, "_first", out_col, partitions=partitions, weight_col="_rows")
