"""Joining a large fact to a dimension keyed on a column that may be heavily skewed.

The dimension is materialised first (a reliable checkpoint), so its row count is known
exactly.  A dimension within the broadcast bound is broadcast whole: the fact is read
once and never shuffled.  A larger one is split by weight (the number of fact rows a
key carries): keys holding at least ``1 / hot_fanout`` of all rows - at most
``hot_fanout`` keys, a proven bound - are broadcast and joined where the fact rows lie,
and only the remaining rows are shuffled against the rest of the dimension.  A key with
a third of all rows therefore never lands in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir, int_conf

MAX_BROADCAST_ROWS_CONF = "larder.lookup.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
HOT_FANOUT = 1024


def max_broadcast_rows(spark: SparkSession) -> int:
    return int_conf(spark, MAX_BROADCAST_ROWS_CONF, DEFAULT_MAX_BROADCAST_ROWS)


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a frame that is reused or size-checked; cuts lineage as well."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_RIGHT = "__lk_"


def _renamed(dim: DataFrame) -> DataFrame:
    """The dimension with prefixed column names, so joins never resolve ambiguously."""
    return dim.select(*[F.col(c).alias(_RIGHT + c) for c in dim.columns])


def _condition(pairs: list[tuple[str, str]], null_safe: bool) -> Column:
    cond = None
    for f_col, d_col in pairs:
        left, right = F.col(f_col), F.col(_RIGHT + d_col)
        term = left.eqNullSafe(right) if null_safe else left == right
        cond = term if cond is None else cond & term
    return cond


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: list[tuple[str, str]],
    columns: list[str],
    how: str = "left",
    weight_col: str | None = None,
    rows: int | None = None,
    total_weight: int | None = None,
    null_safe: bool = False,
    max_broadcast: int | None = None,
    hot_fanout: int = HOT_FANOUT,
) -> DataFrame:
    """Attach ``columns`` of ``dim`` to every ``fact`` row matching on ``on`` pairs.

    ``dim`` must be unique on its join columns and already materialised when ``rows``
    is given; otherwise it is checkpointed here and counted.  ``how`` is ``left`` or
    ``inner``.  Dimension join columns are dropped from the output, so name the
    attached columns apart from the fact's.  At most ``hot_fanout`` keys can reach the
    hot share, which bounds the broadcast side of the split.
    """
    spark = fact.sparkSession
    if rows is None:
        dim = materialise(dim)
        rows = dim.count()
    limit = max_broadcast if max_broadcast is not None else max_broadcast_rows(spark)
    dim_keys = [d for _, d in on]
    keep = dim_keys + [c for c in columns if c not in dim_keys]
    if weight_col:
        keep.append(weight_col)
    small = dim.select(*keep)

    def attach(left: DataFrame, right: DataFrame, join_how: str, broadcast: bool) -> DataFrame:
        renamed = _renamed(right)
        renamed = F.broadcast(renamed) if broadcast else renamed
        joined = left.join(renamed, _condition(on, null_safe), join_how)
        return joined.select(
            *[F.col(c) for c in left.columns], *[F.col(_RIGHT + c).alias(c) for c in columns]
        )

    if rows <= limit or weight_col is None:
        return attach(fact, small, how, broadcast=rows <= limit)

    if total_weight is None:
        total_weight = dim.agg(F.sum(weight_col)).first()[0] or 0
    threshold = max(1, total_weight // hot_fanout)
    hot = small.where(F.col(weight_col) >= threshold)
    cold = small.where(F.col(weight_col) < threshold)
    hot_part = attach(fact, hot, "inner", broadcast=True)
    hot_keys = F.broadcast(_renamed(hot.select(*dim_keys)))
    rest = fact.join(hot_keys, _condition(on, null_safe), "left_anti")
    cold_part = attach(rest, cold, how, broadcast=False)
    return hot_part.unionByName(cold_part)
