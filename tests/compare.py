"""Comparing a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = [
    "survey_responses", "order_history", "app_clickstream", "product_reviews",
    "sentiment_lexicon",
]


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return (3, format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, int):
        return (3, str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff(spark_rows, duck_rows, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists (as multisets unless ``ordered``)."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if not ordered:
        a, b = sorted(a), sorted(b)
    if a == b:
        return []
    out = [f"spark {len(a)} rows, duckdb {len(b)} rows"]
    if not ordered:
        from collections import Counter

        ca, cb = Counter(a), Counter(b)
        only_a = list((ca - cb).elements())[:limit]
        only_b = list((cb - ca).elements())[:limit]
        out += [f"only spark: {r}" for r in only_a] + [f"only duckdb: {r}" for r in only_b]
    else:
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                out.append(f"row {i}: spark {x} duckdb {y}")
                if len(out) > limit:
                    break
    return out
