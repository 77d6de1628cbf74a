"""Source audits: missing-value profiles, unreadable values and repeated events.

Each audit is one aggregation pass per source that computes every column's counts at
once; the per-column counters are then unpivoted into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import numbers, text, times
from larder.functions import orders as measures


def _unpivot(table: str, df: DataFrame, specs: list[tuple[str, Column, Column]], names: tuple[str, str]) -> DataFrame:
    """One aggregation computing two counters per column, returned as rows."""
    first, second = names
    aggs = []
    for i, (_, a, b) in enumerate(specs):
        aggs += [a.alias(f"_a{i}"), b.alias(f"_b{i}")]
    counts = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.col(f"_a{i}").cast("bigint").alias(first),
                    F.col(f"_b{i}").cast("bigint").alias(second),
                )
                for i, (col, _, _) in enumerate(specs)
            ]
        )
    )
    return counts.select(rows.alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", f"r.{first}", f"r.{second}"
    )


def raw_null_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows and missing values of every column of each raw source."""
    parts = []
    for table, df in sources.items():
        specs = [
            (c, F.count(F.lit(1)), F.count_if(text.is_missing(F.col(c).cast("string"))))
            for c in df.columns
        ]
        parts.append(_unpivot(table, df, specs, ("total_rows", "missing")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _parsers() -> dict[str, dict[str, callable]]:
    num = numbers.number
    return {
        "order_history": {
            "order_placed_at": times.order_time,
            **{c: num for c in schemas.MONEY_COLUMNS},
            "distance": measures.distance_km,
        },
        "app_clickstream": {
            "session_id": num,
            "amount": num,
            "event_time": times.event_date,
        },
        "product_reviews": {"score": num, "time": num},
        "survey_responses": {
            c: num
            for c in [
                "age", "family_size", "restaurant_rating", "delivery_rating",
                "no_of_orders_placed", "delivery_time", "order_value",
            ]
        },
    }


def unparsed_values(sources: dict[str, DataFrame]) -> DataFrame:
    """Present values each parsed source column cannot read."""
    parts = []
    for table, parsers in _parsers().items():
        if table not in sources:
            continue
        specs = []
        for col, parse in parsers.items():
            value = F.col(col)
            is_present = ~text.is_missing(value)
            parsed = parse(text.present(value))
            specs.append(
                (col, F.count_if(is_present), F.count_if(is_present & parsed.isNull()))
            )
        parts.append(_unpivot(table, sources[table], specs, ("present", "bad")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_event_rows(raw: DataFrame) -> DataFrame:
    """Groups of clickstream rows equal in every column but ``line_no``."""
    cols = schemas.CLICKSTREAM_COLUMNS
    return raw.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"), F.min(schemas.LINE_NO).alias("first_line_no")
    ).where(F.col("copies") >= 2)
