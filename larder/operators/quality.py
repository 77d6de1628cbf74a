"""Integrity checks run before a load replaces any table.

Parquet tables enforce no keys, so primary keys, foreign keys and declared limits are
checked as jobs over the built tables.  Each check returns violation rows (empty when
the data is sound); ``require_clean`` turns any violation into an error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas

PK_COLUMNS = "table_name string, key_value string, occurrences bigint"
FK_COLUMNS = "fact_table string, column_name string, key_value string, orphan_rows bigint"
LIMIT_COLUMNS = "table_name string, column_name string, rule string, violations bigint"


class IntegrityError(RuntimeError):
    """A built table breaks a key or a declared limit; nothing was written."""


def _union(spark: SparkSession, parts: list[DataFrame], ddl: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], ddl)
    return reduce(lambda a, b: a.unionByName(b), parts)


def primary_key_violations(table: str, df: DataFrame, key: str) -> DataFrame:
    """Null keys and keys occurring more than once, with their row counts.

    Partially aggregated: a repeated key costs one row per task before the shuffle.
    """
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table).alias("table_name"), "key_value", "occurrences"
    )


def foreign_key_orphans(
    fact_table: str, fact: DataFrame, column: str, dim: DataFrame, dim_column: str
) -> DataFrame:
    """Non-null fact keys without a dimension row, with the fact rows carrying each.

    Fact keys are pre-aggregated to one row per key before the anti join, so the join
    shuffles distinct keys, not fact rows.
    """
    keys = fact.where(F.col(column).isNotNull()).groupBy(
        F.col(column).alias("key_value")
    ).agg(F.count(F.lit(1)).alias("orphan_rows"))
    dim_keys = dim.select(F.col(dim_column).alias("_dk")).where(F.col("_dk").isNotNull())
    orphans = keys.join(dim_keys, keys["key_value"] == dim_keys["_dk"], "left_anti")
    return orphans.select(
        F.lit(fact_table).alias("fact_table"),
        F.lit(column).alias("column_name"),
        F.col("key_value").cast("string").alias("key_value"),
        "orphan_rows",
    )


def column_limit_violations(table: str, df: DataFrame) -> DataFrame:
    """Counts of values breaking a text length, a decimal(10,2) range or a required key.

    One aggregation pass per table computes every rule; the per-rule counts are then
    unpivoted and rules with no violation are dropped.
    """
    rules: list[tuple[str, str, F.Column]] = []
    for column, limit in schemas.TEXT_LIMITS.get(table, {}).items():
        rules.append((column, "length", F.length(F.col(column)) > F.lit(limit)))
    for column in schemas.decimal_columns(table):
        rules.append((column, "range", F.abs(F.col(column)) >= F.lit(schemas.DECIMAL_LIMIT)))
    key = schemas.PRIMARY_KEYS.get(table)
    if key:
        rules.append((key, "not_null", F.col(key).isNull()))
    counts = df.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_{i}") for i, (_, _, cond) in enumerate(rules)]
    )
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(column).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.col(f"_{i}").alias("violations"),
                    )
                    for i, (column, rule, _) in enumerate(rules)
                ]
            )
        ).alias("r")
    )
    return stacked.select(
        F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.violations"
    ).where(F.col("violations") > 0)


def all_primary_key_violations(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        primary_key_violations(name, tables[name], key)
        for name, key in schemas.PRIMARY_KEYS.items()
        if name in tables
    ]
    return _union(spark, parts, PK_COLUMNS)


def all_foreign_key_orphans(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        foreign_key_orphans(fact, tables[fact], col, tables[dim], dim_col)
        for fact, col, dim, dim_col in schemas.FOREIGN_KEYS
        if fact in tables and dim in tables
    ]
    return _union(spark, parts, FK_COLUMNS)


def all_column_limit_violations(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [column_limit_violations(name, df) for name, df in tables.items()]
    return _union(spark, parts, LIMIT_COLUMNS)


def require_clean(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` when any key or limit check finds a violation."""
    checks = {
        "primary key": all_primary_key_violations(spark, tables),
        "foreign key": all_foreign_key_orphans(spark, tables),
        "column limit": all_column_limit_violations(spark, tables),
    }
    problems = []
    for label, violations in checks.items():
        sample = violations.limit(5).collect()
        if sample:
            problems.append(f"{label}: " + "; ".join(str(r.asDict()) for r in sample))
    if problems:
        raise IntegrityError("integrity checks failed, nothing written: " + " | ".join(problems))
