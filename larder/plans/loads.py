"""Full-refresh loads of the warehouse stars, staging exports and the database copy.

Each load builds its tables from one read of its source, writes new versions aside
while counting column-limit violations in the same pass, checks primary and foreign
keys on what it wrote, and only when every check passes exports the staging CSVs and
makes the new versions visible in all ``dw`` tables of the star at once.  A failed check
removes the new versions and raises, leaving the stored tables untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import quality
from larder.operators.ledger import LoadLedger
from larder.operators.sinks import (
    WAREHOUSE_DB, VersionedWrite, drop_view, export_staging, jdbc_count, jdbc_replace, stored_counts,
    table_root,
)
from larder.plans import clickstream, reviews, survey
from larder.plans.orders import OrderStar
from larder.sources.raw import SourceFolder

# Tables that are loaded, and become visible, together.
STARS = {
    "survey": ["dim_customer"],
    "orders": ["dim_restaurant", "dim_customer_orders", "dim_time", "fact_orders"],
    "clickstream": ["dim_user", "fact_app_events"],
    "reviews": ["dim_reviewer", "fact_reviews"],
}

# Tables that a load writes completely even if it only adds to the others.
REWRITTEN = frozenset({"dim_restaurant"})


def star_ledger(spark: SparkSession, star: str, database: str = WAREHOUSE_DB) -> LoadLedger:
    return LoadLedger(spark, star, {t: schemas.WAREHOUSE[t] for t in STARS[star]}, REWRITTEN, database)


def _limit_metrics(table: str) -> dict[str, F.Column]:
    """Column-limit violation counters for ``table``, evaluated on wide values."""
    metrics = {}
    for column, limit in schemas.TEXT_LIMITS.get(table, {}).items():
        metrics[f"{column}|length"] = F.count_if(F.length(F.col(column)) > F.lit(limit))
    for column in schemas.decimal_columns(table):
        metrics[f"{column}|range"] = F.count_if(
            F.abs(F.col(column)) >= F.lit(schemas.DECIMAL_LIMIT)
        )
    key = schemas.PRIMARY_KEYS.get(table)
    if key:
        metrics[f"{key}|not_null"] = F.count_if(F.col(key).isNull())
    return metrics


def _stored(table: str) -> list:
    return [
        F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.WAREHOUSE[table].fields
    ]


class StarLoad:
    """Write, validate and publish the tables of one star."""

    def __init__(self, spark: SparkSession, star: str, database: str = WAREHOUSE_DB, staging: str | None = None):
        self.spark = spark
        self.tables = STARS[star]
        self.database = database
        self.staging = staging
        self.ledger = star_ledger(spark, star, database)
        self.ledger.prepare()
        self.versions = self.ledger.writer()

    def write(self, table: str, df: DataFrame, sort_by: list[str] | None = None) -> None:
        self.versions.write(
            table, df, observe=_limit_metrics(table), project=_stored(table), sort_by=sort_by
        )

    def violations(self, earlier: dict[str, DataFrame] | None = None) -> list[str]:
        """What breaks a check in the rows written, together with ``earlier`` rows of the same tables."""
        found = []
        for name, pending in self.versions.pending.items():
            for metric, count in pending.metrics.items():
                if count:
                    column, rule = metric.split("|")
                    found.append(f"{name}.{column} {rule}: {count}")
        stored = {name: self.versions.read(name) for name in self.versions.pending}
        for name, rows in (earlier or {}).items():
            stored[name] = stored[name].unionByName(rows)
        for row in quality.all_primary_key_violations(self.spark, stored).limit(20).collect():
            found.append(f"{row.table_name} key {row.key_value!r} x{row.occurrences}")
        for row in quality.all_foreign_key_orphans(self.spark, stored).limit(20).collect():
            found.append(f"{row.fact_table}.{row.column_name} orphan {row.key_value!r}")
        return found

    def require_sound(self, earlier: dict[str, DataFrame] | None = None) -> None:
        """Raise, and remove what was written, if a check fails."""
        problems = self.violations(earlier)
        if problems:
            self.versions.discard()
            raise quality.IntegrityError(
                "integrity checks failed, stored tables unchanged: " + "; ".join(problems[:20])
            )

    def finish(self, exports: dict[str, list[str]], last_line: int = 0) -> DataFrame:
        """Check the star, write its exports and let it replace the stored one."""
        self.require_sound()
        for name, columns in exports.items():
            export_staging(self.spark, name, self.versions.read(name).select(*columns), self.staging)
        return self.publish(last_line, replace=True)

    def publish(self, last_line: int, replace: bool) -> DataFrame:
        self.ledger.commit(self.versions, last_line, replace)
        self.ledger.publish()
        return stored_counts(self.spark, self.tables, self.database)


def _columns(table: str) -> list[str]:
    return schemas.WAREHOUSE[table].fieldNames()


def customer_survey_load_from(spark: SparkSession, raw: DataFrame, **kw) -> DataFrame:
    load = StarLoad(spark, "survey", **kw)
    load.write("dim_customer", survey.dim_customer(raw))
    return load.finish({"dim_customer": _columns("dim_customer")})


def orders_load_from(spark: SparkSession, raw: DataFrame, **kw) -> DataFrame:
    star = OrderStar(raw, persist=True)
    try:
        return _load_order_star(spark, star, **kw)
    finally:
        star.release()


def _load_order_star(spark: SparkSession, star: OrderStar, **kw) -> DataFrame:
    load = StarLoad(spark, "orders", **kw)
    load.write("dim_restaurant", star.dim_restaurant())
    load.write("dim_customer_orders", star.dim_customer_orders())
    load.write("dim_time", star.dim_time())
    load.write(
        "fact_orders", star.fact_wide().drop(schemas.LINE_NO),
        sort_by=["restaurant_id", "order_placed_at"],
    )
    exports = {t: _columns(t) for t in load.tables}
    exports["dim_time"] = [c for c in _columns("dim_time") if c != "time_key"]
    # Later exports can be added to this star.
    return load.finish(exports, star.parsed.agg(F.max(schemas.LINE_NO)).first()[0] or 0)


def clickstream_load_from(spark: SparkSession, raw: DataFrame, **kw) -> DataFrame:
    users = clickstream.build_users(raw)
    load = StarLoad(spark, "clickstream", **kw)
    load.write("dim_user", users.table())
    load.write(
        "fact_app_events",
        clickstream.fact_app_events_wide(raw, users).drop(schemas.LINE_NO),
    )
    return load.finish({t: _columns(t) for t in load.tables})


def reviews_load_from(spark: SparkSession, raw: DataFrame, lexicon: DataFrame, **kw) -> DataFrame:
    star = reviews.ReviewStar(raw, lexicon)
    load = StarLoad(spark, "reviews", **kw)
    load.write("dim_reviewer", star.dim_reviewer())
    load.write("fact_reviews", star.fact())
    return load.finish({"fact_reviews": _columns("fact_reviews")})


def customer_survey_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_survey_load_from(spark, SourceFolder(spark, source_dir).survey())


def orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_load_from(spark, SourceFolder(spark, source_dir).orders())


def clickstream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream_load_from(spark, SourceFolder(spark, source_dir).clickstream())


def reviews_load(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return reviews_load_from(spark, src.reviews(), src.lexicon())


def refresh_stars(
    spark: SparkSession,
    survey_raw: Callable[[], DataFrame],
    orders_raw: Callable[[], DataFrame],
    clickstream_raw: Callable[[], DataFrame],
    reviews_raw: Callable[[], DataFrame],
    lexicon: Callable[[], DataFrame],
    database: str = WAREHOUSE_DB,
) -> DataFrame:
    """Rebuild all nine tables from four independent sources, then register the marts.

    The four stars share nothing, so their jobs run side by side; each load validates
    before it publishes.  Each source is opened by its own load, so one that is absent or
    fails its checks does not stop the others: its tables keep their previous content, the
    marts over existing tables are registered, and the refresh then raises naming every failure.
    """
    from larder.plans.views import register_mart_views

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    results, failures = run_loads([
        ("survey", lambda: customer_survey_load_from(spark, survey_raw(), database=database)),
        ("orders", lambda: orders_load_from(spark, orders_raw(), database=database)),
        ("clickstream", lambda: clickstream_load_from(spark, clickstream_raw(), database=database)),
        ("reviews", lambda: reviews_load_from(spark, reviews_raw(), lexicon(), database=database)),
    ])
    register_mart_views(spark, database)
    if failures:
        raise RuntimeError("warehouse refresh failed for " + " | ".join(failures))
    return reduce(lambda a, b: a.unionByName(b), results)


def run_loads(steps: list[tuple[str, Callable[[], DataFrame]]]) -> tuple[list[DataFrame], list[str]]:
    """Run independent star loads side by side; return their counts in step order and failures.

    A failing load does not stop the others; each failure names its source.
    """
    results, failures = {}, []
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:  # keep going; report every failed source at the end
                failures.append(f"{name}: {exc}")
    return [results[name] for name, _ in steps if name in results], failures


def warehouse_refresh_from(
    spark: SparkSession,
    survey_source: str,
    orders_source: str,
    clickstream_source: str,
    reviews_source: str,
    lexicon_source: str,
    database: str = WAREHOUSE_DB,
) -> DataFrame:
    """Full refresh from four raw Parquet sources (with ``line_no``) and the lexicon."""
    from larder.sources.raw import SOURCE_SCHEMAS, read_parquet_source

    def read(path: str, name: str) -> Callable[[], DataFrame]:
        return lambda: read_parquet_source(spark, path, SOURCE_SCHEMAS[name])

    return refresh_stars(
        spark,
        read(survey_source, "survey_responses"),
        read(orders_source, "order_history"),
        read(clickstream_source, "app_clickstream"),
        read(reviews_source, "product_reviews"),
        read(lexicon_source, "sentiment_lexicon"),
        database,
    )


def warehouse_refresh_from_csv(
    spark: SparkSession,
    survey_csv: str,
    orders_csv: str,
    clickstream_csv: str,
    reviews_csv: str,
    lexicon_source: str,
    database: str = WAREHOUSE_DB,
    multiline: bool = True,
) -> DataFrame:
    """Full refresh from the original CSV exports; the review export is Latin-1.

    Each file is read by header name with quoted commas, and its rows are numbered in file
    order to drive positional and first-appearance keys.  With ``multiline`` a quoted field
    may hold line breaks, and a file is one task; without it, large files are split.
    """
    from larder.sources import csv as csv_source
    from larder.sources.raw import SOURCE_SCHEMAS, read_parquet_source

    def read(path: str, headers: dict[str, str], **options) -> Callable[[], DataFrame]:
        return lambda: csv_source.read_csv_source(spark, path, headers, multiline=multiline, **options)

    return refresh_stars(
        spark,
        read(survey_csv, csv_source.SURVEY_HEADERS),
        read(orders_csv, csv_source.ORDER_HEADERS),
        read(clickstream_csv, csv_source.CLICKSTREAM_HEADERS),
        read(reviews_csv, csv_source.REVIEW_HEADERS, encoding="ISO-8859-1"),
        lambda: read_parquet_source(spark, lexicon_source, SOURCE_SCHEMAS["sentiment_lexicon"]),
        database,
    )


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return warehouse_refresh_from(
        spark,
        src.path("survey_responses"), src.path("order_history"),
        src.path("app_clickstream"), src.path("product_reviews"),
        src.path("sentiment_lexicon"),
    )


def staging_exports(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the eight staging CSV exports and report the rows written to each."""
    from larder.operators.sinks import staging_root
    from larder.sources.csv import read_csv_export

    src = SourceFolder(spark, source_dir)
    star = OrderStar(src.orders())
    users = clickstream.build_users(src.clickstream())
    review_star = reviews.ReviewStar(src.reviews(), src.lexicon())
    frames = {
        "dim_customer": survey.dim_customer(src.survey()),
        "dim_restaurant": star.dim_restaurant(),
        "dim_customer_orders": star.dim_customer_orders(),
        "dim_time": star.dim_time().drop("time_key"),
        "fact_orders": star.fact_wide().select(*_stored("fact_orders")),
        "dim_user": users.table(),
        "fact_app_events": clickstream.fact_app_events(src.clickstream(), users),
        "fact_reviews": review_star.fact(),
    }
    target = root or staging_root(spark)
    written = {name: export_staging(spark, name, df, target) for name, df in frames.items()}
    parts = [
        read_csv_export(spark, written[name], df.columns)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name, df in frames.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def fact_orders_layout(spark: SparkSession, source_dir: str, database: str = WAREHOUSE_DB) -> DataFrame:
    """Store fact_orders partitioned by placement month, clustered for key lookups.

    Inside each month the rows are range-partitioned and sorted on restaurant, then
    customer and status, so Parquet min/max statistics let a restaurant lookup skip
    most files; customer ids also get Bloom filters.  The customer is part of the range
    key so that a restaurant holding a large share of a month's orders is spread over
    several files instead of one task.  Returns stored rows per month.
    """
    raw = SourceFolder(spark, source_dir).orders()
    fact = OrderStar(raw).fact_wide().select(*_stored("fact_orders"))
    laid_out = fact.withColumn(
        "order_month", F.trunc("order_placed_at", "month").cast("date")
    ).repartitionByRange("order_month", "restaurant_id", "customer_id")
    versions = VersionedWrite(spark, database)
    versions.write(
        "fact_orders", laid_out,
        sort_by=["order_month", "restaurant_id", "customer_id", "order_status"],
        partition_by=["order_month"],
        options={
            "parquet.bloom.filter.enabled#customer_id": "true",
            "parquet.bloom.filter.enabled#order_id": "true",
        },
    )
    stored = versions.read("fact_orders")
    problems = quality.all_primary_key_violations(spark, {"fact_orders": stored}).limit(5).collect()
    if problems:
        versions.discard()
        raise quality.IntegrityError(f"fact_orders keys: {problems}")
    versions.publish(["fact_orders"])
    return (
        spark.table(f"{database}.fact_orders")
        .groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("order_month")
    )


def create_warehouse_tables(
    spark: SparkSession, replace: bool = False, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Create ``database`` and the nine typed tables, dropping them first on request."""
    from larder.session import run_token

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    root = table_root(spark, database)
    created = []
    for name, schema in schemas.WAREHOUSE.items():
        qualified = f"{database}.{name}"
        if replace:
            drop_view(spark, qualified)
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        if not spark.catalog.tableExists(qualified):
            path = f"{root}/{name}/v-{run_token()}"
            spark.catalog.createTable(qualified, path=path, source="parquet", schema=schema)
            created.append(name)
    rows = [(name, name in created, len(schema.fields)) for name, schema in schemas.WAREHOUSE.items()]
    return spark.createDataFrame(rows, "table_name string, created boolean, columns int")


def events_db_load(
    spark: SparkSession,
    source_dir: str,
    url: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy dim_user and fact_app_events into a relational database over JDBC.

    Both tables are emptied first (the dimension with a cascading truncate, which also
    empties the fact that references it), then the dimension is inserted in batches of
    1,000 rows and the fact in batches of 5,000.  Returns the counts read back.
    """
    raw = SourceFolder(spark, source_dir).clickstream()
    users = clickstream.build_users(raw)
    jdbc_replace(users.table(), url, "dim_user", 1000, properties, cascade=True)
    jdbc_replace(clickstream.fact_app_events(raw, users), url, "fact_app_events", 5000, properties)
    parts = [
        jdbc_count(spark, url, t, properties).select(
            F.lit(t).alias("table_name"), F.col("n").cast("bigint").alias("rows")
        )
        for t in ("dim_user", "fact_app_events")
    ]
    return parts[0].unionByName(parts[1])
