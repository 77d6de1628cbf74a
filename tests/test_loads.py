"""Loads replace tables only after their checks pass, and reruns converge."""

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.operators.quality import IntegrityError
from larder.plans import loads
from larder.sources.raw import SourceFolder


def stored(spark, table):
    return sorted(tuple(r) for r in spark.table(f"dw.{table}").collect())


def test_rerun_gives_identical_tables(spark, small_dir):
    first = {r.table_name: r.rows for r in loads.orders_load(spark, small_dir).collect()}
    before = {t: stored(spark, t) for t in first}
    second = {r.table_name: r.rows for r in loads.orders_load(spark, small_dir).collect()}
    assert first == second
    assert {t: stored(spark, t) for t in first} == before
    assert spark.table("dw.fact_orders").schema == schemas.FACT_ORDERS


def test_failed_check_leaves_tables_unchanged(spark, small_dir):
    loads.orders_load(spark, small_dir).collect()
    before = stored(spark, "fact_orders")
    raw = SourceFolder(spark, small_dir).orders()
    # A made-up copy of one order under a new line number repeats its order id.
    dup = raw.limit(1).withColumn("line_no", F.lit(10**9).cast("long"))
    with pytest.raises(IntegrityError):
        loads.orders_load_from(spark, raw.unionByName(dup)).collect()
    assert stored(spark, "fact_orders") == before


def test_limit_violation_is_caught_before_narrowing(spark, small_dir):
    raw = SourceFolder(spark, small_dir).orders()
    # A made-up total too large for decimal(10,2).
    big = raw.limit(1).withColumn("order_id", F.lit("big-order")).withColumn(
        "line_no", F.lit(10**9 + 1).cast("long")).withColumn("total", F.lit("100000000"))
    with pytest.raises(IntegrityError, match="total range"):
        loads.orders_load_from(spark, raw.unionByName(big)).collect()


def test_clickstream_rerun_never_duplicates_events(spark, small_dir):
    source_rows = SourceFolder(spark, small_dir).clickstream().count()
    for _ in range(2):
        counts = {r.table_name: r.rows for r in loads.clickstream_load(spark, small_dir).collect()}
        assert counts["fact_app_events"] == source_rows


def test_warehouse_refresh_registers_views(spark, small_dir):
    rows = {r.table_name: r.rows for r in loads.warehouse_refresh(spark, small_dir).collect()}
    assert set(rows) == set(schemas.WAREHOUSE)
    views = {r.viewName for r in spark.sql("SHOW VIEWS IN dw_mart").collect()}
    assert len(views) == 8


def test_views_agree_with_dataframe_marts(spark, small_dir):
    from larder.plans.views import mart_frames

    loads.warehouse_refresh(spark, small_dir).collect()
    frames = mart_frames(spark, small_dir)
    for name, df in frames.items():
        view = spark.table(f"dw_mart.{name}")
        assert view.columns == df.columns, name
        assert view.exceptAll(df).count() == 0 and df.exceptAll(view).count() == 0, name


def test_layout_reads_back_the_fact(spark, small_dir):
    from larder import queries

    months = loads.fact_orders_layout(spark, small_dir).collect()
    stored_rows = spark.table("dw.fact_orders").drop("order_month")
    fact = queries.fact_orders(spark, small_dir)
    assert sum(r.orders for r in months) == fact.count()
    assert stored_rows.exceptAll(fact).count() == 0 and fact.exceptAll(stored_rows).count() == 0
    plan = spark.table("dw.fact_orders").where("order_month = DATE'2024-03-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_refresh_from_original_csv_exports(spark, small_dir, tmp_path):
    """CSV exports with the original headers load to the same tables as the raw tables."""
    from larder.sources import csv as csv_source
    from larder.sources.raw import SourceFolder

    src = SourceFolder(spark, small_dir)
    paths = {}
    for name, headers, df, encoding in (
        ("survey", csv_source.SURVEY_HEADERS, src.survey(), "UTF-8"),
        ("orders", csv_source.ORDER_HEADERS, src.orders(), "UTF-8"),
        ("clicks", csv_source.CLICKSTREAM_HEADERS, src.clickstream(), "UTF-8"),
        ("reviews", csv_source.REVIEW_HEADERS, src.reviews(), "ISO-8859-1"),
    ):
        out = str(tmp_path / name)
        ordered = df.orderBy("line_no").select(*[df[c].alias(h) for h, c in headers.items()])
        ordered.coalesce(1).write.options(**csv_source.WRITE_OPTIONS).option("encoding", encoding).csv(out)
        paths[name] = out
    counts = {r.table_name: r.rows for r in loads.warehouse_refresh_from_csv(
        spark, paths["survey"], paths["orders"], paths["clicks"], paths["reviews"],
        src.path("sentiment_lexicon"),
    ).collect()}
    expected = {r.table_name: r.rows for r in loads.warehouse_refresh(spark, small_dir).collect()}
    assert counts == expected


def test_rejected_rows_are_kept_in_quarantine(spark, small_dir):
    from larder import queries

    first = sorted(tuple(r) for r in queries.rejected_orders(spark, small_dir).collect())
    again = sorted(tuple(r) for r in queries.rejected_orders(spark, small_dir).collect())
    stored = sorted(tuple(r) for r in spark.table("dw_quarantine.rejected_orders").collect())
    assert first == again == stored


def test_view_counts_raise_when_a_load_fails(spark, small_dir, tmp_path):
    from larder.plans.views import mart_row_counts

    loads.orders_load(spark, small_dir)
    src = SourceFolder(spark, small_dir)
    # A made-up source that holds one order twice.
    raw = src.orders().where("order_id is not null").limit(50)
    raw.unionByName(raw.limit(1).withColumn("line_no", F.lit(10**9).cast("long"))).write.parquet(str(tmp_path / "order_history.parquet"))
    for name in ("app_clickstream", "product_reviews", "sentiment_lexicon"):
        src.read(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(RuntimeError, match="orders: integrity"):
        mart_row_counts(spark, str(tmp_path))


def test_rejected_orders_keep_the_raw_id(spark, small_dir):
    from larder.plans.orders import rejected_orders

    raw = SourceFolder(spark, small_dir).orders().limit(1).withColumn("order_id", F.lit("NA"))
    assert [(r.order_id, r.reason) for r in rejected_orders(raw).collect()] == [("NA", "missing_order_id")]


@pytest.mark.parametrize("step", ["ADD PARTITION", "insertInto"])
def test_a_stopped_load_leaves_the_whole_earlier_star(spark, small_dir, monkeypatch, step):
    raw = SourceFolder(spark, small_dir).orders()
    loads.orders_load_from(spark, raw.where("line_no <= 200"))
    before = {t: stored(spark, t) for t in loads.STARS["orders"]}
    run, done = type(spark).sql, []

    def stopped(self, query, *args, **kw):
        done.append(step in query.replace("IF NOT EXISTS ", ""))
        if sum(done) == 3:
            raise ZeroDivisionError
        return run(self, query, *args, **kw)

    if step == "insertInto":
        monkeypatch.setattr(type(raw.write), "insertInto", lambda *args, **kw: 1 / 0)
    else:
        monkeypatch.setattr(type(spark), "sql", stopped)
    with pytest.raises(ZeroDivisionError):
        loads.orders_load_from(spark, raw)
    monkeypatch.undo()
    assert {t: stored(spark, t) for t in before} == before
    loads.orders_load_from(spark, raw)
    assert len(stored(spark, "fact_orders")) > len(before["fact_orders"])
