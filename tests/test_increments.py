"""Exports added one by one give the order star of one build, whatever happens between."""

import pytest
from pyspark.sql import functions as F

from larder import queries, schemas
from larder.operators.ledger import LoadLedger
from larder.operators.quality import IntegrityError
from larder.plans import increments, loads
from larder.plans.increments import ORDER_TABLES, load_order_export
from larder.sources.raw import SourceFolder

DB = "dw_increments"


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    rows = SourceFolder(spark, small_dir).orders().cache()
    yield rows
    rows.unpersist()


def rows(df):
    return sorted(df.collect(), key=repr)


def stored(spark):
    return {t: rows(spark.table(f"{DB}.{t}")) for t in ORDER_TABLES}


def part(raw, low, high):
    return raw.where((F.col("line_no") > low) & (F.col("line_no") <= high))


@pytest.mark.parametrize("cuts", [[0, 10**9], [0, 1, 200, 201, 10**9]])
def test_cuts_never_matter(spark, small_dir, raw, cuts):
    for low, high in zip(cuts, cuts[1:]):
        counts = load_order_export(spark, part(raw, low, high), replace=low == 0, database=DB)
    built = {t: rows(getattr(queries, t)(spark, small_dir)) for t in ORDER_TABLES}
    assert stored(spark) == built
    assert {r.table_name: r.rows for r in counts.collect()} == {t: len(r) for t, r in built.items()}
    assert spark.table(f"{DB}.fact_orders").schema == schemas.FACT_ORDERS


def test_all_task_slots_parse_an_export(spark, raw, monkeypatch):
    found = []

    class Watched(increments.OrderStar):
        def __init__(self, rows, persist=False):
            found.append(rows.select(F.spark_partition_id()).distinct().count())
            super().__init__(rows, persist)

    monkeypatch.setattr(increments, "OrderStar", Watched)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        load_order_export(spark, part(raw, 0, 200).coalesce(1), replace=True, database=DB)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == [4]


def test_loading_again_changes_nothing(spark, raw):
    load_order_export(spark, part(raw, 0, 300), replace=True, database=DB)
    before = stored(spark)
    load_order_export(spark, part(raw, 0, 300), database=DB)
    load_order_export(spark, part(raw, 100, 250), database=DB)
    assert stored(spark) == before


def test_a_stop_before_the_commit_leaves_no_trace(spark, raw, monkeypatch):
    load_order_export(spark, part(raw, 0, 200), replace=True, database=DB)
    before = stored(spark)
    commit = LoadLedger.commit

    def stopped(self, written, last_line, replace=False):
        # Everything is registered, only the ledger's row is missing.
        monkeypatch.setattr(type(spark.createDataFrame([], "a int").write), "insertInto", lambda *a, **k: 1 / 0)
        commit(self, written, last_line, replace)

    with monkeypatch.context():
        monkeypatch.setattr(LoadLedger, "commit", stopped)
        with pytest.raises(ZeroDivisionError):
            load_order_export(spark, part(raw, 200, 400), database=DB)
    monkeypatch.undo()
    assert stored(spark) == before
    load_order_export(spark, part(raw, 200, 400), database=DB)
    after = stored(spark)
    load_order_export(spark, part(raw, 0, 400), replace=True, database=DB)
    assert stored(spark) == after != before


def test_an_export_that_breaks_a_check_changes_nothing(spark, raw):
    load_order_export(spark, part(raw, 0, 200), replace=True, database=DB)
    before = stored(spark)
    # A made-up export that holds an earlier order once more.
    again = part(raw, 200, 300).unionByName(part(raw, 0, 200).where("order_id is not null").limit(1).withColumn("line_no", F.lit(10**6).cast("long")))
    with pytest.raises(IntegrityError, match="fact_orders key"):
        load_order_export(spark, again, database=DB)
    assert stored(spark) == before


def test_a_full_load_takes_over_from_views(spark, small_dir, raw):
    load_order_export(spark, part(raw, 0, 200), replace=True, database=DB)
    loads.orders_load_from(spark, raw, database=DB)
    assert rows(spark.table(f"{DB}.fact_orders")) == rows(queries.fact_orders(spark, small_dir))
    load_order_export(spark, part(raw, 0, 200), replace=True, database=DB)
    assert spark.table(f"{DB}.fact_orders").count() < 200
