"""Every report runs on sources without rows, and counts stay whole."""

import inspect

import pytest

from larder import queries
from larder.plans import loads
from larder.sources.raw import SOURCE_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in SOURCE_SCHEMAS.items():
        if name == "sentiment_lexicon":
            spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
        else:
            spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


REPORTS = sorted(
    n for n, f in inspect.getmembers(queries, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == "larder.queries" and n != "built_tables"
)


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_without_rows(spark, empty_dir, name):
    getattr(queries, name)(spark, empty_dir).collect()


def test_counts_are_zero_not_missing(spark, empty_dir):
    marts = {r.view: r.rows for r in queries.mart_row_counts(spark, empty_dir).collect()}
    assert len(marts) == 8 and set(marts.values()) == {0}
    recon = queries.revenue_reconciliation(spark, empty_dir).collect()
    assert [r.orders for r in recon] == [0, 0, 0, 0]
    stored = {r.table_name: r.rows for r in loads.warehouse_refresh(spark, empty_dir).collect()}
    assert len(stored) == 9 and set(stored.values()) == {0}
    assert loads.fact_orders_layout(spark, empty_dir).collect() == []
