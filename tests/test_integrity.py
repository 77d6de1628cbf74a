"""Key and limit checks on small tables with known faults, and loads that meet a bad source.

All rows are made up for the tests.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder import queries
from larder.functions import numbers, times
from larder.operators import quality
from larder.plans import loads
from larder.sources.raw import SourceFolder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_null_and_repeated_primary_keys_are_found(spark):
    users = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3"), (None, "4")], "user_sk string, user_id string")
    found = quality.primary_key_violations("dim_user", users, "user_sk")
    assert {tuple(r) for r in found.collect()} == {("dim_user", "a", 2), ("dim_user", None, 1)}


def test_orphans_are_found_and_null_keys_are_not(spark):
    events = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "user_sk string")
    users = spark.createDataFrame([("a",)], "user_sk string")
    found = rows(quality.foreign_key_orphans("fact_app_events", events, "user_sk", users, "user_sk"))
    assert found == [("fact_app_events", "user_sk", "x", 2)]


def test_long_text_large_amount_and_missing_key_are_counted(spark):
    fact = spark.createDataFrame(
        [("1", "1e30", "x" * 500), ("2", "99999999.99", "ok"), (None, "-100000000", "ok")],
        "order_id string, total string, order_status string")
    fact = fact.withColumn("total", numbers.money(F.col("total")))
    for column in quality.schemas.decimal_columns("fact_orders"):
        if column != "total":
            fact = fact.withColumn(column, F.lit(None).cast("decimal(38,2)"))
    for column in quality.schemas.TEXT_LIMITS.get("fact_orders", {}):
        if column not in fact.columns:
            fact = fact.withColumn(column, F.lit(None).cast("string"))
    found = {(r.column_name, r.rule): r.violations for r in quality.column_limit_violations("fact_orders", fact).collect()}
    assert found[("total", "range")] == 2
    assert all(n == 1 for (column, _), n in found.items() if column != "total")


@pytest.mark.parametrize("text, cents, whole", [
    ("0.00499999999999", "0.00", 0), ("2.67499999999999", "2.67", 2), ("24.99999999999", "25.00", 24),
    ("1e2", "100.00", 100), ("-0.005", "-0.01", 0), ("0E40", "0.00", 0), ("1e-400", "0.00", 0)])
def test_numbers_are_rounded_once(spark, text, cents, whole):
    value = spark.createDataFrame([(text,)], "v string").select(numbers.money(F.col("v")), numbers.truncated_int(F.col("v"))).first()
    assert tuple(value) == (Decimal(cents), whole)


def test_a_date_needs_a_time_behind_it(spark):
    texts = ["2024-03-05", "2024-03-05 14:22:31", "2024-03-05T14:22:31Z", "2024-03-05 hello", "2024-03-05 "]
    got = [spark.createDataFrame([(t,)], "v string").select(times.event_date(F.col("v"))).first()[0] for t in texts]
    assert [d is not None for d in got] == [True, True, True, False, True]


def test_a_very_large_review_time_gives_no_date(spark):
    value = spark.createDataFrame([(Decimal(10) ** 27,)], "v decimal(38,0)").select(times.utc_date_of_seconds(F.col("v")))
    assert value.first()[0] is None


def test_refresh_goes_on_without_an_absent_source(spark, small_dir):
    src = SourceFolder(spark, small_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS dw")
    with pytest.raises(RuntimeError, match="survey"):
        loads.warehouse_refresh_from(
            spark, f"{small_dir}/absent.parquet", src.path("order_history"), src.path("app_clickstream"),
            src.path("product_reviews"), src.path("sentiment_lexicon"))
    for table in ("fact_orders", "fact_app_events", "fact_reviews"):
        assert spark.table(f"dw.{table}").count() > 0
    assert spark.table("dw_mart.v_revenue_daily").count() > 0


@pytest.mark.parametrize("report", [
    queries.revenue_daily, queries.order_status_ratio, queries.distance_items_dist, queries.discount_totals_daily])
def test_reports_without_restaurants_read_orders_once(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1 and "restaurant_name" not in plan.split("Relation")[0]
