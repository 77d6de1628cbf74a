"""Plan shape: no Python in the data path, pruned scans, no fact-sized single-task window."""

import pytest

from larder import queries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_base_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(queries.revenue_daily(spark, small_dir))
    assert "instructions" not in plan and "cancellation_reason" not in plan


def test_no_unpartitioned_window_over_events(spark, small_dir):
    for name in ("fact_app_events", "dim_user", "user_activity", "daily_active_users"):
        plan = plan_text(getattr(queries, name)(spark, small_dir))
        assert "SinglePartition" not in plan, name


def test_approx_daily_users_within_tolerance(spark, small_dir):
    exact = {r.event_date: r.users for r in queries.daily_active_users(spark, small_dir).collect()}
    approx = queries.approx_daily_active_users(spark, small_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        u = exact[r.event_date]
        assert abs(r.users_approx - u) <= max(0.05 * u, 2)


def test_approx_quantiles_within_rank_tolerance(spark, small_dir):
    import math

    from larder.plans import marts
    from larder.plans.orders import OrderStar
    from larder.sources.raw import SourceFolder

    base = marts.orders_base_from(OrderStar(SourceFolder(spark, small_dir).orders()))
    totals = {}
    for r in base.where("total IS NOT NULL").select("order_date", "total").collect():
        totals.setdefault(r.order_date, []).append(r.total)
    for r in queries.approx_order_total_quantiles(spark, small_dir).collect():
        values = sorted(totals[r.order_date])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


@pytest.mark.parametrize("name", ["session_summary", "dim_time", "hourly_events_by_type", "reviews_monthly"])
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, name):
    from compare import diff

    utc = getattr(queries, name)(spark, small_dir).collect()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = getattr(queries, name)(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert diff(shifted, utc) == []
