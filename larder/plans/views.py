"""The reporting views: the marts registered under the ``dw_mart`` schema.

Over stored warehouse tables, ``register_mart_views`` creates persistent views whose
SQL matches the DataFrame marts (the tests check that they agree).  ``mart_row_counts``
loads the tables the views read, registers the views and audits their row counts.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import clickstream, marts, reviews
from larder.plans.orders import OrderStar
from larder.sources.raw import SourceFolder

MART_SCHEMA = "dw_mart"

# View name and the mart it shows, in audit order.
VIEWS = [
    "v_orders_base",
    "v_revenue_daily",
    "v_revenue_by_area",
    "v_order_status_ratio",
    "v_distance_items_dist",
    "v_event_funnel",
    "v_reviews_summary",
    "v_top_restaurants",
]


def mart_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eight marts built from raw sources, keyed by view name."""
    src = SourceFolder(spark, source_dir)
    base = marts.orders_base_from(OrderStar(src.orders()))
    events = clickstream.typed_events(src.clickstream())
    fact_reviews = reviews.fact_reviews(src.reviews(), src.lexicon())
    return {
        "v_orders_base": base,
        "v_revenue_daily": marts.revenue_daily(base),
        "v_revenue_by_area": marts.revenue_by_area(base),
        "v_order_status_ratio": marts.order_status_ratio(base),
        "v_distance_items_dist": marts.distance_items_dist(base),
        "v_event_funnel": marts.event_funnel(events),
        "v_reviews_summary": marts.reviews_summary(fact_reviews),
        "v_top_restaurants": marts.restaurant_revenue(base),
    }


def view_sql() -> dict[str, str]:
    """The SQL body of each view, read from ``mart_views.sql`` beside this module."""
    text = resources.files("larder.plans").joinpath("mart_views.sql").read_text()
    bodies: dict[str, str] = {}
    current = None
    for line in text.splitlines():
        if line.startswith("-- view: "):
            current = line.split(":", 1)[1].strip()
            bodies[current] = ""
        elif current:
            bodies[current] += line + "\n"
    return {k: v.strip().rstrip(";") for k, v in bodies.items()}


def register_mart_views(spark: SparkSession, warehouse_db: str = "dw") -> list[str]:
    """Create or replace the persistent views over the stored warehouse tables.

    A view is left out while a table or view that it reads does not exist yet.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {MART_SCHEMA}")
    created = []
    for name, body in view_sql().items():
        sql = body.replace("{dw}", warehouse_db).replace("{mart}", MART_SCHEMA)
        sources = re.findall(rf"\b(?:{warehouse_db}|{MART_SCHEMA})\.\w+", sql)
        if not all(spark.catalog.tableExists(source) for source in sources):
            continue
        spark.sql(f"CREATE OR REPLACE VIEW {MART_SCHEMA}.{name} AS {sql}")
        created.append(f"{MART_SCHEMA}.{name}")
    return created


# Grouping keys of the order marts that aggregate orders_base.
ORDER_MART_KEYS = {
    "v_revenue_daily": ["order_date"],
    "v_revenue_by_area": ["city", "subzone"],
    "v_order_status_ratio": ["order_status"],
    "v_top_restaurants": ["restaurant_id", "restaurant_name", "city", "subzone"],
}


def order_mart_counts(base: DataFrame) -> DataFrame:
    """Row counts of the six order marts from one pass over ``orders_base``.

    One grouping-sets aggregation yields every group of the four grouped marts (told
    apart by ``grouping_id``) plus the empty grouping, whose row counts the base and
    its rows with a readable distance.  Counting groups per grouping id gives each
    mart's size without building the marts one by one.
    """
    sets = [[F.col(c) for c in keys] for keys in ORDER_MART_KEYS.values()] + [[]]
    keys = sorted({c for ks in ORDER_MART_KEYS.values() for c in ks})
    grouped = base.groupingSets(sets, *keys).agg(
        F.grouping_id(*keys).alias("_gid"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("distance_km").isNotNull()).alias("_with_distance"),
    )
    gid_of = {}
    for view, ks in ORDER_MART_KEYS.items():
        gid_of[view] = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in ks)
    everything = (1 << len(keys)) - 1
    view = F.lit(None).cast("string")
    for name, gid in gid_of.items():
        view = F.when(F.col("_gid") == F.lit(gid), F.lit(name)).otherwise(view)
    marts_part = grouped.where(F.col("_gid") != F.lit(everything)).groupBy(
        view.alias("view")
    ).agg(F.count(F.lit(1)).alias("rows"))
    totals = grouped.where(F.col("_gid") == F.lit(everything)).select(
        F.explode(
            F.array(
                F.struct(F.lit("v_orders_base").alias("view"), F.col("_rows").alias("rows")),
                F.struct(
                    F.lit("v_distance_items_dist").alias("view"),
                    F.col("_with_distance").alias("rows"),
                ),
            )
        ).alias("t")
    ).select("t.view", "t.rows")
    # Every view reports a count, zero included: with no orders the grouping emits no rows.
    zeros = base.sparkSession.createDataFrame(
        [(name, 0) for name in ["v_orders_base", "v_distance_items_dist", *ORDER_MART_KEYS]],
        "view string, rows bigint",
    )
    counts = marts_part.unionByName(totals).unionByName(zeros)
    return counts.groupBy("view").agg(F.sum("rows").cast("bigint").alias("rows"))


def mart_row_counts(spark: SparkSession, source_dir: str, database: str = "dw") -> DataFrame:
    """Row count of each of the eight reporting views, over freshly loaded tables.

    The views read stored tables, so the order, clickstream and review stars are first
    loaded from the sources (validated, side by side), the views are registered under
    ``dw_mart``, and the counts are taken through the views - the six order views in one
    grouping-sets pass over ``v_orders_base``.  A load that fails makes the audit raise.
    """
    from larder.plans import loads

    src = SourceFolder(spark, source_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    _, failures = loads.run_loads([
        ("orders", lambda: loads.orders_load_from(spark, src.orders(), database=database)),
        ("clickstream", lambda: loads.clickstream_load_from(spark, src.clickstream(), database=database)),
        ("reviews", lambda: loads.reviews_load_from(spark, src.reviews(), src.lexicon(), database=database)),
    ])
    if failures:
        raise RuntimeError("the views would show earlier loads, as these failed: " + " | ".join(failures))
    register_mart_views(spark, database)

    def view(name: str) -> DataFrame:
        return spark.table(f"{MART_SCHEMA}.{name}")

    others = reduce(
        lambda a, b: a.unionByName(b),
        [
            view(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows")
            for name in ("v_event_funnel", "v_reviews_summary")
        ],
    )
    return order_mart_counts(view("v_orders_base")).unionByName(others)
