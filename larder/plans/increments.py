"""Adding order exports to the stored order star, one after the other.

The source arrives as successive exports, runs of lines that may be cut anywhere.  Each load adds
the rows of one export; earlier ones are only looked up, never built again.  After the last export the
star equals one built from the whole source:

* ``fact_orders`` and ``dim_customer_orders`` get the export's new rows;
* ``dim_time`` gets the placement times not met before, numbered on from the last key, so a key once
  given stays;
* ``dim_restaurant`` is written anew, from its stored rows and the export's listings.

The ledger remembers the last line loaded.  Lines up to there are skipped, so an export may be loaded
again, also after a stop midway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.operators.keys import number_rows
from larder.operators.sinks import WAREHOUSE_DB, stored_counts
from larder.plans.loads import STARS, StarLoad
from larder.plans.orders import OrderStar

L = schemas.LINE_NO

ORDER_TABLES = STARS["orders"]


def _merged_restaurants(stored: DataFrame, listed: DataFrame) -> DataFrame:
    """The preferred listing of each restaurant: the smallest name, null last, the stored one among equals."""
    columns = schemas.DIM_RESTAURANT.fieldNames()
    both = stored.select(*columns, F.lit(0).alias("_new")).unionByName(listed.select(*columns, F.lit(1).alias("_new")))
    rank = F.struct(F.col("restaurant_name").isNull(), F.col("restaurant_name"), F.col("_new"))
    kept = both.groupBy("restaurant_id").agg(F.min_by(F.struct(*columns[1:]), rank).alias("_kept"))
    return kept.select("restaurant_id", "_kept.*")


def _new_times(stored: DataFrame, times: DataFrame) -> DataFrame:
    """Times that the dimension lacks, with keys that go on behind its last one."""
    known = stored.select(F.col("order_placed_at").alias("_known"))
    new = times.join(known, F.col("order_placed_at").eqNullSafe(F.col("_known")), "left_anti")
    # The export's own keys follow first appearance; known times leave gaps there, which new numbers close.
    last = stored.agg(F.max("time_key")).first()[0] or 0
    numbered = number_rows(new.withColumnRenamed("time_key", "_order"), "_order", "time_key", start=last + 1).frame
    return numbered.select(*schemas.DIM_TIME.fieldNames())


def load_order_export(spark: SparkSession, export: DataFrame, replace: bool = False, database: str = WAREHOUSE_DB) -> DataFrame:
    """Add an export to the order star; returns the rows now stored in each of its four tables.

    Exports come in ``line_no`` order; lines up to the last one loaded are skipped.  ``replace`` starts
    the star anew with this export.  Keys, foreign keys and column limits are checked first, together
    with the earlier loads: a violation raises ``IntegrityError`` and changes nothing.
    """
    load = StarLoad(spark, "orders", database)
    ledger = load.ledger
    last = None if replace else ledger.last_line()
    new = export if last is None else export.where(F.col(L) > last)
    final = new.agg(F.max(L)).first()[0]
    if final is None and not replace:
        ledger.publish()
        return stored_counts(spark, ORDER_TABLES, database)

    stored = {t: ledger.read(t) if not replace else spark.createDataFrame([], schemas.WAREHOUSE[t]) for t in ORDER_TABLES}
    # An export often lies in a few splits of a larger source; all task slots should share the parsing.
    star = OrderStar(new.repartition(L), persist=True)
    try:
        load.write("dim_restaurant", _merged_restaurants(stored["dim_restaurant"], star.dim_restaurant()))
        load.write("dim_customer_orders", star.dim_customer_orders().join(stored["dim_customer_orders"], "customer_id", "left_anti"))
        load.write("dim_time", _new_times(stored["dim_time"], star.dim_time()))
        load.write("fact_orders", star.fact_wide().drop(L), sort_by=["restaurant_id", "order_placed_at"])
    finally:
        star.release()
    # Earlier rows matter only where they share a key with new ones.
    fact = load.versions.read("fact_orders")
    keys = {"fact_orders": "order_id", "dim_customer_orders": "customer_id"}
    load.require_sound({t: stored[t].join(fact.select(key).distinct(), key, "left_semi") for t, key in keys.items()})
    return load.publish(final or 0, replace)
