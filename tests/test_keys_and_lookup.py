"""Numbering and skew-aware lookups agree with their single-machine definitions."""

import random

from pyspark.sql import functions as F

from larder.operators.keys import number_by_first_appearance, number_rows
from larder.operators.lookup import lookup


def test_number_rows_is_rank_under_any_partitioning(spark):
    values = random.Random(7).sample(range(10_000), 3000)
    df = spark.createDataFrame([(v,) for v in values], "pos long").repartition(7)
    for parts in (1, 3, 16):
        got = number_rows(df, "pos", "n", partitions=parts)
        assert got.rows == len(values)
        pairs = sorted((r.pos, r.n) for r in got.frame.collect())
        assert pairs == [(v, i + 1) for i, v in enumerate(sorted(values))]


def test_first_appearance_with_null_member(spark):
    # User ids 9, 2, 9, null in file order get keys 1, 2, 1, 3.
    df = spark.createDataFrame([(1, "9"), (2, "2"), (3, "9"), (4, None)], "line_no long, user_id string")
    got = number_by_first_appearance(df, "user_id", "line_no", "n")
    assert {r.user_id: r.n for r in got.frame.collect()} == {"9": 1, "2": 2, None: 3}
    assert got.weight == 4


def test_hot_key_split_equals_plain_join(spark):
    rng = random.Random(3)
    # One key holds about a third of all rows; null keys are looked up null-safely.
    keys = ["hot"] * 400 + [f"k{rng.randrange(200)}" for _ in range(700)] + [None] * 100
    fact = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key string")
    counts = fact.groupBy("key").agg(F.count(F.lit(1)).alias("_rows"))
    dim = counts.select(F.col("key").alias("_k"), F.concat(F.lit("sk_"), F.coalesce("key", F.lit("none"))).alias("sk"), "_rows")
    dim = dim.checkpoint(eager=True)
    expected = sorted(
        (r.id, r.sk) for r in fact.join(dim, fact["key"].eqNullSafe(dim["_k"]), "left").collect()
    )
    for limit, fanout in ((0, 4), (0, 1024), (10_000, 4)):
        got = lookup(fact, dim, [("key", "_k")], ["sk"], how="left", weight_col="_rows",
                     rows=dim.count(), null_safe=True, max_broadcast=limit, hot_fanout=fanout)
        assert sorted((r.id, r.sk) for r in got.collect()) == expected


def test_split_plan_broadcasts_hot_keys_and_shuffles_the_rest(spark):
    keys = ["hot"] * 300 + [f"k{i % 150}" for i in range(600)]
    fact = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key string")
    dim = fact.groupBy("key").agg(F.count(F.lit(1)).alias("_rows")).select(
        F.col("key").alias("_k"), F.concat(F.lit("sk_"), "key").alias("sk"), "_rows"
    ).checkpoint(eager=True)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = lookup(fact, dim, [("key", "_k")], ["sk"], how="left", weight_col="_rows",
                     rows=dim.count(), max_broadcast=0, hot_fanout=4)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert got.count() == len(keys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan and "Union" in plan
