"""Top-N variants, distributed ranking, top-k and sampling on rows built in the test."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.operators.ranking import (
    rank_within_groups,
    top_distinct_per_group,
    top_k,
    top_n_list,
    top_n_per_group,
)


def ties(spark):
    rows = [("c", 1, 9.0), ("c", 2, 9.0), ("c", 3, 8.0), ("c", 4, 7.0), ("d", 5, None), ("d", 6, 5.0)]
    return spark.createDataFrame(rows, "course string, id long, score double")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_three_kinds_of_top_n(spark):
    df = ties(spark).where(F.col("score").isNotNull())
    order = [F.col("score").desc(), F.col("id").asc()]
    top2 = top_n_per_group(df, "course", order, 2).where("course = 'c'")
    assert sorted(r.score for r in top2.collect()) == [9.0, 9.0]
    lists = {r.course: r.top for r in top_n_list(df, "course", order, "score", 3).collect()}
    assert lists == {"c": [9.0, 9.0, 8.0], "d": [5.0]}
    distinct = top_distinct_per_group(ties(spark), "course", "score", 3, "id").where("course = 'c'")
    assert [(r.rank, r.score, r.id) for r in distinct.orderBy("rank").collect()] == [(1, 9.0, 1), (2, 8.0, 3), (3, 7.0, 4)]


def test_top_n_limits_before_the_shuffle(spark):
    order = [F.col("score").desc(), F.col("id").asc()]
    assert "WindowGroupLimit" in plan_of(top_n_per_group(ties(spark), "course", order, 2))


def test_top_k_is_a_bounded_sort(spark):
    df = spark.range(1000).withColumn("v", (F.col("id") * 7919) % 1000)
    out = top_k(df, [F.col("v").asc(), F.col("id").asc()], 5)
    assert "TakeOrderedAndProject" in plan_of(out)
    assert [r.v for r in out.collect()] == [0, 1, 2, 3, 4]


def test_rank_within_groups_equals_row_number_for_any_partitioning(spark):
    # One hot group holding most rows, a null group, ties on the order column.
    rows = [("hot", i, float(i % 13)) for i in range(600)]
    rows += [("cold", i, float(i % 3)) for i in range(30)] + [(None, i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, id long, h double")
    order = [F.col("h").desc_nulls_last(), F.col("id").asc()]
    expected = sorted(
        (tuple(r) for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()),
        key=repr,
    )
    for n in (1, 4, 9):
        got = rank_within_groups(df, "g", order, num_partitions=n)
        assert sorted((tuple(r) for r in got.select("g", "id", "h", "rank").collect()), key=repr) == expected


def test_rank_within_groups_splits_a_hot_group_over_tasks(spark):
    df = spark.createDataFrame([("hot", i, float(i)) for i in range(400)], "g string, id long, h double")
    ranked = rank_within_groups(df, "g", [F.col("h").desc(), F.col("id").asc()], num_partitions=4)
    spread = ranked.select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, 401))


def test_rank_within_groups_without_broadcast(spark):
    rows = [("hot", i, float(i % 5)) for i in range(200)] + [(f"g{i}", i, 1.0) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, id long, h double")
    order = [F.col("h").desc(), F.col("id").asc()]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = rank_within_groups(df, "g", order, num_partitions=5, max_broadcast_rows=10)
        assert "BroadcastHashJoin" not in plan_of(ranked)
        expected = sorted(
            tuple(r) for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
        )
        assert sorted(tuple(r) for r in ranked.select("g", "id", "h", "rank").collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
