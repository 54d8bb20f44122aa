"""Partition layout, persistence, user functions and batch mapping."""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import functions as F

from keyflow.functions.udfs import map_in_batches, register_length, register_mean
from keyflow.operators.layout import coalesce_partitions, partition_profile, persisted, repartition_rows
from keyflow.sources.rows import table_from_range


def test_range_partitions_and_profile(spark):
    df = table_from_range(spark, 1, 20, 4)
    assert df.rdd.getNumPartitions() == 4
    profile = sorted(tuple(r)[1:] for r in partition_profile(df, "id").collect())
    assert profile == [(5, 1, 5), (5, 6, 10), (5, 11, 15), (5, 16, 20)]


def test_coalesce_never_adds_and_repartition_is_exact(spark):
    df = table_from_range(spark, 1, 20, 4)
    assert coalesce_partitions(df, 2).rdd.getNumPartitions() == 2
    assert coalesce_partitions(df, 9).rdd.getNumPartitions() == 4
    assert repartition_rows(table_from_range(spark, 1, 10, 2), 4).rdd.getNumPartitions() == 4
    keyed = repartition_rows(df.withColumn("k", F.col("id") % 3), 5, ["k"])
    assert keyed.rdd.getNumPartitions() == 5
    placed = keyed.withColumn("p", F.spark_partition_id())
    assert placed.groupBy("k").agg(F.countDistinct("p").alias("n")).agg(F.max("n")).first()[0] == 1
    union = table_from_range(spark, 1, 5, 2).unionByName(table_from_range(spark, 6, 10, 2))
    assert union.rdd.getNumPartitions() == 4 and union.count() == 10


def test_persisted_releases_the_storage(spark):
    df = table_from_range(spark, 1, 100, 2)
    with persisted(df, StorageLevel.DISK_ONLY) as kept:
        assert kept.storageLevel == StorageLevel.DISK_ONLY
        assert kept.count() == 100 and kept.agg(F.sum("id")).first()[0] == 5050
    assert not df.is_cached


def test_length_udf_counts_code_points_and_passes_nulls(spark):
    register_length(spark, "cp_len")
    # An emoji outside the basic plane counts one; a character with a variation selector two.
    df = spark.createDataFrame([("abc",), ("🙂",), ("❤️",), ("",), (None,), ("宽字",)], "s string")
    rows = spark.sql("SELECT s, cp_len(s) AS u, length(s) AS b FROM {df}", df=df).collect()
    assert [(r.u, r.b) for r in rows] == [(3, 3), (1, 1), (2, 2), (0, 0), (None, None), (2, 2)]


def test_mean_aggregate_merges_states_exactly(spark):
    register_mean(spark, "mean_of_states")
    states = spark.createDataFrame(
        [("a", Decimal("1.5"), 1), ("a", Decimal("2.0"), 2), ("b", None, 0)],
        "g string, s decimal(38,10), c long",
    )
    got = {r.g: r.m for r in spark.sql("SELECT g, mean_of_states(s, c) AS m FROM {t} GROUP BY g", t=states).collect()}
    assert got == {"a": 3.5 / 3, "b": None}


def test_map_in_batches_is_batch_size_independent(spark):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else float(i)) for i in range(1000)], "score_id long, score double")
    expected = sorted((i, None if i % 5 == 0 else 2.0 * i) for i in range(1000))
    for size in ("7", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        got = sorted(tuple(r) for r in map_in_batches(df.repartition(3)).collect())
        assert got == expected
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
