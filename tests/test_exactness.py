"""Cases that small, tidy inputs do not show: record order, extra columns, odd characters."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.functions.numbers import parse_int
from keyflow.operators.ranking import rank_within_groups
from keyflow.streaming.ledger import consume_with_ledger, consumed_positions


def test_ledger_counts_records_that_arrive_out_of_order(spark, tmp_path):
    log = str(tmp_path / "log")
    for offsets in ([0, 2, 4], [1, 3, 5], [5, 6]):
        rows = [("t", 0, offset) for offset in offsets]
        spark.createDataFrame(rows, "topic string, partition int, offset long").coalesce(1).write.mode("append").parquet(log)
    stream = (
        spark.readStream.schema("topic string, partition int, offset long").option("maxFilesPerTrigger", 1).parquet(log)
    )
    starts = spark.createDataFrame([("t", 0, 1)], "topic string, partition int, start long")
    ledger = str(tmp_path / "ledger")
    consume_with_ledger(stream, starts, "g", ledger, str(tmp_path / "checkpoint"))
    assert [tuple(row) for row in consumed_positions(spark, starts, "g", ledger).collect()] == [("g", "t", 0, 7, 6)]


def test_ranks_are_right_with_columns_beside_keys_and_order(spark):
    rows = spark.range(600_000).select("id", (F.xxhash64("id") % 3).alias("g"), F.xxhash64("id", F.lit(1)).alias("v"))
    rows = rows.withColumn("extra", F.col("id").cast("string"))
    ranked = rank_within_groups(rows, "g", [F.col("v").asc()], num_partitions=7)
    want = F.row_number().over(Window.partitionBy("g").orderBy("v"))
    assert ranked.withColumn("want", want).where("rank <> want").count() == 0


def test_integers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("512",), ("512\r",), ("512\n",)], "t string")
    assert [row[0] for row in rows.select(parse_int(F.col("t"))).collect()] == [512, None, None]
