"""Physical-plan properties of the jobs at sf0.01: pruning, pushdown, limits and broadcasts."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyflow.plans import access_log, roster


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_parquet_scan(spark, sf001):
    text = plan(access_log.scan_parquet_filtered(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,origin_access)]" in text


def test_top_clients_limit_before_the_shuffle(spark, sf001):
    text = plan(access_log.top_clients_per_day(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_reports_parse_once_without_python(spark, sf001):
    text = plan(access_log.daily_status_report(spark, sf001))
    assert "Generate inline" in text
    assert "Python" not in text
    # The split appears in one projection only (its size check and its value), never in a filter.
    assert sum("split(value" in line for line in text.splitlines()) == 1


def test_full_ranking_is_range_partitioned(spark, sf001):
    ranked = roster.province_height_rank(spark, sf001)
    assert "BroadcastHashJoin" in plan(ranked)
    place = F.struct(F.coalesce("province", F.lit("")).alias("province"), "rank")
    ranges = ranked.groupBy(F.spark_partition_id()).agg(F.min(place).alias("low"), F.max(place).alias("high"))
    ranges = sorted((tuple(row.low), tuple(row.high)) for row in ranges.collect())
    assert len(ranges) > 1
    assert all(before[1] < after[0] for before, after in zip(ranges, ranges[1:], strict=False))


def test_lookup_broadcasts_the_reduced_people(spark, sf001):
    assert "BroadcastHashJoin" in plan(roster.student_score_lookup(spark, sf001))
