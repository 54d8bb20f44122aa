"""Laws and statistical bounds of the jobs whose exact rows are left open, at sf0.01."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from keyflow.plans import access_log, roster, streams
from oracle import duckdb_rows

POSITION = ["topic", "partition", "offset"]


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_limit_rows_is_a_sub_multiset(spark, sf001):
    rows = multiset(access_log.limit_rows(spark, sf001))
    table = multiset(spark.read.parquet(f"{sf001}/log_records.parquet"))
    assert sum(rows.values()) == 20
    assert all(table[r] >= n for r, n in rows.items())


def test_sample_bernoulli_bounds_per_topic(spark, sf001):
    table = spark.read.parquet(f"{sf001}/log_records.parquet")
    sample = access_log.sample_bernoulli(spark, sf001)
    assert sample.columns == table.columns
    p = 0.01
    sizes = {r.topic: r["count"] for r in table.groupBy("topic").count().collect()}
    got = {r.topic: r["count"] for r in sample.groupBy("topic").count().collect()}
    for topic, n in sizes.items():
        assert abs(got.get(topic, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    again = access_log.sample_bernoulli(spark, sf001)
    assert multiset(sample) == multiset(again)


def test_sample_with_replacement_bounds(spark, sf001):
    n = spark.read.parquet(f"{sf001}/log_records.parquet").count()
    sample = access_log.sample_with_replacement(spark, sf001)
    p = 0.01
    assert abs(sample.count() - n * p) <= 4 * math.sqrt(n * p) + 1
    distinct = sample.select(*POSITION).distinct().count()
    assert abs(distinct - n * (1 - math.exp(-p))) <= 4 * math.sqrt(n * p) + 1


def test_sample_fixed_size(spark, sf001):
    rows = multiset(access_log.sample_fixed_size(spark, sf001))
    table = multiset(spark.read.parquet(f"{sf001}/log_records.parquet"))
    assert sum(rows.values()) == 10 and all(table[r] >= n for r, n in rows.items())


def test_hot_key_detection_against_exact_counts(spark, sf001):
    _, counts = duckdb_rows(sf001, "SELECT msg_key, count(*) FROM log_records WHERE msg_key IS NOT NULL GROUP BY 1")
    m = sum(c for _, c in counts)
    found = {r.msg_key: r.est_records for r in access_log.hot_key_detection(spark, sf001).collect()}
    p, s = 0.05, 0.05
    for key, c in counts:
        if c / m >= 1.6 * s and c * p >= 50:
            assert key in found
        if c / m <= 0.4 * s and m * p >= 1000:
            assert key not in found
        if key in found:
            assert abs(found[key] - c) <= 4 * math.sqrt(c * (1 - p) / p) + 1 / p


def test_layout_jobs_keep_every_row(spark, sf001):
    table = spark.read.parquet(f"{sf001}/log_records.parquet")
    assert access_log.repartition_rows(spark, sf001).rdd.getNumPartitions() == 8
    merged = access_log.coalesce_partitions(spark, sf001)
    assert merged.rdd.getNumPartitions() == min(2, table.rdd.getNumPartitions())
    profile = access_log.partition_profile(spark, sf001)
    assert profile.agg(F.sum("rows")).first()[0] == table.count()


def test_student_lookup_laws(spark, sf001):
    out = roster.student_score_lookup(spark, sf001)
    scores = spark.read.parquet(f"{sf001}/scores.parquet")
    people = spark.read.parquet(f"{sf001}/people.parquet")
    assert out.count() == scores.count()
    known = {r.id for r in people.select("id").distinct().collect()}
    joined = out.join(scores.select("score_id", "sid").distinct(), "score_id")
    for r in joined.select("sid", "student_id").distinct().collect():
        assert (r.student_id == -1) == (r.sid not in known)
        assert r.student_id in (-1, r.sid)
    per_id = out.where("student_id <> -1").groupBy("student_id").agg(
        F.countDistinct(F.struct("name", "province")).alias("n")
    )
    assert per_id.agg(F.max("n")).first()[0] == 1


def test_persist_reuse_summary(spark, sf001):
    out = roster.persist_reuse(spark, sf001)
    assert out.agg(F.sum("results")).first()[0] == spark.read.parquet(f"{sf001}/scores.parquet").count()


def test_batch_record_counts_cover_the_log(spark, sf001):
    out = streams.stream_batch_record_counts(spark, sf001)
    assert out.agg(F.sum("records")).first()[0] == spark.read.parquet(f"{sf001}/log_records.parquet").count()


def test_sorted_jobs_are_totally_ordered(spark, sf001):
    rows = roster.people_sort_height(spark, sf001).collect()
    keys = [(-(r.height if r.height is not None else -1e9), r.height is None, r.id) for r in rows]
    assert [(k[1], k[0], k[2]) for k in keys] == sorted((k[1], k[0], k[2]) for k in keys)
    rows = roster.people_sort_age_height(spark, sf001).collect()
    order = [(r.age is None, r.age or 0, r.height is None, r.height or 0, r.id) for r in rows]
    assert order == sorted(order)
    short = roster.shortest_people(spark, sf001).collect()
    assert [(r.height, r.id) for r in short] == sorted((r.height, r.id) for r in short)


def test_global_view_serves_other_sessions(spark, sf001):
    local = sorted(tuple(r) for r in roster.sql_over_view(spark, sf001).collect())
    shared = sorted(tuple(r) for r in roster.sql_over_view(spark, sf001, "exam_results_g", global_view=True).collect())
    other = spark.newSession().sql("SELECT count(*) FROM global_temp.exam_results_g").first()[0]
    assert local == shared
    assert other == spark.read.parquet(f"{sf001}/scores.parquet").count()
