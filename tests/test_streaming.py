"""Streaming operators on small files dropped into folders by the test."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.plans.streams import word_counts_per_file
from keyflow.streaming.ledger import consume_with_ledger, consumed_positions
from keyflow.streaming.operators import (
    current_counts,
    current_window_counts,
    running_counts,
    stream_words,
    windowed_counts,
)
from keyflow.streaming.sources import kafka_options, read_log_files, starting_offsets_json

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def drop_lines(folder, name, lines, when):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.table({"line": pa.array(lines, pa.string())}), path)
    os.utime(path, (when, when))


def line_stream(spark, folder):
    return spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(folder)


def totals(spark, out, mode):
    return {r.word: r["count"] for r in current_counts(spark, out, ["word"], mode).collect()}


@pytest.mark.parametrize("mode", ["complete", "update"])
def test_running_totals_survive_a_restart(spark, tmp_path, mode):
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    drop_lines(src, "1.parquet", ["a b"], 1_000)
    drop_lines(src, "2.parquet", ["a"], 2_000)
    running_counts(stream_words(line_stream(spark, src)), ["word"], out, cp, mode)
    assert totals(spark, out, mode) == {"a": 2, "b": 1}
    drop_lines(src, "3.parquet", ["c"], 3_000)
    drop_lines(src, "4.parquet", ["a c", None, "  "], 4_000)
    running_counts(stream_words(line_stream(spark, src)), ["word"], out, cp, mode)
    assert totals(spark, out, mode) == {"a": 3, "b": 1, "c": 2}
    running_counts(stream_words(line_stream(spark, src)), ["word"], out, cp, mode)
    assert totals(spark, out, mode) == {"a": 3, "b": 1, "c": 2}


def test_per_file_counts_carry_nothing_over(spark, tmp_path):
    src = str(tmp_path / "in")
    for i, lines in enumerate([["a b", "a"], ["a"], ["", None]]):
        folder = os.path.join(src, f"path=f{i}")
        drop_lines(folder, "part.parquet", lines, 1_000 + i)
    stream = spark.readStream.schema("line string, path string").option("maxFilesPerTrigger", 1).parquet(src)
    got = word_counts_per_file(stream, str(tmp_path / "out"), str(tmp_path / "cp"))
    assert sorted(tuple(r) for r in got.collect()) == [("f0", "a", 2), ("f0", "b", 1), ("f1", "a", 1)]


@pytest.mark.parametrize("per_trigger", [1, 2, 6])
def test_sliding_window_counts_follow_the_fixture(spark, tmp_path, per_trigger):
    src = str(tmp_path / "in")
    events = [(1, "a"), (1, "b"), (3, "a"), (5, "c"), (7, "a"), (7, "c")]
    for i, (sec, key) in enumerate(events):
        path = os.path.join(src, f"{i}.parquet")
        os.makedirs(src, exist_ok=True)
        table = pa.table({"ip": [key], "ts": pa.array([EPOCH + dt.timedelta(seconds=sec)], pa.timestamp("us", tz="UTC"))})
        pq.write_table(table, path)
        os.utime(path, (1_000 + i, 1_000 + i))
    stream = spark.readStream.schema("ip string, ts timestamp").option("maxFilesPerTrigger", per_trigger).parquet(src)
    windowed_counts(stream, "ts", "ip", 6, 4, str(tmp_path / "out"), str(tmp_path / "cp"))
    got = current_window_counts(spark, str(tmp_path / "out"), "ip")
    base = int(EPOCH.timestamp())
    rows = {
        (int(r.window_end.timestamp()) - base, r.ip): r["count"]
        for r in got.collect()
        if (int(r.window_end.timestamp()) - base) in (4, 8)
    }
    assert rows == {(4, "a"): 2, (4, "b"): 1, (8, "a"): 2, (8, "c"): 2}
    assert all(int((r.window_end - r.window_start).total_seconds()) == 6 for r in got.collect())


def test_gapped_windows_keep_the_last_length_of_each_slide(spark, tmp_path):
    src = str(tmp_path / "in")
    os.makedirs(src, exist_ok=True)
    stamps = [EPOCH + dt.timedelta(seconds=s) for s in (1, 3, 3.5, 5, 7, 8)]
    table = pa.table({"ip": ["a"] * len(stamps), "ts": pa.array(stamps, pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, os.path.join(src, "0.parquet"))
    stream = spark.readStream.schema("ip string, ts timestamp").parquet(src)
    windowed_counts(stream, "ts", "ip", 2, 4, str(tmp_path / "out"), str(tmp_path / "cp"))
    got = current_window_counts(spark, str(tmp_path / "out"), "ip")
    base = int(EPOCH.timestamp())
    rows = sorted(
        (int(r.window_start.timestamp()) - base, int(r.window_end.timestamp()) - base, r["count"])
        for r in got.collect()
    )
    assert rows == [(2, 4, 2), (6, 8, 1)]


def drop_log(folder, name, rows, when):
    os.makedirs(folder, exist_ok=True)
    topic, part, off = zip(*rows)
    table = pa.table(
        {
            "topic": pa.array(topic, pa.string()),
            "partition": pa.array(part, pa.int32()),
            "offset": pa.array(off, pa.int64()),
            "msg_key": pa.array([None] * len(rows), pa.string()),
            "value": pa.array(["x"] * len(rows), pa.string()),
            "ts": pa.array([EPOCH] * len(rows), pa.timestamp("us", tz="UTC")),
        }
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (when, when))


def test_ledger_resume_counts_each_record_once(spark, tmp_path):
    log, ledger, cp = str(tmp_path / "log"), str(tmp_path / "ledger"), str(tmp_path / "cp")
    starts = spark.createDataFrame([("t", 0, 10), ("t", 1, 0), ("t", 2, 5)], "topic string, partition int, start long")
    drop_log(log, "1.parquet", [("t", 0, 9), ("t", 0, 10), ("t", 0, 11), ("t", 1, 0), ("t", 1, 0)], 1_000)

    def run():
        stream = read_log_files(spark, log, max_files_per_trigger=1)
        consume_with_ledger(stream, starts, "g", ledger, cp)
        return sorted(tuple(r) for r in consumed_positions(spark, starts, "g", ledger).collect())

    assert run() == [("g", "t", 0, 12, 2), ("g", "t", 1, 1, 1), ("g", "t", 2, 5, 0)]
    # A later file redelivers offset 11 and adds new ones.
    drop_log(log, "2.parquet", [("t", 0, 11), ("t", 0, 12), ("t", 1, 1)], 2_000)
    assert run() == [("g", "t", 0, 13, 3), ("g", "t", 1, 2, 2), ("g", "t", 2, 5, 0)]
    assert run() == [("g", "t", 0, 13, 3), ("g", "t", 1, 2, 2), ("g", "t", 2, 5, 0)]


def test_kafka_options():
    opts = kafka_options("broker:9092", topics=["edge_access", "origin_access"])
    assert opts["subscribe"] == "edge_access,origin_access" and opts["startingOffsets"] == "earliest"
    starts = {("edge_access", 0): 15, ("edge_access", 1): -2}
    assert starting_offsets_json(starts) == '{"edge_access": {"0": 15, "1": -2}}'
    assert kafka_options("b", pattern="edge_.*", max_offsets_per_trigger=60)["maxOffsetsPerTrigger"] == "60"
    assert kafka_options("b", assign={"t": [0, 2]})["assign"] == '{"t": [0, 2]}'
    with pytest.raises(ValueError):
        kafka_options("b", topics=["t"], pattern="x")


def test_watermark_bounds_windows_and_drops_very_late_records(spark, tmp_path):
    src = str(tmp_path / "in")
    os.makedirs(src, exist_ok=True)
    for i, secs in enumerate([[100, 101], [200], [1]]):
        stamps = [EPOCH + dt.timedelta(seconds=s) for s in secs]
        table = pa.table({"ip": ["a"] * len(stamps), "ts": pa.array(stamps, pa.timestamp("us", tz="UTC"))})
        path = os.path.join(src, f"{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000 + i, 1_000 + i))
    stream = spark.readStream.schema("ip string, ts timestamp").option("maxFilesPerTrigger", 1).parquet(src)
    windowed_counts(stream, "ts", "ip", 6, 4, str(tmp_path / "out"), str(tmp_path / "cp"), watermark="10 seconds")
    got = current_window_counts(spark, str(tmp_path / "out"), "ip")
    base = int(EPOCH.timestamp())
    ends = {int(r.window_end.timestamp()) - base for r in got.collect()}
    # t=100 and t=101 lie only in [98, 104), t=200 only in [198, 204); the record at t=1
    # arrives after the watermark passed 190 s and its window is gone.
    assert ends == {104, 204}


def test_read_kafka_needs_the_connector(spark):
    from keyflow.streaming.sources import read_kafka

    with pytest.raises(Exception, match="(?i)kafka"):
        read_kafka(spark, kafka_options("localhost:9", topics=["edge_access"]))


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_blocklist_filter_does_not_depend_on_batches(spark, tmp_path, per_trigger):
    from keyflow.operators.joins import active_entries
    from keyflow.plans.streams import split_lines_batch, split_output
    from keyflow.streaming.operators import per_batch

    # Made-up access lines from documentation address ranges.
    values = [["203.0.113.1##a", "203.0.113.2##b"], ["no separator", None], ["203.0.113.1##c", " 203.0.113.1##d"]]
    src = str(tmp_path / "log")
    offset = 0
    for i, vals in enumerate(values):
        n = len(vals)
        table = pa.table(
            {
                "topic": ["t"] * n,
                "partition": pa.array([0] * n, pa.int32()),
                "offset": pa.array(range(offset, offset + n), pa.int64()),
                "msg_key": pa.array([None] * n, pa.string()),
                "value": pa.array(vals, pa.string()),
                "ts": pa.array([EPOCH] * n, pa.timestamp("us", tz="UTC")),
            }
        )
        offset += n
        os.makedirs(src, exist_ok=True)
        pq.write_table(table, os.path.join(src, f"{i}.parquet"))
        os.utime(os.path.join(src, f"{i}.parquet"), (1_000 + i, 1_000 + i))
    blocklist = spark.createDataFrame([("203.0.113.1", 1), ("203.0.113.1", 0), ("203.0.113.2", 0)], "ip string, flag int")
    blocked = active_entries(blocklist).withColumnRenamed("ip", "_blocked")
    out = str(tmp_path / "out")
    stream = read_log_files(spark, src, max_files_per_trigger=per_trigger)
    per_batch(stream, lambda b, i: split_lines_batch(b, out, i, blocked), str(tmp_path / "cp"))
    kept = sorted((r.offset, r.ip, r.info) for r in split_output(spark, out, "records").collect())
    assert kept == [(1, "203.0.113.2", "b"), (5, " 203.0.113.1", "d")]
    quarantined = sorted(r.offset for r in split_output(spark, out, "quarantine").collect())
    assert quarantined == [2, 3]


def test_events_on_window_edges(spark, tmp_path):
    src = str(tmp_path / "in")
    os.makedirs(src, exist_ok=True)
    stamps = [EPOCH + dt.timedelta(seconds=s) for s in (2, 4)]
    table = pa.table({"ip": ["e", "f"], "ts": pa.array(stamps, pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, os.path.join(src, "0.parquet"))
    stream = spark.readStream.schema("ip string, ts timestamp").parquet(src)
    windowed_counts(stream, "ts", "ip", 6, 4, str(tmp_path / "out"), str(tmp_path / "cp"))
    base = int(EPOCH.timestamp())
    got = sorted(
        (r.ip, int(r.window_start.timestamp()) - base, int(r.window_end.timestamp()) - base)
        for r in current_window_counts(spark, str(tmp_path / "out"), "ip").collect()
    )
    # t=2 s is in the second half of its 4-s step: two windows; t=4 s starts a step: one.
    assert got == [("e", -2, 4), ("e", 2, 8), ("f", 2, 8)]


def test_custom_state_totals_survive_a_restart(spark, tmp_path):
    from keyflow.streaming.operators import current_state_totals, running_totals_with_state

    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    drop_lines(src, "1.parquet", ["a b", "a"], 1_000)

    def run():
        words = stream_words(line_stream(spark, src)).withColumn("one", F.lit(1))
        running_totals_with_state(words, "word", "one", out, cp)
        return sorted(tuple(r) for r in current_state_totals(spark, out).collect())

    assert run() == [("a", 2), ("b", 1)]
    drop_lines(src, "2.parquet", ["b c", None], 2_000)
    assert run() == [("a", 2), ("b", 2), ("c", 1)]


def test_watched_folder_reads_each_file_once_across_restarts(spark, tmp_path):
    from keyflow.streaming.operators import to_files
    from keyflow.streaming.sources import watch_folder

    landing, out, cp = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "cp")
    landing.mkdir()
    (landing / "a.txt").write_text("one\r\ntwo\n\n#three\n", encoding="utf-8")

    def run():
        to_files(watch_folder(spark, str(landing)).select("file_path", "line"), out, cp)
        return sorted((r.file_path.rsplit("/", 1)[-1], r.line) for r in spark.read.parquet(out).collect())

    first = run()
    assert first == [("a.txt", ""), ("a.txt", "#three"), ("a.txt", "one"), ("a.txt", "two")]
    assert run() == first
    (landing / "b.txt").write_text("four\n", encoding="utf-8")
    assert run() == sorted(first + [("b.txt", "four")])


def test_many_small_files_are_streamed_in_few_tasks(spark, tmp_path):
    from keyflow.streaming.operators import to_files
    from keyflow.streaming.sources import many_small_files, watch_folder

    cores = spark.sparkContext.defaultParallelism
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    number = 32 * 5 * cores
    for at in range(number):
        (landing / f"{at}.txt").write_text(f"{at}\n", encoding="utf-8")
    before = dict(spark.conf.getAll)
    with many_small_files(spark):
        to_files(watch_folder(spark, str(landing)).select("line"), out, str(tmp_path / "cp"))
    assert dict(spark.conf.getAll) == before
    written = spark.read.parquet(out)
    assert sorted(int(row.line) for row in written.collect()) == list(range(number))
    assert len(written.inputFiles()) <= 2 * cores
