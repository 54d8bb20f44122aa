"""Jobs over arriving log files: restarts, replayed batches, other batch splits and bounded state.

All log records and words are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from keyflow.operators.offsets import offset_gaps, offset_words
from keyflow.operators.visits import gap_sessions, running_sum
from keyflow.plans.arrivals import ARCHIVE, count_ranges
from keyflow.session import fresh_dir
from keyflow.streaming import archive
from keyflow.streaming.operators import current_expiring_totals, current_window_counts, expiring_totals, windowed_counts
from keyflow.streaming.sources import read_table_stream

ARRIVALS = "file_no long, topic string, partition int, offset long, msg_key string, value string, ts timestamp"
START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def deliveries(files=8, seed=1):
    """Files with late and repeated records; a later delivery of a position has another value."""
    draw, rows = random.Random(seed), []
    for file_no in range(files):
        for _ in range(60):
            offset = max(0, file_no * 40 + draw.randint(-90, 40)) * draw.choice((1, 1, 1, 70_000_000))
            rows.append((file_no, draw.choice("ab"), draw.randint(0, 1), offset, None, f"in file {file_no}", START))
    return rows + rows[:50]


def first_of(rows):
    found = {}
    for row in sorted(rows, key=lambda row: row[0]):
        found.setdefault(row[1:4], (row[0], row[5]))
    return found


def stored(spark, out):
    rows = archive.read_archive(spark, out, ARCHIVE.replace("first_file", "file_no")).collect()
    found = {(row.topic, row.partition, row.offset): (row.file_no, row.value) for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("size", [1, 3, 8])
def test_archive_does_not_depend_on_batches_or_replays(spark, size):
    rows, out = deliveries(), fresh_dir(spark, "test-archive")
    for batch_id, first in enumerate(range(0, 8, size)):
        batch = spark.createDataFrame([row for row in rows if first <= row[0] < first + size], ARRIVALS)
        for _ in range(1 + batch_id % 2):  # every second batch is replayed
            archive.archive_batch(batch, batch_id, out, "file_no")
    assert stored(spark, out) == first_of(rows)


def test_archive_goes_on_after_a_stop(spark):
    rows, folder, out = deliveries(), fresh_dir(spark, "test-files"), fresh_dir(spark, "test-archive")
    for files in (range(0, 3), range(3, 8)):
        for file_no in files:
            spark.createDataFrame([row for row in rows if row[0] == file_no], ARRIVALS).coalesce(1).write.mode("append").parquet(folder)
        archive.archive_stream(read_table_stream(spark, folder, 1), out, f"{out}/checkpoint")
    assert stored(spark, out) == first_of(rows)


def test_gaps_of_any_length(spark):
    offsets = {"a": [5, 6, 6, 9, 63, 64, 65, 130, 3_000_000, 10**12], "b": [7], "c": list(range(200, 500))}
    rows = spark.createDataFrame([(key, offset) for key, some in offsets.items() for offset in some], "k string, offset long")
    found = sorted(tuple(row) for row in offset_gaps(offset_words(rows, ["k"]), ["k"]).collect())
    some = sorted(set(offsets["a"]))
    assert found == [("a", low + 1, high, high - low - 1) for low, high in zip(some, some[1:]) if high > low + 1]


def test_replay_repeats_only_the_batch_that_failed(spark):
    log = spark.createDataFrame([("t", part, offset) for part in (0, 1) for offset in range(100, 160) if offset % 7], "topic string, partition int, offset long")
    bounds = {("t", 0): (100, 160), ("t", 1): (130, 160)}
    out, seen = fresh_dir(spark, "test-replay"), []

    class Stopped(Exception):
        pass

    from keyflow.streaming.replay import replay

    def job(records, batch_id):
        ranges = {tuple(row) for row in records.select("partition", "from_offset", "until_offset").distinct().collect()}
        assert all(until - low <= 25 for _, low, until in ranges)
        seen.append((batch_id, sorted(ranges)))
        if len(seen) == 2:
            raise Stopped("made to fail")

    with pytest.raises(Exception, match="made to fail"):
        replay(log, bounds, 25, job, f"{out}/checkpoint")
    replay(log, bounds, 25, job, f"{out}/checkpoint")
    assert seen == [(0, [(0, 100, 125), (1, 130, 155)]), *[(1, [(0, 125, 150), (1, 155, 160)])] * 2, (2, [(0, 150, 160)])]
    counts = count_ranges(log, bounds, 25, fresh_dir(spark, "test-replay"))
    assert counts.agg(F.sum("records")).first()[0] == log.where("offset >= 130 or partition = 0").count()


def test_replay_runs_batches_side_by_side_within_the_limit(spark):
    from keyflow.streaming.replay import replay

    # Offsets in no order, each twice.
    log = spark.range(600).selectExpr("'t' as topic", "cast(id % 2 as int) as partition", "id * 7 % 300 + 50 as offset")
    bounds, out, done, failing = {("t", 0): (50, 350), ("t", 1): (200, 350)}, fresh_dir(spark, "test-replay"), {}, [7]

    def job(records, batch_id):
        if batch_id in failing:
            failing.clear()
            raise ValueError("made to fail")
        rows = [tuple(row) for row in records.collect()]
        assert all(low <= offset < until <= low + 20 for _, _, offset, low, until in rows)
        assert len({row[1:2] + row[3:] for row in rows}) <= 2  # one range per partition
        assert batch_id not in done
        done[batch_id] = rows

    with pytest.raises(Exception, match="made to fail"):
        replay(log, bounds, 20, job, f"{out}/checkpoint", at_once=6)
    replay(log, bounds, 20, job, f"{out}/checkpoint", at_once=6)
    wanted = [tuple(row) for row in log.where("partition = 0 or offset >= 200").collect()]
    assert sorted(done) == list(range(15)) and sorted(row[:3] for rows in done.values() for row in rows) == sorted(wanted)


def test_replay_takes_whole_ranges_as_they_were_filed(spark):
    from keyflow.streaming.replay import replay

    # Records without a topic or an offset, repeated ones, and no record at all from 140 to 199.
    rows = [("t", 0, at, "x") for at in [*range(100, 140), *range(200, 260)] * 2] + [(None, 0, 120, "x"), ("t", 0, None, None), ("u", 0, 5, None)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    checkpoint, plans, found = f"{fresh_dir(spark, 'test-replay')}/checkpoint", [], []

    def job(records, batch_id):
        plans.append(records._jdf.queryExecution().executedPlan().toString())
        found.append([tuple(row) for row in records.collect()])

    replay(log, {("t", 0): (100, 230), ("u", 0): (0, 6)}, 20, job, checkpoint)
    assert len(plans) == 7 and not any("Join" in plan for plan in plans)
    assert [len(some) for some in found] == [41, 40, 0, 0, 0, 40, 20]
    # The log has grown: the next range begins where the last one ended, so it lies across two folders.
    replay(log, {("t", 0): (100, 260), ("u", 0): (0, 6)}, 20, job, checkpoint)
    assert [{row[4:] for row in some} for some in found[7:]] == [{(230, 250)}, {(250, 260)}]
    wanted = [row[:4] for row in rows if row[0] and row[2]]
    assert sorted(map(str, (row[:4] for some in found for row in some))) == sorted(map(str, wanted))


def test_visits_end_after_a_pause(spark):
    minutes = {"a": [0, 30, 60, 91, 92], "b": [10, 5000], "": [29, 31]}
    rows = spark.createDataFrame([(ip, START + timedelta(minutes=at), 10) for ip, some in minutes.items() for at in some], "ip string, at timestamp, bytes long")
    found = gap_sessions(rows, ["ip"], "at", 1800, {"n": F.count(F.lit(1)), "bytes": F.sum("bytes")})
    start = (F.unix_seconds("session_start") - int(START.timestamp())) / 60
    assert sorted(tuple(row) for row in found.select("ip", start.cast("int"), "n", "bytes").collect()) == [
        ("", 29, 2, 20), ("a", 0, 3, 30), ("a", 91, 2, 20), ("b", 10, 1, 10), ("b", 5000, 1, 10),
    ]


def test_running_sums_equal_a_window(spark):
    rows = spark.range(3000).select((F.col("id") % 7 % 2).alias("k"), F.col("id").alias("at"), (F.col("id") * 37 % 11).alias("v"))
    rows = rows.withColumn("k", F.when(F.col("k") == 1, 1))  # null keys form a group too
    summed = running_sum(rows, ["k"], F.floor(F.col("at") / 50), [F.col("at")], F.col("v"), "total")
    plain = rows.selectExpr("*", "sum(v) over (partition by k order by at) as total")
    assert summed.exceptAll(plain).count() == 0 and summed.count() == 3000


def in_files(spark, batches, schema):
    folder = fresh_dir(spark, "test-files")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return read_table_stream(spark, folder, 1)


def test_closed_windows_leave_the_state(spark):
    def at(*seconds):
        return [("x", START + timedelta(seconds=second)) for second in seconds]

    stream = in_files(spark, [at(1, 2), at(10_000), at(9_999), at(10_001), at(1)], "ip string, ts timestamp")
    out = fresh_dir(spark, "test-windows")
    query = windowed_counts(stream, "ts", "ip", 6, 4, f"{out}/counts", f"{out}/checkpoint", watermark="1 hour")
    states = [progress.stateOperators[0] for progress in query.recentProgress if progress.stateOperators]
    assert sum(state.numRowsRemoved for state in states) > 0 and sum(state.numRowsDroppedByWatermark for state in states) > 0
    assert states[-1].numRowsTotal < 6
    counts = current_window_counts(spark, f"{out}/counts", "ip")
    late, rest = F.col("window_end") < START + timedelta(hours=1), F.sum("count")
    assert counts.where(late).agg(rest).first()[0] == 3  # without the record that came too late
    assert counts.where(~late).agg(rest).first()[0] == 4  # with the windows still open


def test_idle_words_are_forgotten_and_start_again(spark):
    def at(hour, *words):
        return [(word, START + timedelta(hours=hour)) for word in words]

    batches = [at(0, "old", "back", "kept"), at(10, "kept"), at(20, "kept"), at(30, "kept"), at(40, "back", "back", "kept")]
    out = fresh_dir(spark, "test-idle")
    stream = in_files(spark, batches, "key string, time timestamp")
    expiring_totals(stream, 12 * 3600, f"{out}/totals", f"{out}/checkpoint")
    states = [{row.key: row["count"] for row in current_expiring_totals(spark, f"{out}/totals", before).collect()} for before in (1, 2, 3, 4, None)]
    assert states == [{"old": 1, "back": 1, "kept": 1}, {"old": 1, "back": 1, "kept": 2}, {"kept": 3}, {"kept": 4}, {"back": 2, "kept": 5}]
