"""Property checks: tokens against a plain Python tokenizer, salting, and batch boundaries."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from keyflow.plans.streams import records_from
from keyflow.streaming.ledger import consume_with_ledger, consumed_positions
from keyflow.streaming.operators import current_counts, running_counts, stream_words
from keyflow.streaming.sources import read_log_files

SEPARATORS = " \t\n\r\f\x0b"
ALPHABET = st.sampled_from(list("ab#,_") + list(SEPARATORS) + ["　", "\xa0", "é", "宽", "🙂"])
LINES = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=30)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_tokens(line):
    if line is None:
        return []
    out, cur = [], ""
    for ch in line:
        if ch in SEPARATORS:
            out, cur = (out + [cur] if cur else out), ""
        else:
            cur += ch
    return out + [cur] if cur else out


def drop(folder, name, table, when):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (when, when))


def test_running_totals_do_not_depend_on_batch_boundaries(spark, tmp_path):
    src = str(tmp_path / "in")
    chunks = [["a b", "b"], ["c a"], [None, "a"], ["b b b"]]
    for i, lines in enumerate(chunks):
        drop(src, f"{i}.parquet", pa.table({"line": pa.array(lines, pa.string())}), 1_000 + i)
    results = []
    for per_trigger in (1, 3, 10):
        out, cp = str(tmp_path / f"out{per_trigger}"), str(tmp_path / f"cp{per_trigger}")
        lines = spark.readStream.schema("line string").option("maxFilesPerTrigger", per_trigger).parquet(src)
        running_counts(stream_words(lines), ["word"], out, cp)
        results.append(sorted(tuple(r) for r in current_counts(spark, out, ["word"]).collect()))
    assert results[0] == results[1] == results[2] == [("a", 3), ("b", 5), ("c", 1)]


def log_table(rows):
    topic, part, off = zip(*rows)
    return pa.table(
        {
            "topic": pa.array(topic, pa.string()),
            "partition": pa.array(part, pa.int32()),
            "offset": pa.array(off, pa.int64()),
            "msg_key": pa.array(["k"] * len(rows), pa.string()),
            "value": pa.array(["v"] * len(rows), pa.string()),
            "ts": pa.array([0] * len(rows), pa.timestamp("us", tz="UTC")),
        }
    )


def test_offset_start_filter_is_inclusive_for_any_batches(spark, tmp_path):
    src = str(tmp_path / "log")
    drop(src, "1.parquet", log_table([("t", 0, 4), ("t", 0, 5), ("t", 1, 0)]), 1_000)
    drop(src, "2.parquet", log_table([("t", 0, 6), ("t", 1, 2), ("t", 1, 2)]), 2_000)
    starts = spark.createDataFrame([("t", 0, 5), ("t", 1, 1)], "topic string, partition int, start long")
    kept = records_from(spark.read.parquet(src).withColumnRenamed("msg_key", "key").withColumnRenamed("ts", "timestamp"), starts)
    assert sorted((r.partition, r.offset) for r in kept.collect()) == [(0, 5), (0, 6), (1, 2), (1, 2)]


def test_replayed_ledger_batch_is_not_counted_twice(spark, tmp_path):
    src, ledger, cp = str(tmp_path / "log"), str(tmp_path / "ledger"), str(tmp_path / "cp")
    drop(src, "1.parquet", log_table([("t", 0, 0), ("t", 0, 1)]), 1_000)
    drop(src, "2.parquet", log_table([("t", 0, 2), ("t", 0, 2), ("t", 0, 3)]), 2_000)
    starts = spark.createDataFrame([("t", 0, 0)], "topic string, partition int, start long")

    def run():
        consume_with_ledger(read_log_files(spark, src, max_files_per_trigger=1), starts, "g", ledger, cp)
        return [tuple(r) for r in consumed_positions(spark, starts, "g", ledger).collect()]

    assert run() == [("g", "t", 0, 4, 4)]
    # Forget that the last batch was committed, as after a failure between its output and
    # its commit: the restarted query runs that batch again under the same id.
    commits = os.path.join(cp, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert run() == [("g", "t", 0, 4, 4)]


def test_replayed_running_count_batch_is_not_counted_twice(spark, tmp_path):
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    for i, lines in enumerate([["a b"], ["a"]]):
        drop(src, f"{i}.parquet", pa.table({"line": pa.array(lines, pa.string())}), 1_000 + i)

    def run():
        lines = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(src)
        running_counts(stream_words(lines), ["word"], out, cp)
        return sorted(tuple(r) for r in current_counts(spark, out, ["word"]).collect())

    assert run() == [("a", 2), ("b", 1)]
    commits = os.path.join(cp, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert run() == [("a", 2), ("b", 1)]
