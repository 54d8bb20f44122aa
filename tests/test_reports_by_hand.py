"""Reports on a small log whose results are worked out by hand, and jobs on empty tables.

Addresses, times and lines are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.plans import access_log, roster, streams
from keyflow.sources.files import read_csv_with_header

LOG = "topic string, partition int, offset long, msg_key string, value string, ts timestamp"
# Position, key, line and arrival time. The first record comes twice.
RECORDS = [
    (0, 0, "a", "1.1.1.1##2024-05-01 10:00:00##GET /a##200##10", "2024-05-01 10:00:01"),
    (0, 0, "a", "1.1.1.1##2024-05-01 10:00:00##GET /a##200##10", "2024-05-01 10:00:01"),
    (0, 1, "a", " 1.1.1.1 ##2024-05-01 10:30:00##GET /b##200##-", "2024-05-01 10:30:05"),
    (0, 2, "b", "2.2.2.2##2024-05-01 11:00:00##GET /c##404##7", "2024-05-01 10:59:59"),
    (1, 0, "b", "2.2.2.2##2024-05-02 00:00:00##GET /d##200##5", "2024-05-02 00:00:00.5"),
    (1, 1, None, "broken", "2024-05-02 00:00:01"),
    (1, 2, "c", None, "2024-05-02 00:00:02"),
    (1, 3, "c", "3.3.3.3##2024-13-02 00:00:00##GET /e##200##5", "2024-05-02 00:00:03"),
    (1, 4, "c", "3.3.3.3##2024-05-02 00:00:00##GET /e##200##5\r", "2024-05-02 00:00:03"),
]


def write_log(spark, folder, records, files=1):
    rows = spark.createDataFrame([("log", *record) for record in records], LOG.replace("ts timestamp", "ts string"))
    rows.withColumn("ts", F.to_timestamp("ts")).repartition(files).write.parquet(f"{folder}/log_records.parquet")


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    write_log(spark, folder, RECORDS, files=4)
    blocked = [("2.2.2.2", 1), ("9.9.9.9", 1), ("1.1.1.1", 0)]
    spark.createDataFrame(blocked, "ip string, flag int").write.parquet(f"{folder}/blocklist.parquet")
    return folder


def texts(table):
    """All rows in order, with every value as text."""
    return sorted(tuple(row) for row in table.select([F.col(name).cast("string") for name in table.columns]).collect())


def test_requests_per_day_and_status(spark, log):
    assert texts(access_log.daily_status_report(spark, log)) == [
        ("2024-05-01", "200", "2", "10"), ("2024-05-01", "404", "1", "7"), ("2024-05-02", "200", "1", "5"),
    ]


def test_best_clients_of_each_day(spark, log):
    assert texts(access_log.top_clients_per_day(spark, log)) == [
        ("2024-05-01", "1", "1.1.1.1", "2"), ("2024-05-01", "2", "2.2.2.2", "1"), ("2024-05-02", "1", "2.2.2.2", "1"),
    ]


def test_delays_of_each_hour(spark, log):
    assert texts(access_log.hourly_delay_profile(spark, log)) == [
        ("2024-05-01 10:00:00", "2", "5", "1"), ("2024-05-01 11:00:00", "1", "-1", "-1"), ("2024-05-02 00:00:00", "1", "0", "0"),
    ]


def test_traffic_of_blocked_addresses(spark, log):
    assert texts(access_log.blocked_traffic_summary(spark, log)) == [("2.2.2.2", "2"), ("9.9.9.9", "0")]


def test_valid_lines_are_typed_and_others_kept_raw(spark, log, tmp_path):
    table = access_log.ingest_access_log(access_log.log_records(spark, log), str(tmp_path / "out"))
    valid = table.where("outcome = 'valid'").select("partition", "offset", "ip", "event_time", "request", "bytes", "value")
    assert texts(valid.na.fill({"bytes": -1, "value": "none"})) == [
        ("0", "0", "1.1.1.1", "2024-05-01 10:00:00", "GET /a", "10", "none"),
        ("0", "1", "1.1.1.1", "2024-05-01 10:30:00", "GET /b", "-1", "none"),
        ("0", "2", "2.2.2.2", "2024-05-01 11:00:00", "GET /c", "7", "none"),
        ("1", "0", "2.2.2.2", "2024-05-02 00:00:00", "GET /d", "5", "none"),
    ]
    others = table.where("outcome = 'quarantine'").select("offset", F.coalesce("value", F.lit("none")))
    assert texts(others) == [("1", "broken"), ("2", "none"), ("3", RECORDS[7][3]), ("4", RECORDS[8][3])]


def test_windows_add_up_over_batches(spark, tmp_path, monkeypatch):
    write_log(spark, str(tmp_path), RECORDS, files=4)
    at_once = texts(streams.stream_window_ip_counts(spark, str(tmp_path)))
    monkeypatch.setattr(streams.log_stream, "__defaults__", (1,))
    assert texts(streams.stream_window_ip_counts(spark, str(tmp_path))) == at_once
    # 10:00:01 lies in the windows that end at 10:00:04 only; the record came twice.
    assert ("2024-05-01 09:59:58", "2024-05-01 10:00:04", "a", "2") in at_once


@pytest.mark.parametrize(
    "job",
    [
        access_log.access_log_ingest, access_log.daily_status_report, streams.stream_log_decode, streams.stream_from_offsets,
        streams.stream_log_transform, streams.stream_blocklist_filter, streams.stream_window_ip_counts,
        streams.stream_batch_record_counts,
    ],
)
def test_no_input_gives_no_rows(spark, tmp_path, job):
    write_log(spark, str(tmp_path), [])
    spark.createDataFrame([], "ip string, flag int").write.parquet(str(tmp_path / "blocklist.parquet"))
    spark.createDataFrame([], "path string, line_no int, line string").write.parquet(str(tmp_path / "raw_lines.parquet"))
    assert job(spark, str(tmp_path)).collect() == []


def test_each_file_names_its_own_columns(spark, tmp_path):
    (tmp_path / "some files").mkdir()
    (tmp_path / "some files" / "a.csv").write_text("# made up\nid|name\n1|x\n")
    (tmp_path / "some files" / "b.csv").write_text("\nname|id|more\ny|2|z\n")
    rows = read_csv_with_header(spark, str(tmp_path / "some files")).select("id", "name", "more").collect()
    assert sorted(map(tuple, rows)) == [("1", "x", None), ("2", "y", "z")]


def test_records_keep_their_fields_on_both_routes(spark):
    people = spark.createDataFrame([("ann", 30, None), (None, 41, True)], "name string, age int, married boolean")
    for route in (roster.records_by_position, roster.records_by_name):
        assert route(people).collect() == people.collect()
