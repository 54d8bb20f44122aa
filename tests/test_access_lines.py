"""Access-line parsing on lines built in the test (made-up addresses from documentation ranges)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyflow.functions.access import client_and_rest, with_access_fields

# Made-up access lines for the test.
LINES = [
    ("ok", "192.0.2.1##2026-03-02 10:00:00##GET / HTTP/1.1##200##512"),
    ("padded", " \t192.0.2.2 ##\t2026-03-02 23:59:59 ## GET /x ## 404 ##\t-\t"),
    ("kilo", "192.0.2.3##2026-03-02 10:00:00##GET /##200##1.2k"),
    ("missing", "192.0.2.4##2026-03-02 10:00:00##GET /##200"),
    ("extra", "192.0.2.5##2026-03-02 10:00:00##GET /##200##1##x"),
    ("no_ip", "  ##2026-03-02 10:00:00##GET /##200##1"),
    ("bad_time", "192.0.2.6##2026-02-30 10:00:00##GET /##200##1"),
    ("short_time", "192.0.2.7##2026-3-2 10:00:00##GET /##200##1"),
    ("spaces", "192.0.2.8 2026-03-02 10:00:00 GET / 200 1"),
    ("empty", ""),
    ("null", None),
    ("word_status", "192.0.2.9##2026-03-02 10:00:00##GET /##OK##1"),
]


def parsed(spark):
    df = spark.createDataFrame(LINES, "kind string, value string")
    return {r.kind: r for r in with_access_fields(df).collect()}


def test_flags(spark):
    rows = parsed(spark)
    valid = {k for k, r in rows.items() if r.valid}
    well = {k for k, r in rows.items() if r.well_formed}
    assert valid == {"ok", "padded"}
    assert well == {"ok", "padded", "no_ip", "bad_time", "short_time"}


def test_fields_are_trimmed_and_typed(spark):
    r = parsed(spark)["padded"]
    assert (r.ip, r.request, r.status, r.bytes) == ("192.0.2.2", "GET /x", 404, None)
    assert r.event_time.replace(tzinfo=None) == dt.datetime(2026, 3, 2, 23, 59, 59)
    assert parsed(spark)["ok"].bytes == 512


def test_key_rest_law(spark):
    df = spark.createDataFrame(LINES, "kind string, value string")
    ip, info = client_and_rest(F.col("value"))
    for r in df.select("value", ip.alias("ip"), info.alias("info")).collect():
        if r.ip is None:
            assert r.value is None or "##" not in r.value
        else:
            assert r.ip + "##" + r.info == r.value
