"""Keyed aggregates, joins, lookups and blocklist exclusion on small rows built in the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from keyflow.operators.joins import exclude_blocked, lookup, pair_join

# Made-up students and results: ids 1-5 on both sides plus one unmatched id on each.
STUDENTS = [(1, "Ann", "North"), (2, "Bo", "South"), (3, "Cy", "North"), (4, "Di", "East"), (5, "Ed", "West"), (6, "Fay", "East")]
RESULTS = [(1, "math", 90.0), (2, "math", 80.0), (3, "art", None), (4, "art", 70.0), (5, "math", 60.0), (7, "art", 50.0)]


def students(spark):
    return spark.createDataFrame(STUDENTS, "id int, name string, province string")


def results(spark):
    return spark.createDataFrame(RESULTS, "sid int, course string, score double")


def test_join_kinds_counts(spark):
    counts = {
        how: pair_join(students(spark), results(spark), "id", "sid", how).count()
        for how in ("inner", "left", "right", "full")
    }
    assert counts == {"inner": 5, "left": 6, "right": 6, "full": 7}
    full = pair_join(students(spark), results(spark), "id", "sid", "full")
    assert full.where(F.col("id").isNull()).count() == 0
    assert {r.id for r in full.collect()} == {1, 2, 3, 4, 5, 6, 7}


def test_defaults_fill_only_missing_sides(spark):
    left = pair_join(students(spark), results(spark), "id", "sid", "left", defaults={"course": "none"})
    rows = {r.id: r for r in left.collect()}
    assert rows[6].course == "none" and rows[6].score is None
    assert rows[3].course == "art" and rows[3].score is None
    full = pair_join(students(spark), results(spark), "id", "sid", "full", defaults={"name": "?", "course": "none"})
    names = {r.id: (r.name, r.course) for r in full.collect()}
    assert names[7] == ("?", "art") and names[6] == ("Fay", "none") and names[1] == ("Ann", "math")


def test_skew_safe_outer_joins_equal_direct_ones(spark):
    # A hot key on both sides, null keys, and unmatched keys on each side.
    a = spark.createDataFrame([(1, "x")] * 5 + [(2, "y"), (None, "n"), (4, "z")], "k int, a string")
    b = spark.createDataFrame([(1, "p")] * 7 + [(3, "q"), (None, "m"), (4, "r")], "k2 int, b string")
    for how in ("inner", "left", "right", "full"):
        for null_safe in (False, True):
            direct = pair_join(a, b, "k", "k2", how, null_safe=null_safe, defaults={"b": "-"})
            split = pair_join(a, b, "k", "k2", how, null_safe=null_safe, defaults={"b": "-"}, skew_safe=True)
            assert split.columns == direct.columns
            assert sorted(map(repr, split.collect())) == sorted(map(repr, direct.collect()))


def test_null_keys_only_match_when_null_safe(spark):
    a = spark.createDataFrame([(None, "x"), (1, "y")], "k int, a string")
    b = spark.createDataFrame([(None, "p"), (1, "q")], "k2 int, b string")
    assert pair_join(a, b, "k", "k2").count() == 1
    assert pair_join(a, b, "k", "k2", null_safe=True).count() == 2


def test_lookup_never_multiplies_and_marks_misses(spark):
    # Duplicate dimension keys and a matched person with a null name.
    dim = spark.createDataFrame(
        [(1, "Ann", "North"), (1, "Ann", "Elsewhere"), (2, None, "South")], "id int, name string, province string"
    )
    facts = results(spark).where("sid in (1, 2, 7)")
    out = lookup(facts, dim, "sid", "id", ["name", "province"], {"student_id": -1}, "student_id")
    rows = {r.sid: r for r in out.collect()}
    assert out.count() == 3
    assert rows[7].student_id == -1 and rows[7].name is None
    assert rows[2].student_id == 2 and rows[2].name is None
    assert rows[1].name == "Ann"
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_blocklist_any_active_entry_blocks(spark):
    # Made-up addresses: one listed active and lifted, one lifted only, one with a null flag.
    blocklist = spark.createDataFrame(
        [("198.51.100.1", 1), ("198.51.100.1", 0), ("198.51.100.2", 0), ("198.51.100.3", None), ("198.51.100.4", 1), ("198.51.100.4", 1)],
        "ip string, flag int",
    )
    records = spark.createDataFrame(
        [("198.51.100.1",), ("198.51.100.2",), ("198.51.100.3",), ("198.51.100.4",), ("198.51.100.5",), (" 198.51.100.4",)],
        "ip string",
    )
    kept = sorted(r.ip for r in exclude_blocked(records, blocklist, "ip").collect())
    assert kept == [" 198.51.100.4", "198.51.100.2", "198.51.100.3", "198.51.100.5"]


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    from keyflow.operators.joins import bounded_broadcast

    hinted = bounded_broadcast(spark.range(100), max_rows=1000)
    kept = bounded_broadcast(spark.range(100), max_rows=50)
    wide = bounded_broadcast(spark.range(100).selectExpr("id", "repeat('x', 10) AS s"), max_bytes=2000)
    facts = spark.range(1000).withColumnRenamed("id", "k")
    plan = lambda side: facts.join(side, facts["k"] == side["id"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(hinted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(kept)
        assert "BroadcastHashJoin" not in plan(wide)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_without_broadcast_gives_the_same_rows(spark):
    dim = spark.createDataFrame([(1, "Ann", "North"), (1, "Ann", "Elsewhere"), (2, None, "South")], "id int, name string, province string")
    facts = results(spark)
    args = ("sid", "id", ["name", "province"], {"student_id": -1}, "student_id")
    small = lookup(facts, dim, *args)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = lookup(facts, dim, *args, max_broadcast_rows=1)
        assert "BroadcastHashJoin" not in big._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(repr, big.collect())) == sorted(map(repr, small.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
