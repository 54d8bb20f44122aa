"""File, catalog and JDBC input and output on small files built in the test."""

from __future__ import annotations

import os
import uuid

import pytest
from keyflow.sources.files import read_csv_by_position, read_csv_with_header


def write_text(path, name, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_csv_by_position_and_with_header(spark, tmp_path):
    # Made-up person and station lines with dirty fields.
    persons = str(tmp_path / "persons")
    write_text(persons, "p.csv", ['1,Ann,30,170', ' 2 ,"Bo, Jr",40,180', "3,Cy", "4,Di,50,160,extra", "", "5"])
    got = [tuple(r) for r in read_csv_by_position(spark, persons, ["id", "name", "age", "height"]).collect()]
    assert got == [
        ("1", "Ann", "30", "170"),
        (" 2 ", "Bo, Jr", "40", "180"),
        ("3", "Cy", None, None),
        ("4", "Di", "50", "160"),
        ("5", None, None, None),
    ]
    stations = str(tmp_path / "stations")
    write_text(stations, "s.csv", ["# export", "station_id|city|code|opened", "S1| Oak |K|2020-01-01", "#S2|x|y|z", "S3||Q|unknown"])
    rows = [tuple(r) for r in read_csv_with_header(spark, stations).collect()]
    assert rows == [("S1", " Oak ", "K", "2020-01-01"), ("S3", None, "Q", "unknown")]


def test_many_small_text_files_share_tasks(spark, tmp_path):
    from keyflow.sources.files import read_lines

    cores = spark.sparkContext.defaultParallelism
    number = 32 * 5 * cores
    for at in range(number):
        (tmp_path / f"{at}.txt").write_text(f"{at}\r\n\n", encoding="utf-8")
    lines = read_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() <= 4 * cores
    assert sorted(row.value for row in lines.collect()) == sorted([str(at) for at in range(number)] + [""] * number)
