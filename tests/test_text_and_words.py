"""Tokenising and word counting on lines built in the test, odd lines included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from keyflow.operators.metrics import observe

SEPARATORS = " \t\n\r\f\x0b"

LINES = [
    ("f1", 1, "the quick  brown\tfox"),
    ("f1", 2, "  padded line  "),
    ("f1", 3, ""),
    ("f1", 4, "   \t "),
    ("f1", 5, None),
    ("f1", 6, "The the, the#tag\r"),
    ("f1", 7, "宽　字 a b 🙂 x\x0by\fz"),
    ("f1", 1, "the quick  brown\tfox"),
]


def python_tokens(line):
    if line is None:
        return []
    out, cur = [], ""
    for ch in line:
        if ch in SEPARATORS:
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        out.append(cur)
    return out


def lines_df(spark):
    return spark.createDataFrame(LINES, "path string, line_no int, line string")


def test_tokens_array_form(spark):
    from keyflow.functions.text import tokens

    rows = lines_df(spark).select("line", tokens(F.col("line")).alias("t")).collect()
    for r in rows:
        assert (r.t or []) == python_tokens(r.line)
