"""Spans of personal data against plain regular expressions. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from keyflow.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None,
    "",
    "no data here",
    "mail a.b+c@example.org, x@y and é😀 d@e.f.g! a@b.co@c.de",
    "hosts 10.0.0.1, 300.1.1.1, 1.2.3.4.5.6.7.8 and 010.000.000.255",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 5500000000000004",
    "call +1 (234) 567-8901 or +12 or +44 20 7946 0958 23 11 12",
    "😀" * 2500 + " a@b.co " + "x" * 3000 + " 10.0.0.1 +1 (234) 567-8901",
]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def counts(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, match.start(), match.end(), match[0])
        for kind, pattern in PLAIN.items()
        for match in re.finditer(pattern, text or "")
        if counts(kind, match[0])
    ]


def test_spans_equal_those_of_plain_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = pii.find_personal_data(docs).collect()
    assert {row.doc_id: [tuple(one) for one in row.base] for row in rows} == {at: plain_spans(text) for at, text in enumerate(TEXTS)}


def test_replaced_texts_equal_a_plain_replacement(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in pii.sanitise(docs).collect():
        text, at, parts = TEXTS[row.doc_id], 0, []
        for kind, start, end, _ in sorted(plain_spans(text), key=lambda one: (one[1], -one[2])):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        assert row.text == ("".join(parts) + text[at:] if text is not None else None)


def test_a_text_of_many_addresses_keeps_them_all(spark):
    text = " ".join(f"user{at}@example.org" for at in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = pii.find_personal_data(docs).first()
    assert [(one.start, one.end) for one in row.base] == [match.span() for match in re.finditer(r"\S+", text)]
    assert pii.sanitise(docs).first().text == " ".join(["[email]"] * 20_000)


def test_running_totals(spark):
    row = spark.range(1).select(
        pii.running(F.sequence(F.lit(1), F.lit(100)), lambda a, b: a + b).alias("sums"),
        pii.running(F.array(*map(F.lit, [3, 1, 4, 1, 5, 2])), F.greatest).alias("tops"),
        pii.running(F.array().cast("array<int>"), F.greatest).alias("none"),
    ).first()
    assert row.sums == [n * (n + 1) // 2 for n in range(1, 101)]
    assert row.tops == [3, 3, 4, 4, 5, 5] and row.none == []
