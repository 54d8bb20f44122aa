"""License phrases and notices found by diagonal voting.

Three words that follow each other in a text and in a notice, with at most one word between
them left out, vote for the diagonal ``p - t``: the match stands at word ``p`` of the text and
``t`` of the notice, which would begin at the difference. Votes only say where to look; there
the notice is compared word by word. Short phrases must stand unchanged on one diagonal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.hashfilter import build_filter, may_hold, share_filter
from keyflow.llm.storage import stored, text_slices
from keyflow.llm.wordhash import hash_words, inside_one_text, window_hashes
from keyflow.session import read_table

WINDOW = 3
GAPPED = ((0, 1, 2), (0, 1, 3), (0, 2, 3))

# Short phrases that name a license by themselves; all their words must stand together.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Sentences of well-known license notices, matched with small changes.
NOTICES = [
    ("apache-2-notice", "Licensed under the Apache License, Version 2.0"),
    ("apache-2-notice", "Licensed under the Apache License, v2.0"),
    ("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-Share Alike"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v2.0"),
]

# Words that tell one license from another. Like version numbers, they are never among the
# small changes: a notice with one more or less is a different notice.
TELLING = "apache mozilla eclipse mit bsd gnu lesser affero creative commons sharealike alike noncommercial commercial noderivatives noderivs"

_SCAN = (
    "doc_id bigint, text_key bigint, n_words bigint, hits array<struct<place: int, hash: bigint>>, "
    "notices array<struct<label: string, share: double>>"
)


def _hashed(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]))[0]


def phrase_windows(spark: SparkSession, phrases: list[tuple[str, str]]) -> DataFrame:
    """One row per word window of each phrase: its hash, where it stands and how many there are."""
    rows = []
    for number, (label, text) in enumerate(phrases):
        hashes = window_hashes(_hashed(text), tuple(range(WINDOW))).view(np.int64).tolist()
        rows += [(number, label, at, len(hashes), value) for at, value in enumerate(hashes)]
    return spark.createDataFrame(rows, "phrase int, label string, at int, windows int, hash long")


class NoticeFinder:
    """Finds notices of which at least ``min_share`` of the words stand unchanged in a text."""

    def __init__(self, notices: list[tuple[str, str]], min_share: float) -> None:
        self.labels = [label for label, _ in notices]
        self.words = [_hashed(text).tolist() for _, text in notices]
        self.changes = [int((1 - min_share) * len(words) + 1e-9) for words in self.words]
        self.telling = set(_hashed(TELLING).tolist())
        numbers = [set(_hashed(" ".join(re.findall(r"\bv?[1-9][0-9]*\b", text))).tolist()) for _, text in notices]
        self.fixed = [own | self.telling for own in numbers]
        votes = {
            (value, number, at)
            for number, (_, text) in enumerate(notices)
            for gap in GAPPED
            for at, value in enumerate(window_hashes(_hashed(text), gap).tolist())
        }
        table = np.array(sorted(votes), np.uint64).reshape(-1, 3)
        self.hashes, self.notice, self.at = table[:, 0].copy(), table[:, 1].astype(np.int64), table[:, 2].astype(np.int64)
        self.screen = np.zeros(1 << 16, bool)
        self.screen[self.hashes & np.uint64(0xFFFF)] = True

    def fewest_changes(self, number: int, text: list[int]) -> int:
        """Words to add, leave out or replace so that the notice stands somewhere in ``text``."""
        never = len(self.words[number]) + 1
        costs = [never if word in self.telling else 1 for word in text]
        above = [0] * (len(text) + 1)
        for word in self.words[number]:
            own = never if word in self.fixed[number] else 1
            row = [above[0] + own]
            for at, (other, cost) in enumerate(zip(text, costs, strict=True)):
                replaced = above[at] + (0 if word == other else max(own, cost))
                row.append(min(replaced, above[at + 1] + own, row[at] + cost))
            above = row
        return min(above)

    def find(self, words: np.ndarray, word_bounds: np.ndarray) -> list[dict[str, float]]:
        """Label and best share of the notices in each text."""
        found: list[dict[str, float]] = [{} for _ in word_bounds[1:]]
        places, entries = [], []
        for gap in GAPPED:
            values = window_hashes(words, gap)
            place = np.flatnonzero(self.screen[values & np.uint64(0xFFFF)] & inside_one_text(word_bounds, max(gap) + 1))
            first = np.searchsorted(self.hashes, values[place])
            times = np.searchsorted(self.hashes, values[place], side="right") - first
            places.append(np.repeat(place, times))
            entries.append(np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum()))
        place, entry = np.concatenate(places), np.concatenate(entries)
        row = np.searchsorted(word_bounds, place, side="right") - 1
        votes = np.unique(np.stack([row, self.notice[entry], place - self.at[entry]], axis=1), axis=0)
        margin = np.array(self.changes, np.int64)
        new = (np.diff(votes[:, :2], axis=0) != 0).any(axis=1) | (np.diff(votes[:, 2]) > margin[votes[1:, 1]])
        for group in np.split(votes, np.flatnonzero(new) + 1) if len(votes) else []:
            text, number, start = group[0].tolist()
            own, changes = self.words[number], self.changes[number]
            begin = max(int(word_bounds[text]), start - changes)
            end = min(int(word_bounds[text + 1]), int(group[-1, 2]) + len(own) + changes)
            stretch = words[begin:end].tolist()
            if len(own) - sum(map(set(stretch).__contains__, own)) > changes:
                continue
            changed = self.fewest_changes(number, stretch)
            if changed <= changes:
                label = self.labels[number]
                found[text][label] = max(found[text].get(label, 0.0), 1 - changed / len(own))
        return found


def _matching_windows(known: Broadcast, finder: Broadcast):
    """Count words, keep the windows that some phrase may share and find the notices."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch):
                words, word_bounds = hash_words(data, bounds)
                hashes = window_hashes(words, tuple(range(WINDOW)))
                place = np.flatnonzero(inside_one_text(word_bounds, WINDOW) & may_hold(known.value, hashes))
                row = np.searchsorted(word_bounds, place, side="right") - 1
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows.num_rows))])
                hits = pa.StructArray.from_arrays(
                    [pa.array((place - word_bounds[row]).astype(np.int32)), pa.array(hashes[place].view(np.int64))],
                    ["place", "hash"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        rows.column(1),
                        pa.array(np.diff(word_bounds).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), hits),
                        pa.array(
                            [
                                [{"label": label, "share": share} for label, share in one.items()]
                                for one in finder.value.find(words, word_bounds)
                            ],
                            pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64())])),
                        ),
                    ],
                    ["doc_id", "text_key", "n_words", "hits", "notices"],
                )

    return scan


def _labels(column: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(column)), ",")


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    min_share: float = 0.7,
) -> DataFrame:
    """License phrases and notices in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places where a phrase
    stands), ``first_word`` and ``last_word`` (smallest and largest such place, else null),
    ``base_labels`` (of phrases), ``labels`` (also of notices that stand there with changes to
    at most ``1 - min_share`` of their words) and ``score``, the best unchanged share (0
    without any). A null or empty text has no words and no labels. Repeated rows
    each get the same result; further columns are ignored.
    """
    spark = docs.sparkSession
    known = phrase_windows(spark, phrases)
    finder = spark.sparkContext.broadcast(NoticeFinder(notices, min_share))
    scan = _matching_windows(share_filter(spark, build_filter(known)), finder)
    scanned = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(scan, _SCAN), "license-windows"
    )
    votes = (
        scanned.where(F.size("hits") > 0)
        .select("doc_id", "text_key", F.explode("hits").alias("hit"))
        .select("doc_id", "text_key", "hit.place", "hit.hash")
        .join(known, "hash")
        .withColumn("start", F.col("place") - F.col("at"))
    )
    diagonals = votes.groupBy("doc_id", "text_key", "phrase", "label", "windows", "start").agg(F.collect_set("at").alias("matched"))
    found = (
        diagonals.where(F.size("matched") == F.col("windows"))
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
        .agg(
            F.count("*").alias("n_base"),
            F.min("start").alias("first_word"),
            F.max("start").alias("last_word"),
            F.collect_set("label").alias("base"),
        )
    )
    base = F.coalesce("base", F.array().cast("array<string>"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return scanned.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"),
        F.col("last_word").cast("long"),
        _labels(base).alias("base_labels"),
        _labels(F.concat(base, "notices.label")).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
