"""Benchmark passages in training text, found with spaced seeds.

A spaced seed hashes a short window of words but skips some places, so a replaced word at a
skipped place leaves the hash as it was. Windows of benchmark items and of training texts
are joined on these hashes; around each match the two texts are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.hashfilter import build_filter, may_hold, share_filter
from keyflow.llm.storage import stored, text_slices, without_rows
from keyflow.llm.wordhash import hash_words, inside_one_text, window_hashes
from keyflow.session import read_table

# Places a seed looks at; the others may hold any word.
SEEDS = ((0, 1, 2, 3, 5, 6), (0, 1, 5, 7, 8, 9), (0, 2, 3, 6, 8, 9), (0, 1, 2, 4, 5, 9))

_PASSAGE = (
    "doc_id bigint, text_key bigint, first int, words array<bigint>, seeds array<struct<at: int, hash: bigint>>"
)


def _seed_places(words: np.ndarray, bounds: np.ndarray, known=None) -> tuple[np.ndarray, np.ndarray]:
    """Window starts and seed hashes of all texts, or of those that ``known`` lets pass."""
    places, hashes = [], []
    for number, seed in enumerate(SEEDS):
        values = window_hashes(words, seed) ^ np.uint64(number)
        valid = inside_one_text(bounds, max(seed) + 1)
        at = np.flatnonzero(valid & may_hold(known, values) if known else valid)
        places.append(at)
        hashes.append(values[at])
    places, hashes = np.concatenate(places), np.concatenate(hashes)
    order = np.argsort(places, kind="stable")
    return places[order], hashes[order]


def _passages(known, margin: int):
    """Cut out the stretches of text around seeds that ``known`` lets pass."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "text_key": [], "first": [], "words": [], "seeds": []}
            for rows, data, bounds in text_slices(batch):
                words, word_bounds = hash_words(data, bounds)
                places, hashes = _seed_places(words, word_bounds, known.value if known else None)
                if not len(places):
                    continue
                row = np.searchsorted(word_bounds, places, side="right") - 1
                new = np.flatnonzero((np.diff(places) > margin) | (np.diff(row) > 0)) + 1
                for begin, end in zip([0, *new.tolist()], [*new.tolist(), len(places)], strict=True):
                    own = int(row[begin])
                    first = max(int(word_bounds[own]), int(places[begin]) - margin)
                    last = min(int(word_bounds[own + 1]), int(places[end - 1]) + margin + 10)
                    out["doc_id"].append(rows.column(0)[own].as_py())
                    out["text_key"].append(rows.column(1)[own].as_py())
                    out["first"].append(first - int(word_bounds[own]))
                    out["words"].append(words[first:last].view(np.int64))
                    at = (places[begin:end] - first).tolist()
                    out["seeds"].append(
                        [{"at": a, "hash": h} for a, h in zip(at, hashes[begin:end].view(np.int64).tolist(), strict=True)]
                    )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out["doc_id"], pa.int64()),
                    pa.array(out["text_key"], pa.int64()),
                    pa.array(out["first"], pa.int32()),
                    pa.array(out["words"], pa.list_(pa.int64())),
                    pa.array(out["seeds"], pa.list_(pa.struct([("at", pa.int32()), ("hash", pa.int64())]))),
                ],
                list(out),
            )

    return cut


def longest_overlap(mine: np.ndarray, theirs: np.ndarray, min_words: int, min_share: float) -> tuple[int, int, int]:
    """Best aligned stretch of two word sequences of equal length: start, length, equal words.

    The stretch joins windows of ``min_words`` words of which ``min_share`` or more are equal."""
    equal = mine == theirs
    if len(equal) < min_words:
        return 0, 0, 0
    total = np.concatenate([[0], np.cumsum(equal)])
    good = np.flatnonzero(total[min_words:] - total[:-min_words] >= min_share * min_words)
    if not len(good):
        return 0, 0, 0
    cuts = np.flatnonzero(np.diff(good) > min_words) + 1
    runs = [(int(run[0]), int(run[-1]) + min_words) for run in np.split(good, cuts)]
    first, last = max(runs, key=lambda run: int(total[run[1]] - total[run[0]]))
    return first, last - first, int(total[last] - total[first])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.8) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) inside ``docs`` (``doc_id``, ``text``).

    A leak is an aligned stretch of at least ``min_words`` words (or the whole item where it
    is shorter, but never under ten words) of which ``min_share`` or more are equal. Returns
    one row per row of ``docs`` and item with a leak: ``doc_id``, ``text_key`` (hash of the
    text, which tells rows of one id apart), ``item_id``, ``first_word`` (from 0),
    ``n_words`` and ``n_equal`` of the longest stretch. Null or empty texts on either side
    leak nothing; repeated rows give one result; further columns are ignored.
    """
    spark = docs.sparkSession
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.select(F.col("item_id").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").distinct()
    item_words = stored(items.mapInArrow(_passages(None, 1 << 30), _PASSAGE), "benchmark-seeds")
    item_seeds = item_words.select(
        F.col("doc_id").alias("item_id"), F.col("text_key").alias("item_key"), F.explode("seeds").alias("seed")
    ).select("item_id", "item_key", F.col("seed.at").alias("item_at"), "seed.hash")
    known = share_filter(spark, build_filter(item_seeds))
    passages = stored(whole.mapInArrow(_passages(known, 30), _PASSAGE), "suspect-passages")
    lined_up = (
        passages.select("doc_id", "text_key", "first", F.explode("seeds").alias("seed"))
        .join(item_seeds, F.col("seed.hash") == F.col("hash"))
        .select("doc_id", "text_key", "first", "item_id", "item_key", (F.col("seed.at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    theirs = item_words.select(
        F.col("doc_id").alias("own_id"), F.col("text_key").alias("item_key"), F.col("words").alias("item_words")
    )
    same = (
        F.col("own_doc").eqNullSafe(F.col("doc_id"))
        & (F.col("own_key") == F.col("text_key"))
        & (F.col("own_first") == F.col("first"))
    )
    compared = (
        passages.select("doc_id", "text_key", "first", "words")
        .distinct()
        .withColumnsRenamed({"doc_id": "own_doc", "text_key": "own_key", "first": "own_first"})
        .join(lined_up, same)
        .join(theirs, (F.col("item_id").eqNullSafe(F.col("own_id"))) & (lined_up.item_key == theirs.item_key))
        .select("doc_id", "text_key", "first", "words", "item_id", "shift", "item_words")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, found = [], []
            for at in range(batch.num_rows):
                mine = batch.column(3)[at].values.to_numpy(zero_copy_only=False)
                item = batch.column(6)[at].values.to_numpy(zero_copy_only=False)
                shift = batch.column(5)[at].as_py()
                begin, end = max(0, shift), min(len(mine), shift + len(item))
                least = min(min_words, len(item))
                start, length, equal = longest_overlap(
                    mine[begin:end], item[begin - shift : end - shift], least, min_share
                )
                if length:
                    kept.append(at)
                    found.append((batch.column(2)[at].as_py() + begin + start, length, equal))
            rows = batch.take(pa.array(kept, pa.int32()))
            first, length, equal = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    rows.column(1),
                    rows.column(4),
                    pa.array(first, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(equal, pa.int64()),
                ],
                ["doc_id", "text_key", "item_id", "first_word", "n_words", "n_equal"],
            )

    columns = "doc_id bigint, text_key bigint, item_id bigint, first_word bigint, n_words bigint, n_equal bigint"
    best = F.max(F.struct("n_equal", -F.col("first_word"), "n_words"))
    return (
        compared.mapInArrow(verify, columns)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(best.alias("best"))
        .select(
            "doc_id",
            "text_key",
            "item_id",
            (-F.col("best.col2")).alias("first_word"),
            "best.n_words",
            "best.n_equal",
        )
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their columns unchanged."""
    return without_rows(docs, stored(find_leaks(docs, benchmark, **options), "leaks"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
