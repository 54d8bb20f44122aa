"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. Shifting the vectors by their place
and multiplying them binds three letters into one trigram vector; adding up a text's trigram
vectors bundles them into its profile. Profiles of one language point the same way, so a
text has the language whose summed profile makes the smallest angle with its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
_SCALE = 10_000  # whole numbers, so sums do not depend on their order


# For every code point, whether it is a letter.
_IS_LETTER = np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
# Trigram vectors added up at a time: few enough to stay in the processor's cache and with one thread.
_BLOCK = 64


class TrigramVectors:
    """Vectors of letters and trigrams, made when first needed and kept up to a bound."""

    def __init__(self, most: int = 1 << 15):
        self.most = most
        self.letters: dict[int, np.ndarray] = {}
        self.known = self.place = np.zeros(0, np.int64)  # trigrams in rising order, and their table rows
        self.table = np.zeros((1024, DIMENSIONS), np.int8)

    def letter(self, code: int) -> np.ndarray:
        """The letter's vector after its own last two numbers, so that a slice of it is the shifted vector."""
        if code not in self.letters:
            vector = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)
            self.letters[code] = np.concatenate([vector[-2:], vector])
        return self.letters[code]

    def rows(self, trigrams: np.ndarray) -> np.ndarray:
        """Table rows of distinct trigrams in rising order, given as three letter codes of 21 bits each."""
        if len(self.known) + len(trigrams) > self.most:
            self.known = self.place = np.zeros(0, np.int64)
        at = np.searchsorted(self.known, trigrams)
        new = np.searchsorted(self.known, trigrams, side="right") == at
        if new.any():
            added = np.arange(len(self.known), len(self.known) + np.count_nonzero(new))
            while added[-1] >= len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            for row, trigram in zip(added.tolist(), trigrams[new].tolist(), strict=True):
                first, middle, last = trigram >> 42, (trigram >> 21) & 0x1FFFFF, trigram & 0x1FFFFF
                self.table[row] = self.letter(first)[:-2] * self.letter(middle)[1:-1] * self.letter(last)[2:]
            self.place = np.insert(self.place, at[new], added)
            self.known = np.insert(self.known, at[new], trigrams[new])
            at = np.searchsorted(self.known, trigrams)
        return self.place[at]

    def bundle(self, trigrams: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Sum of the trigrams' vectors, each taken so many ``times``."""
        rows, times = self.rows(trigrams), times.astype(np.float32)
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(rows), _BLOCK):
            total += times[at : at + _BLOCK] @ self.table[rows[at : at + _BLOCK]].astype(np.float32)
        return total


def profile(text: str, vectors: TrigramVectors) -> np.ndarray | None:
    """Unit-length profile of a whole text; null if it has no letter.

    Letters count in lower case and everything between words as one blank."""
    counts: dict[int, int] = {}
    total = np.zeros(DIMENSIONS, np.float32)
    for start in range(0, len(text), 1 << 20):
        part = text[max(0, start - 2) : start + (1 << 20)].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.where(_IS_LETTER[codes], codes, 32).astype(np.int64)
        letters = np.concatenate([[32], letters, [32]])
        letters = letters[np.concatenate([[True], (letters[1:] != 32) | (letters[:-1] != 32)])]
        if len(letters) < 3:
            continue
        trigrams, times = np.unique((letters[:-2] << 42) | (letters[1:-1] << 21) | letters[2:], return_counts=True)
        for at in range(0, len(trigrams), 8192):
            total += vectors.bundle(trigrams[at : at + 8192], times[at : at + 8192])
        counts[start] = len(trigrams)
    length = np.linalg.norm(total)
    return total / length if counts and length else None


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (``text``, ``lang``) and their unit-length prototypes, one row each.

    Rows without a language or a letter teach nothing. The driver gathers one prototype per language."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = TrigramVectors(), {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                own = profile(text.as_py() or "", vectors)
                if own is not None:
                    sums.setdefault(lang.as_py(), np.zeros(DIMENSIONS, np.int64))
                    sums[lang.as_py()] += np.rint(own * _SCALE).astype(np.int64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)],
                ["lang", "at", "value"],
            )

    rows = (
        labelled.where("lang is not null and text is not null")
        .select("text", "lang")
        .mapInArrow(bundle, "lang string, at int, value bigint")
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    langs = sorted({row.lang for row in rows})
    prototypes = np.zeros((len(langs), DIMENSIONS))
    for row in rows:
        prototypes[langs.index(row.lang), row.at] = row.value
    return langs, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)


def predict_languages(docs: DataFrame, langs: list[str], prototypes: np.ndarray) -> DataFrame:
    """Language of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred`` and ``score``, the cosine with that language's
    prototype, from 0 to 1. Texts that are null or have no letter get ``und`` and score 0, as
    does every text if no language was learned; equal cosines go to the first language in
    the alphabet. Repeated rows get equal results and further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prototypes.astype(np.float32))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = TrigramVectors()
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                own = profile(text.as_py() or "", vectors) if langs else None
                cosines = shared.value @ own if own is not None else None
                best = int(cosines.argmax()) if own is not None else -1
                names.append(langs[best] if best >= 0 else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosines[best]))) if best >= 0 else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    langs, prototypes = learn_languages(docs.where(~held_out))
    return predict_languages(docs, langs, prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
