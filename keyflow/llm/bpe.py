"""BPE encoding and decoding through a table of distinct words.

Text repeats its words, and a word always has the same token ids. So texts are split into
words once, in slices that each number their own distinct words. All slices deal their words
to the same buckets, which together are the table of distinct words: a word has one bucket and
is encoded there once. Its ids are joined back to the numbers of every slice, and the texts of
the slice are put together from them, in order. Decoding looks up the piece of every id.

Nothing is held whole: a task has one slice of texts or one bucket of words in memory, and the
number of buckets grows with the texts. Words travel in bundles, one per slice and bucket.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm.storage import stored_by, text_slices
from keyflow.session import read_table

# The tokenizer's word pattern and its special tokens, which are cut out before words are.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPECIAL = r"<\|startoftext\|>|<\|endoftext\|>"
GROUP_BYTES = 1 << 19  # text whose word numbers are packed together
BUCKET_BYTES = 1 << 25  # text for which the table of words gets another bucket


def normalized(text: str) -> str:
    """Lower case in composed form. Sigma is mapped alone, as its final form depends on its neighbours."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def split_words(text: str, word: regex.Pattern, special: regex.Pattern) -> list[str]:
    """Words of a text in order; special tokens stay as they are written."""
    if "<|" not in text:
        return word.findall(normalized(text))
    found, at = [], 0
    for match in special.finditer(text):
        found += word.findall(normalized(text[at : match.start()]))
        found.append(match[0])
        at = match.end()
    return found + word.findall(normalized(text[at:]))


def blocks(text: str | None) -> list[str]:
    """The parts of a text between white space, which no word or special token crosses."""
    if not text:
        return []
    # Only str.split takes these four separators for white space; single characters are found fastest.
    return regex.findall(r"\S+", text) if any(mark in text for mark in "\x1c\x1d\x1e\x1f") else text.split()


def gathered(values: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``values`` between ``bounds`` that ``index`` names, end to end, and their lengths."""
    lengths = np.diff(bounds)[index]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(bounds[index] - ends + lengths, lengths) + np.arange(total)], lengths


def _bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _numbering() -> defaultdict[str, int]:
    """Numbers its keys from 0 in the order in which they are first looked up."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers in little space: their bytes by place, as the higher ones are mostly zero."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


# Rows with a bucket hold words and their numbers in the slice, those without hold texts.
SLICES = "slice bigint, bucket int, heads binary, packed binary"


def _rows(columns: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    arrays = [pa.array(column, kind) for column, kind in zip(zip(*columns, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, ["slice", "bucket", "heads", "packed"])


def _heads(doc_ids: list[int | None], sizes: np.ndarray) -> bytes:
    """Ids of texts and their sizes in words, as one value."""
    known = [doc_id is not None for doc_id in doc_ids]
    return np.array([sizes, [doc_id or 0 for doc_id in doc_ids], known], np.int64).tobytes()


def _texts_in(heads: bytes) -> tuple[pa.Array, np.ndarray]:
    sizes, doc_ids, known = np.frombuffer(heads, np.int64).reshape(3, -1)
    return pa.array(doc_ids, mask=known == 0), sizes


def _bundles(words: list[str], buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Numbered words by bucket: the bucket, the steps between the numbers, and the words, one a line."""
    bucket_of = np.fromiter((zlib.crc32(word.encode()) % buckets for word in words), np.int64, len(words))
    order = np.argsort(bucket_of, kind="stable")
    for numbers in np.split(order, np.flatnonzero(np.diff(bucket_of[order])) + 1) if words else []:
        lines = "\n".join([words[number] for number in numbers])
        yield int(bucket_of[numbers[0]]), _packed(np.diff(numbers, prepend=0)), zlib.compress(lines.encode(), 1)


def sliced_words(docs: DataFrame, slice_bytes: int, buckets: int) -> DataFrame:
    """Texts as numbers of words: rows with ``heads`` (ids and sizes of texts) and the
    ``packed`` numbers of their words, and the distinct words that are meant, in bundles by ``bucket``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, special = regex.compile(WORD), regex.compile(SPECIAL)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows, _, bytes_at in text_slices(batch, max_bytes=slice_bytes):
                number += 1
                blocks_of, words = _numbering(), _numbering()
                texts = [np.fromiter(map(blocks_of.__getitem__, blocks(text.as_py())), np.int64) for text in rows.column(1)]
                parts = [list(map(words.__getitem__, split_words(block, word, special))) for block in blocks_of]
                word_of = np.fromiter(chain.from_iterable(parts), np.int64)
                block_bounds = _bounds(np.fromiter(map(len, parts), np.int64, len(parts)))
                used, lengths = gathered(word_of, block_bounds, np.concatenate(texts))
                # Frequent words get small numbers.
                order = np.argsort(-np.bincount(used, minlength=len(words)), kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                used = rank[used]
                text_bounds = _bounds(lengths)[_bounds([len(text) for text in texts])]
                cuts = np.unique(np.searchsorted(bytes_at, np.arange(0, bytes_at[-1] + 1, GROUP_BYTES)).tolist() + [0, rows.num_rows])
                ids = rows.column(0).to_pylist()
                out = [
                    (number, None, _heads(ids[low:high], np.diff(text_bounds[low : high + 1])), _packed(used[text_bounds[low] : text_bounds[high]]))
                    for low, high in zip(cuts[:-1], cuts[1:], strict=True)
                ]
                named = list(words)
                yield _rows(out + [(number, *bundle) for bundle in _bundles([named[at] for at in order], buckets)])

    return docs.select("doc_id", "text").mapInArrow(split, SLICES)


def encoded_words(bundles: DataFrame, tokenizer_json: str, tasks: int) -> DataFrame:
    """``bundles`` with token ids in place of words: ``packed`` holds the number of ids of each
    word and then all ids. Every distinct word is encoded once, in the task that has its bucket."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        own, table = None, {}
        for batch in batches:
            out = []
            for number, bucket, heads, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if bucket != own:
                    own, table = bucket, {}
                words = zlib.decompress(packed).decode().split("\n")
                for word in words:
                    if word not in table:
                        table[word] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
                found = [table[word] for word in words]
                sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
                out.append((number, bucket, heads, _packed(np.concatenate([sizes, np.frombuffer(b"".join(found), "<u4")]))))
            if out:
                yield _rows(out)

    dealt = bundles.repartitionById(tasks, F.col("bucket")).sortWithinPartitions("bucket")
    return dealt.mapInArrow(encode, SLICES)


def _joined(bundles: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a slice's words in the order of the words' numbers, and their bounds."""
    numbers, sizes, ids = [], [], []
    for steps, packed in bundles:
        numbers.append(np.cumsum(_unpacked(steps), dtype=np.int64))
        values = _unpacked(packed)
        sizes.append(values[: len(numbers[-1])])
        ids.append(values[len(numbers[-1]) :])
    if not bundles:
        return np.zeros(0, "<u4"), np.zeros(1, np.int64)
    found, lengths = gathered(np.concatenate(ids), _bounds(np.concatenate(sizes)), np.argsort(np.concatenate(numbers)))
    return found, _bounds(lengths)


def vocabulary(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all ids in UTF-8, each followed by a blank, and their bounds."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces = [f"{tokenizer.id_to_token(number) or ''} ".encode() for number in range(tokenizer.get_vocab_size())]
    return np.frombuffer(b"".join(pieces), np.uint8), _bounds([len(piece) for piece in pieces])


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and lengths of a binary column."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] else np.zeros(0, np.uint8), np.diff(at)


def _column(data: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = pa.py_buffer(_bounds(lengths).astype(np.int32).tobytes())
    return pa.Array.from_buffers(kind, len(lengths), [None, offsets, pa.py_buffer(data.tobytes())])


def _texts_of(ids: np.ndarray, sizes: np.ndarray, pieces: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The text of each run of ``sizes`` ids: their pieces with a blank between them."""
    data, lengths = gathered(pieces, bounds, ids)
    text_bounds = _bounds(lengths)[_bounds(sizes)]
    full = np.diff(text_bounds)
    data = np.delete(data, text_bounds[1:][full > 0] - 1)  # the blank after the last piece
    return _column(data, full - (full > 0), pa.string())


def encode_texts(docs: DataFrame, tokenizer_json: str, slice_bytes: int = 1 << 23) -> DataFrame:
    """Token ids of every whole text of ``docs`` (``doc_id``, ``text``) and what they decode to.

    Returns ``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit integers) and ``text``.
    ``tokenizer_json`` is the text of a tokenizer file whose words end in a marker and are
    split by ``WORD``. Texts are numbered in slices of about ``slice_bytes``; a longer text
    is a slice of its own. Null and empty texts have no ids and decode to an empty text.
    Repeated rows give repeated results, null ids stay, an empty table has no rows and
    further columns are ignored.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * tasks, text_bytes // BUCKET_BYTES)
    slices = stored_by(sliced_words(docs, slice_bytes, buckets), "slice", tasks, "sliced-words")
    encoded = encoded_words(slices.where("bucket is not null"), tokenizer_json, tasks)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_json))

    def build(texts: pa.Table, words: pa.Table) -> pa.Table:
        ids, bounds = _joined(list(zip(words["heads"].to_pylist(), words["packed"].to_pylist(), strict=True)))
        parts = []
        for heads, packed in zip(texts["heads"], texts["packed"], strict=True):
            doc_ids, sizes = _texts_in(heads.as_py())
            found, lengths = gathered(ids, bounds, _unpacked(packed.as_py()))
            per_text = np.diff(_bounds(lengths)[_bounds(sizes)])
            parts.append([doc_ids, _column(found.view(np.uint8), per_text * 4, pa.binary()), _texts_of(found, per_text, *shared.value)])
        return pa.table([pa.chunked_array(column) for column in zip(*parts, strict=True)], ["doc_id", "ids", "text"])

    # The texts stay where they are filed; only the ids of their words come to them.
    texts = slices.where("bucket is null").groupBy("slice")
    return texts.cogroup(encoded.groupBy("slice")).applyInArrow(build, "doc_id bigint, ids binary, text string")


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Text of the ``ids`` of ``encoded`` (``doc_id``, ``ids``), as ``doc_id``, ``ids`` and
    ``text``: the pieces of the ids with a blank between them. No ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_json))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                data, lengths = _binary(rows.column(1).fill_null(b""))
                texts = _texts_of(np.ascontiguousarray(data).view("<u4"), lengths // 4, *shared.value)
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, text string")


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The text of a tokenizer file on the driver's machine, by default the word tokenizer in
    the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens`` and SHA-256 digests of its ids and of the decoded text."""
    return encode_texts(docs, tokenizer_json).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, base_dir, "documents"), read_tokenizer(spark))
