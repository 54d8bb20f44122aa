"""Web archives (WARC) written in shards and read back.

Records are dealt to shards by ranges of their id and sorted, so the same pages always give
the same files. Each task writes its files under temporary names and renames them when they
are whole. The manifest, written last by Spark, names the files that count; a file that a
lost task left behind is in no manifest and is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import fresh_dir, read_table

BINS = 1 << 14
_FILE = "file string, records bigint, bytes bigint"
_RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, named as Spark names it."""
    uri = re.sub("^file:/+", "file:///", re.sub("^s3a:", "s3:", uri))
    return fs.FileSystem.from_uri(uri) if ":" in uri else (fs.LocalFileSystem(), uri)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit keeps the digest and length of its payload, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {re.sub(r'\s', '%20', url or '') or f'urn:page:{page_id}'}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame,
    folder: str,
    shard_bytes: int = 64 << 20,
    file_bytes: int = 32 << 20,
    min_revisit_bytes: int = 0,
    date: str = "2000-01-01T00:00:00Z",
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into the new ``folder``.

    Of pages whose payloads are equal and have ``min_revisit_bytes`` or more, the one with the
    largest id is a response and the others revisit it. Shards hold about ``shard_bytes`` of
    payload; a new file begins once one has ``file_bytes``. A null payload counts as empty.
    Pages with a null id, and rows that repeat the id of a response with its payload, are
    responses. No pages give an empty manifest; further columns are ignored.
    """
    whole = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    keys = whole.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    low, high = keys.agg(F.min("page_id"), F.max("page_id")).first()
    low, step = low or 0, max(1, -(-((high or 0) - (low or 0) + 1) // BINS))
    bin_of = F.floor((F.coalesce("page_id", F.lit(low)) - low) / step)
    sizes = dict(keys.groupBy(bin_of.alias("bin")).agg(F.sum(F.col("size") + 500)).collect())
    shards, total = [], 0
    for at in range(BINS):
        shards.append(total // shard_bytes)
        total += sizes.get(at, 0)
    shard = F.element_at(F.lit(shards), (bin_of + 1).cast("int"))

    leaders = keys.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("leader"))
    revisits = keys.join(leaders, "digest").where("page_id <> leader and size >= " + str(min_revisit_bytes))
    empty = F.lit(None)
    rows = revisits.select(
        shard.alias("shard"), "page_id", F.lit(0).alias("kind"), empty.cast("string").alias("url"),
        F.unhex("digest").alias("payload"), "leader",
    ).distinct().union(
        whole.select(shard.alias("shard"), "page_id", F.lit(1).alias("kind"), "url", "payload", empty.cast("long").alias("leader"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the notes on revisits (kind 0) with the pages that follow them."""
        store, root = _open_store(folder)
        attempt = uuid.uuid4().hex
        out, name, number, records, size, last = None, "", 0, 0, 0, None
        notes: tuple[int | None, dict[bytes, int]] = (None, {})

        def close() -> pa.RecordBatch:
            out.close()
            store.move(f"{root}/{name}.{attempt}.tmp", f"{root}/{name}")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records]), pa.array([size])], ["file", "records", "bytes"])

        for batch in batches:
            for own, page_id, kind, url, payload, leader in zip(*(column for column in batch.columns), strict=True):
                own, page_id, payload = own.as_py(), page_id.as_py(), payload.as_py()
                if notes[0] != page_id:
                    notes = (page_id, {})
                if kind.as_py() == 0:
                    notes[1][payload] = leader.as_py()
                    continue
                if out is not None and (size >= file_bytes or own != last):
                    yield close()
                    out, number = None, number + 1 if own == last else 0
                if out is None:
                    name, records, size, last = f"pages-{own:06d}-{number:04d}.warc.gz", 0, 0, own
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}.{attempt}.tmp", compression=None)
                refers_to = notes[1].get(hashlib.sha1(payload).digest()) if notes[1] else None
                packed = record(page_id, url.as_py(), payload, refers_to, date)
                out.write(packed)
                records, size = records + 1, size + len(packed)
        if out is not None:
            yield close()

    dealt = rows.repartitionById(max(shards) + 1, "shard").sortWithinPartitions("shard", "page_id", "kind", "payload", "url")
    dealt.mapInArrow(write, _FILE).write.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an open archive file."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while line := archive.readline():
            headers = {}
            while (line := archive.readline().strip()):
                name, _, value = line.decode().partition(": ")
                headers[name.lower()] = value
            block = archive.read(int(headers["content-length"]))
            archive.read(4)
            yield headers, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files in the manifest: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``record_type`` and ``refers_to``. The digests of
    responses are computed from the payload and must equal those stored."""

    def page(reference: str | None) -> int | None:
        number = re.search(r"urn:page:(-?\d+)", reference or "")
        return int(number[1]) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size, digest = int(http.rpartition(b": ")[2]), headers["warc-payload-digest"].removeprefix("sha1:")
                        kind = headers["warc-type"]
                        if kind == "response" and (len(payload), _digest(payload)) != (size, digest):
                            raise ValueError(f"damaged record {headers['warc-record-id']} in {name}")
                        rows.append((page(headers["warc-record-id"]), size, digest, kind, page(headers.get("warc-refers-to"))))
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                )

    files = spark.read.schema(_FILE).parquet(f"{folder}/manifest")
    return files.select("file").repartition(max(1, min(files.count(), 10_000)), "file").mapInArrow(read, _RECORD)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    folder = fresh_dir(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder)
