"""WARC archives: a writer of compressed records and a splittable reader.

Archives are reached through Arrow's filesystems, so they may lie in any store
that Arrow opens by URI. Each record is a gzip member of its own.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.storage import keep

SPLIT_BYTES = 32 << 20
_READ = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_RECORD = "record_id string, record_type string, refers_to string, uri string, " \
          "payload_digest string, payload_bytes long, payload binary"


def _line(value: str) -> str:
    """A header value: white space that would end the line is percent-encoded."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def _member(row: dict) -> bytes:
    body = b"" if row["refers_to"] is not None else row["payload"]
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if row['refers_to'] is None else 'revisit'}",
            f"WARC-Record-ID: <{row['record_id']}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{row['payload_digest']}"]
    if row["uri"] is not None:
        head.append(f"WARC-Target-URI: {_line(row['uri'])}")
    if row["refers_to"] is not None:
        head += [f"WARC-Refers-To: <{row['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(body)}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    text = "\r\n".join(head).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"
    return pack.compress(text) + pack.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Writes the records (record_id, refers_to, uri, payload_digest,
    payload_bytes, payload) to one archive per task in ``folder``; a record
    that refers to another is a revisit and leaves its payload out.

    Returns (path, bytes) per finished archive. A task that is run again writes
    under a new name, so what a lost attempt left is never listed.
    """
    columns = ["record_id", "refers_to", "uri", "payload_digest", "payload_bytes", "payload"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for i in range(len(batch)):
                    member = _member({c: batch.column(k)[i].as_py() for k, c in enumerate(columns)})
                    out.write(member)
                    size += len(member)
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{folder}/{path.rpartition('/')[2]}"], "bytes": pa.array([size], pa.int64())})

    return keep(records.select(*columns).mapInArrow(write, "path string, bytes long"), "archives")


def _decoded(source: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at ``at`` and where the next one
    starts, or None if no whole record starts there."""
    unpack, parts, position = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof:
            block = source.read_at(_READ if parts else 1 << 14, position)
            if not block:
                return None
            position += len(block)
            parts.append(unpack.decompress(block))
            if not b"WARC/".startswith(parts[0][:5]) or len(parts) > 1 and not parts[0]:
                return None
    except zlib.error:
        return None
    return b"".join(parts), position - len(unpack.unused_data)


def members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records whose members start in [start, end). The first is found by
    gzip's magic bytes and a header that decodes; the next follows its end.
    Damaged members are passed over."""
    at = start
    while at < end:
        if (found := _decoded(source, at)) is not None:
            yield found[0]
            at = found[1]
            continue
        at += 1
        while at < end:
            block = source.read_at(_READ + len(_MAGIC) - 1, at)
            if (hit := block.find(_MAGIC)) >= 0:
                at += hit
                break
            at += _READ


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, body = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    kind, refers = warc["warc-type"], warc.get("warc-refers-to")
    return {"record_id": warc["warc-record-id"].strip("<>"), "record_type": kind,
            "refers_to": refers and refers.strip("<>"), "uri": warc.get("warc-target-uri"),
            "payload_digest": warc.get("warc-payload-digest", "").rpartition(":")[2],
            "payload_bytes": int(_headers(http).get("content-length", len(body))),
            "payload": None if kind == "revisit" else body}


def read_archives(archives: DataFrame, split: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives (path, bytes), read in byte ranges of
    ``split`` by as many tasks as there are ranges."""
    archives = archives.where("bytes > 0")
    tasks = archives.agg(F.sum(F.ceil(F.col("bytes") / split))).first()[0] or 1
    ranges = archives.select("path", F.explode(F.expr(
        f"sequence(0L, bytes - 1, {split}L)")).alias("start")).repartition(tasks)
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            rows, held = [], 0
            with store.open_input_file(path) as source:
                end = min(source.size(), row["start"] + split)
                for record in members(source, row["start"], end):
                    rows.append(parsed(record))
                    held += len(record)
                    if held > 4 * _READ:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read, _RECORD)


def page_records(pages: DataFrame, smallest: int = 100) -> DataFrame:
    """Records for pages (page_id, url, html). Of equal payloads of at least
    ``smallest`` bytes, the page with the smallest page_id keeps the payload
    and the others refer to it. A null html is an empty payload."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = (pages.withColumn("payload_digest", F.sha2("payload", 256))
             .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    first = (pages.where(f"payload_bytes >= {smallest}").groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return pages.join(first, "payload_digest", "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.expr("if(page_id <=> first, null, 'urn:page:' || first)").alias("refers_to"),
        F.col("url").alias("uri"), "payload_digest", "payload_bytes", "payload")
