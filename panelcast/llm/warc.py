"""Write web pages to WARC archives with an index, and read selected records back.

The index comes first: every record's archive, offset, length, URL and payload
digest. A reader sorts the selected records by offset and fetches neighbouring
ones in one read. Of pages with equal payloads one is stored in full, and the
others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_text_table
from panelcast.session import work_dir

INDEX = "page_id long, url string, archive string, offset long, length long, payload_digest string"
RECORDS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")
# Records this near each other are fetched in one read, of at most this many bytes.
GAP_BYTES = 64 * 1024
READ_BYTES = 8 * 1024 * 1024
ROWS_AT_ONCE = 512
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages come without their HTTP headers; a response record needs some.
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def digest(payload: Column) -> Column:
    """SHA-1 of a string column's UTF-8 bytes, as upper-case hexadecimal digits."""
    return F.upper(F.sha1(F.coalesce(payload, F.lit("")).cast("binary")))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, which Spark may name with a scheme of its own for S3."""
    scheme, found, rest = folder.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if found and scheme in ("s3a", "s3n") else folder)


def _record(page_id: int, url: str | None, payload: bytes, sha: str, refers_to: int | None, written: str) -> bytes:
    """One gzip member. A URL's line breaks and other control characters are percent-encoded."""
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {written}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{sha}",
            f"X-Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    body = HTTP_HEAD + (payload if refers_to is None else b"")
    head.append(f"Content-Length: {len(body)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def _parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one gzip member."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task under ``folder`` and the index as Parquet in ``folder/index``; return the index.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html counts as empty.
    Of equal payloads the one with the largest ``page_id`` is stored. An
    archive's name is new for each attempt at a task, and only the attempt
    that succeeds enters the index, so lost executors leave it whole. Rows
    without a ``page_id`` have no record and are left out; rows that share one
    have a record each.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.where("page_id is not null").select("page_id", "url", "html")
    owners = rows.select("page_id", digest(F.col("html")).alias("sha")).groupBy("sha").agg(
        F.max("page_id").alias("owner"), F.count("*").alias("copies")).where("copies > 1")
    repeats = rows.select("page_id", digest(F.col("html")).alias("sha")).join(owners, "sha").where(
        "page_id != owner").select("page_id", "sha", F.col("owner").alias("refers_to")).distinct()
    linked = rows.withColumn("sha", digest(F.col("html"))).join(repeats, ["page_id", "sha"], "left").select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for whole in batches:
            for batch in (whole.slice(i, ROWS_AT_ONCE) for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                index = []
                for row in batch.to_pylist():
                    payload = row["html"].encode()
                    sha = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    member = _record(row["page_id"], row["url"], payload, sha, row["refers_to"], written)
                    out.write(member)
                    index.append((row["page_id"], row["url"], name, offset, len(member), sha))
                    offset += len(member)
                columns = ["page_id", "url", "archive", "offset", "length", "payload_digest"]
                yield pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in index], schema=_schema(INDEX))
        if out:
            out.close()

    linked.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(", "))])


def read_records(selected: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Fetch the records of index rows ``selected`` from the archives under ``folder``.

    Rows are sorted by archive and offset, and ranges that nearly touch are read
    together. A payload that doesn't match its digest raises an error. Revisits
    have a null payload, and the length and digest of the full one.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for span in _spans(batch.select(["archive", "offset", "length", "url"]).to_pylist()):
                with store.open_input_file(f"{root}/{span[0]['archive']}") as f:
                    start = span[0]["offset"]
                    data = f.read_at(span[-1]["offset"] + span[-1]["length"] - start, start)
                out = []
                for row in span:
                    at = row["offset"] - start
                    fields, body = _parse(data[at:at + row["length"]])
                    sha = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    full = fields["WARC-Type"] == "response"
                    if full and base64.b32encode(hashlib.sha1(body).digest()).decode() != sha:
                        raise ValueError(f"damaged record at {row['archive']}:{row['offset']}")
                    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">"))
                    out.append({"page_id": number("WARC-Record-ID"), "url": row["url"],
                                "payload": body if full and with_payload else None,
                                "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": sha,
                                "record_type": fields["WARC-Type"],
                                "refers_to": None if full else number("WARC-Refers-To")})
                yield pa.RecordBatch.from_pylist(out, schema=_schema(RECORDS))

    ordered = selected.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, RECORDS)


def _spans(rows: list[dict]) -> Iterator[list[dict]]:
    """Runs of rows to fetch with one read each."""
    span: list[dict] = []
    for row in rows:
        if span and (row["archive"] != span[0]["archive"]
                     or row["offset"] - span[-1]["offset"] - span[-1]["length"] > GAP_BYTES
                     or row["offset"] + row["length"] - span[0]["offset"] > READ_BYTES):
            yield span
            span = []
        span.append(row)
    if span:
        yield span


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page under the shared checkpoint folder, then read all records back."""
    folder = work_dir(spark, "warc")
    index = write_archives(read_text_table(spark, data_dir, "pages"), folder)
    return read_records(index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
