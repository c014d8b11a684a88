"""WARC archives of web pages, written with an index and read back by byte range.

Every record is a gzip member of its own, so a reader needs only its file, offset and
length. These are written to an index next to the archives, with the URL and the payload's
digest. Reading starts from index rows: they are sorted by place, ranges that lie close
together are fetched in one read, and the records are cut out of it.

A task names its files freshly and reports them in the index rows it returns, so files of
lost or repeated tasks are never read. Pages whose payload another page has too are written
as revisits, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.llm.tables import broadcast_if_small, slices, staged, utf8

FILE_BYTES = 1 << 30

# Ranges this close together are read at once, up to a size.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

_INDEX = pa.schema([
    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
    ("url", pa.string()), ("payload_digest", pa.string()), ("record_type", pa.string()),
])
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder or file; Spark's spelling of local paths is accepted."""
    uri = re.sub("^file:/+", "file:///", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page: dict, digest: str, revisits: bool, date: str) -> bytes:
    """One record; the payload's size is in the header, as a revisit doesn't carry it."""
    fields = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": _name(page["page_id"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(len(page["payload"])),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["url"] is not None:
        fields["WARC-Target-URI"] = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", page["url"])
    if revisits:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": _name(page["keeper"])}
    block = _HTTP if revisits else _HTTP + page["payload"]
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name, out, offset = "", None, 0
        try:
            for batch in slices(batches, "payload"):
                index = []
                for page in batch.to_pylist():
                    if out is None or offset >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    digest = base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode()
                    revisits = page["copied"] and page["page_id"] != page["keeper"]
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    data = packer.compress(_record(page, digest, revisits, date)) + packer.flush()
                    out.write(data)
                    index.append({
                        "file": name, "offset": offset, "length": len(data), "page_id": page["page_id"],
                        "url": page["url"], "payload_digest": digest,
                        "record_type": "revisit" if revisits else "response",
                    })
                    offset += len(data)
                yield pa.RecordBatch.from_pylist(index, schema=_INDEX)
        finally:
            if out is not None:
                out.close()

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC files into ``folder`` and return their index.

    ``folder`` must be reachable from every executor. Of pages with equal payloads the one
    with the largest ``page_id`` is the response, and so are rows that repeat it; the others
    revisit it. Null pages have an empty payload. Index rows have ``file``, ``offset``,
    ``length``, ``page_id``, ``url``, ``payload_digest`` (base32 SHA-1) and ``record_type``.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", utf8("html").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copied = rows.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1")
    keepers = broadcast_if_small(staged(copied.select("digest", "keeper", F.lit(True).alias("copied")), "warc-keepers"))
    written = rows.join(keepers, "digest", "left").select(
        "page_id", "url", "payload", "keeper", F.coalesce("copied", F.lit(False)).alias("copied")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = "file string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
    return staged(written.mapInArrow(_write(folder, date), schema), "warc-index")


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[len(_HTTP):int(fields["Content-Length"])]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't have the payload it was written with")
    number = lambda name: int(name.removeprefix("<urn:page:")[:-1] or -1) if name and name != _name(None) else None
    return {
        "page_id": number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")), "payload_digest": digest,
        "payload_bytes": int(fields["X-Payload-Length"]), "payload": None if revisit else payload,
    }


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` rows point at, out of the archives in ``folder``.

    Returns ``page_id``, ``record_type``, ``refers_to`` (for revisits), ``payload_digest``,
    ``payload_bytes`` and, with ``payloads``, the ``payload`` of responses. A payload that
    doesn't match its digest is an error.
    """
    fields = [
        ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ] + [("payload", pa.binary())] * payloads

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for name, rows in groupby(batch.to_pylist(), key=lambda r: r["file"]):
                with store.open_input_file(f"{root}/{name}") as file:
                    for start, stop, members in _ranges(rows):
                        data = file.read_at(stop - start, start)
                        cut = [data[a - start:b - start] for a, b in members]
                        yield pa.RecordBatch.from_pylist(
                            [_parsed(zlib.decompress(c, 31)) for c in cut], schema=pa.schema(fields)
                        )

    places = index.select("file", "offset", "length")
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long"
    return (
        places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
        .mapInArrow(run, schema + ", payload binary" * payloads)
    )


def _ranges(rows) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Sorted index rows of one file as joint reads: start, end and the records inside."""
    start, stop, members = 0, 0, []
    for row in rows:
        a, b = row["offset"], row["offset"] + row["length"]
        if members and (a - stop > GAP_BYTES or b - start > READ_BYTES):
            yield start, stop, members
            members = []
        start, stop = (start if members else a), b
        members.append((a, b))
    if members:
        yield start, stop, members
