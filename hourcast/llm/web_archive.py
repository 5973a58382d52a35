"""Web archives (WARC 1.1): pages written as records, and payloads put together again.

A page is a response record that holds an HTTP response in chunked transfer
framing. A record longer than ``SEGMENT_BYTES`` is cut: the first segment is
followed by continuation records that name it. Of pages with equal payloads,
the one with the largest id is the response; the others are revisit records
that refer to it and hold only the HTTP header.

Reading groups segments by the record they continue, orders them by number,
checks the total length, undoes the chunks and checks the payload's digest.
What doesn't add up stops the read with an error.

Archives are gzip files from Spark's text writer, whose line separator is the
blank line that ends each record, so they commit like any table and reach any
store. Segments also stay compressed on their way to the task that joins them. Defined results: a null page body is an empty payload; a page id that
repeats is written once; pages without an id are left out; an empty table
gives an empty archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.storage import one_row_per_id

SEGMENT_BYTES = 2 * 1024
CHUNK_BYTES = 8 * 1024
#: Records in a file; with the segment's length this bounds what a reading task holds.
FILE_RECORDS = 4096
_END = b"\r\n\r\n"
_PAGE = "urn:page:"
_RECORD = "id long, type string, uri string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_SEGMENT = "origin string, number int, total long, head binary, block binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + size + 4


def records(page: int, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """A page's records, each without the blank line that ends it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    uri = "".join((url or "about:blank").split())
    head = {"WARC-Type": "response", "WARC-Record-ID": f"<{_PAGE}{page}>", "WARC-Target-URI": uri, "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block = http + b"Transfer-Encoding: chunked" + _END + _chunked(payload)
    else:
        head |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{_PAGE}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        block = http + b"Content-Length: %d" % len(payload) + _END
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        if number > 1:
            head = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{_PAGE}{page}:{number}>", "WARC-Target-URI": uri, "WARC-Date": head["WARC-Date"],
                    "WARC-Segment-Origin-ID": f"<{_PAGE}{page}>"}
            if number == len(parts):
                head["WARC-Segment-Total-Length"] = len(block)
        if len(parts) > 1:
            head["WARC-Segment-Number"] = number
        head["Content-Length"] = len(part)
        yield b"WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in head.items()).encode() + _END + part


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                  least_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes a record for each page to files in ``path``. Payloads shorter than ``least_revisit_bytes`` are never revisits."""
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.encode(F.col(body_col).cast("string"), "UTF-8"), F.lit(b"")).alias("payload")).filter("id IS NOT NULL")
    pages = one_row_per_id(pages, pages.select("id"), "id")
    sums = pages.select("id", F.sha1("payload").alias("sum"), F.octet_length("payload").alias("size"))
    originals = sums.filter(F.col("size") >= least_revisit_bytes).groupBy("sum", "size").agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    revisits = sums.join(originals, ["sum", "size"]).filter("id <> original").select("id", F.col("original").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made, size = [], 0
            for row in zip(*[c.to_pylist() if i != 2 else c for i, c in enumerate(b.columns)]):
                for record in records(row[0], row[1], row[2].as_py(), row[3], segment_bytes):
                    made.append(record)
                    size += len(record)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])
                    made, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])

    (pages.join(revisits, "id", "left").select("id", "url", "payload", "refers_to").mapInArrow(run, "value binary")
     .select(F.col("value").cast("string"))  # the same bytes
     .write.option("lineSep", _END.decode()).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path))


def _parse(data: bytes) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """(header, its fields, block) of each record of a compressed archive."""
    data, at = gzip.decompress(data), 0
    while at < len(data):
        end = data.index(_END, at)
        head = data[at:end]
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        stop = end + 4 + int(fields["Content-Length"])
        if data[stop:stop + 4] != _END:
            raise ValueError(f"record {fields.get('WARC-Record-ID')} does not end where its length says")
        yield head, fields, data[end + 4:stop]
        at = stop + 4


def _page(name: str | None) -> int | None:
    return int(name.strip("<>").removeprefix(_PAGE)) if name else None


def _payload(fields: dict[str, str], block: bytes, keep: bool) -> tuple:
    """A row of ``_RECORD`` from a whole record."""
    cut = block.index(_END)
    http = dict(line.split(": ", 1) for line in block[:cut].decode().split("\r\n")[1:])
    said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    start = (_page(fields["WARC-Record-ID"]), fields["WARC-Type"], fields["WARC-Target-URI"], _page(fields.get("WARC-Refers-To")))
    if fields["WARC-Type"] == "revisit":
        return *start, int(http["Content-Length"]), said, None
    body = block[cut + 4:]
    payload = _unchunked(body) if http.get("Transfer-Encoding") == "chunked" else body
    if digest(payload) != said:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return *start, len(payload), said, payload if keep else None


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*[x.split() for x in schema.split(", ")])
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds[t]) for c, t in zip(zip(*rows) if rows else [()] * len(names), types)], list(names))


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every page of the archives in ``path``: id, type, uri, refers_to, payload_bytes, payload_digest, payload (null for revisits)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for data in b.column(0):
                yield _rows([_payload(f, block, with_payload) for _, f, block in _parse(data.as_py()) if "WARC-Segment-Number" not in f], _RECORD)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for data in b.column(0):
                yield _rows([(f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]), int(f["WARC-Segment-Number"]), int(f.get("WARC-Segment-Total-Length", 0)), head, zlib.compress(block, 1))
                             for head, f, block in _parse(data.as_py()) if "WARC-Segment-Number" in f], _SEGMENT)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for origin, total, parts in zip(b.column(0), b.column(1), b.column(2)):
                numbers, heads, found = zip(*[(p["number"], p["head"], p["block"]) for p in parts.as_py()])
                block = b"".join(map(zlib.decompress, found))
                if numbers != tuple(range(1, len(numbers) + 1)) or len(block) != total.as_py():
                    raise ValueError(f"segments of {origin} are missing: {len(block)} of {total} bytes")
                fields = dict(line.split(": ", 1) for line in heads[0].decode().split("\r\n")[1:])
                yield _rows([_payload(fields, block, with_payload)], _RECORD)

    put_together = (files.mapInArrow(segments, _SEGMENT).groupBy("origin")  # a group is one record
                    .agg(F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "head", "block"))).alias("parts"))
                    .mapInArrow(joined, _RECORD))
    return files.mapInArrow(whole, _RECORD).unionByName(put_together)
