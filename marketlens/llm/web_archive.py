"""Web archives in ZIP packages, written and read by range.

A package holds two stored members: ``archive/data.warc.gz``, one gzip member
per WARC record, and ``indexes/index.jsonl.gz`` with each record's place. The
reader parses the ZIP's central directory (ZIP64 included), finds the members,
and reads single records out of the package without extracting it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.storage import new_file, read_range
from marketlens.session import cut_lineage, new_work_dir

WARC, INDEX = "archive/data.warc.gz", "indexes/index.jsonl.gz"
_DATE = "2000-01-01T00:00:00Z"
#: Compressed record bytes that one reading task takes at a time.
READ_BYTES = 8 << 20
_PARTS = 32


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response, or a revisit with the HTTP headers alone where the payload is another record's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {_DATE}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload."""
    def headers(raw: bytes) -> dict[str, str]:
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in raw.decode().split("\r\n")[1:])}

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def stored_members(address: str, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes begin in the package, and their number."""
    tail_at = max(0, size - 65_557 - 76)
    tail = read_range(address, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError(f"{address} is not a ZIP package")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        length, start = struct.unpack("<QQ", read_range(address, struct.unpack_from("<Q", tail, locator + 8)[0], 56)[40:56])
    directory, at, members = read_range(address, start, length), 0, {}
    while at < len(directory):
        method, packed, full, name, extra, comment, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        label, fields = directory[at + 46 : at + 46 + name].decode(), directory[at + 46 + name : at + 46 + name + extra]
        while len(fields) >= 4:
            kind, width = struct.unpack_from("<HH", fields)
            if kind == 1:  # 64-bit values stand only for those that didn't fit
                wide = iter(struct.unpack_from(f"<{width // 8}Q", fields, 4))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            fields = fields[4 + width :]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read_range(address, offset + 26, 4))
            members[label] = (offset + 30 + own_name + own_extra, packed)
        at += 46 + name + extra + comment
    return members


def write_packages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per row of ``pages`` into ZIP packages; returns their addresses, sizes and record counts.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest id is the response and the others revisit it. Null HTML is an
    empty payload. Every row gives one record, whether its id is repeated or
    null; a record without an id is never one that others revisit.
    """
    source = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    source = source.withColumn("digest", F.unhex(F.sha1(F.encode("html", "UTF-8")))).withColumn("size", F.octet_length("html"))
    first = source.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    # Copies of one payload may be a large part of all pages, so they are joined in several parts.
    first = first.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    source = source.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(_PARTS)).cast("int"))
    # Rows that repeat the response's id are responses as well: a record can't revisit itself.
    refers_to = F.when((F.col("size") >= min_revisit_bytes) & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = source.join(first, ["digest", "part"], "left").select("page_id", "url", "html", refers_to.alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None:
                    store, path, address = new_file(folder, ".wacz")
                    file = store.open_output_stream(path)
                    package = zipfile.ZipFile(file, "w", zipfile.ZIP_STORED)
                    member, place, index = package.open(WARC, "w", force_zip64=True), 0, []
                data = gzip.compress(warc_record(page, url, html.encode(), refers_to), 5, mtime=0)
                member.write(data)
                index.append(json.dumps({"page": page, "offset": place, "length": len(data)}))
                place += len(data)
        if file is not None:
            member.close()
            with package.open(INDEX, "w", force_zip64=True) as listing:
                listing.write(gzip.compress("\n".join(index).encode(), mtime=0))
            package.close()
            file.close()
            yield pa.RecordBatch.from_pydict({"package": [address], "bytes": pa.array([store.get_file_info(path).size], pa.int64()), "records": pa.array([len(index)], pa.int64())})

    return cut_lineage(rows.mapInArrow(write, "package string, bytes long, records long"), new_work_dir(pages.sparkSession, "packages"))


def read_packages(packages: DataFrame) -> DataFrame:
    """Per record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                members = stored_members(address, size)
                start, spans = members[WARC][0], []
                for line in gzip.decompress(read_range(address, *members[INDEX])).decode().split("\n"):
                    entry = json.loads(line)
                    if not spans or spans[-1][1] >= READ_BYTES:
                        spans.append([start + entry["offset"], 0])
                    spans[-1][1] += entry["length"]
                yield pa.RecordBatch.from_pydict({"package": [address] * len(spans), "place": pa.array([s for s, _ in spans], pa.int64()), "length": pa.array([n for _, n in spans], pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, place, length in zip(*(c.to_pylist() for c in batch.columns)):
                data, rows = read_range(address, place, length), []
                while data:
                    unzip = zlib.decompressobj(31)
                    warc, http, payload = read_record(unzip.decompress(data))
                    data = unzip.unused_data
                    digest, kind = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record {warc['warc-record-id']} in {address}")
                    number = [int(x[len("<urn:page:") : -1]) if x and x != "<urn:page:>" else None for x in (warc["warc-record-id"], warc.get("warc-refers-to"))]
                    rows.append({"page_id": number[0], "payload_bytes": int(http["content-length"]), "payload_digest": digest, "record_type": kind, "refers_to": number[1]})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    tasks = packages.sparkSession.sparkContext.defaultParallelism * 4
    spans = packages.select("package", "bytes").mapInArrow(locate, "package string, place long, length long").repartition(tasks, "package", "place")
    return spans.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
