"""Web archives in ZIP packages: write WARC records, and read them back without unpacking.

A package stores, uncompressed, one WARC member whose records are compressed one by one, and
an index of their places.  The reader finds the package's directory at its end (ZIP64 included), the members
through the directory, and the records through the index, and reads just those ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

RECORDS, INDEX = "records.warc.gz", "records.jsonl"
#: Ranges with less than this between them are read at once.
GAP, MOST_READ = 64 << 10, 8 << 20


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit with the response's headers only."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
            "WARC-Target-URI": "".join((url or "").split()), "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(),
            "Content-Type": "application/http; msgtype=response"}
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    else:
        block += payload
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(data: bytes) -> dict:
    """Page, type, payload and digest of a compressed record.  A revisit has no payload of its own."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(x.split(b": ", 1) for x in http.split(b"\r\n")[1:])[b"Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        found = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(found) if found else None

    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest,
            "refers_to": page("WARC-Refers-To")}


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member, from the package's central directory."""

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 22 - 65535 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    entries, length, start = struct.unpack("<H2I", tail[end + 10:end + 20])
    if entries == 0xFFFF or 0xFFFFFFFF in (length, start):
        where, = struct.unpack("<Q", tail[end - 12:end - 4])
        entries, length, start = struct.unpack("<3Q", read(where, 56)[32:56])
    directory, at, found = read(start, length), 0, {}
    for _ in range(entries):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_n, extra_n, note_n = struct.unpack("<2I3H", directory[at + 20:at + 34])
        offset, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n:at + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack("<2H", extra[:4])
            if kind == 1:  # the 64-bit values of those fields that are full
                values = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full, packed, offset = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra = extra[4 + n:]
        if method == 0:
            own_name, own_extra = struct.unpack("<2H", read(offset + 26, 4))
            found[name] = (offset + 30 + own_name + own_extra, packed)
        at += 46 + name_n + extra_n + note_n
    return found


def read_ranges(file, ranges: list[tuple[int, int]]):
    """The bytes of sorted ranges; near ones are read together."""
    at = 0
    while at < len(ranges):
        upto = at + 1
        while (upto < len(ranges) and ranges[upto][0] - sum(ranges[upto - 1]) <= GAP
               and sum(ranges[upto]) - ranges[at][0] <= MOST_READ):
            upto += 1
        file.seek(ranges[at][0])
        data = file.read(sum(ranges[upto - 1]) - ranges[at][0])
        for start, length in ranges[at:upto]:
            yield data[start - ranges[at][0]:start - ranges[at][0] + length]
        at = upto


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, package_bytes: int = 16 << 20) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and return the packages' paths.

    The payload is the html in UTF-8; null counts as empty.  Of equal payloads with ``least_bytes`` or more, the
    one with the largest ``page_id`` is a response and the others revisit it; a null ``page_id`` is always a
    response.  ``folder`` is a path or URI that all executors reach.  Each attempt of a task writes
    packages of its own; only those of the attempt that counted are returned.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html")).withColumn("digest", F.sha1("html"))
    copies = (pages.filter((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    pages = pages.join(copies, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("response"), F.col("response")).alias("refers_to"))

    def run(batches):
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        records, index, size = [], [], 0

        def package() -> pa.RecordBatch:
            held, name = io.BytesIO(), f"{uuid.uuid4().hex}.zip"
            with zipfile.ZipFile(held, "w", zipfile.ZIP_STORED) as archive:
                archive.writestr(RECORDS, b"".join(records))
                archive.writestr(INDEX, "\n".join(index))
            with files.open_output_stream(f"{base}/{name}") as out:
                out.write(held.getbuffer())
            return pa.record_batch({"path": [f"{folder}/{name}"], "records": [len(records)]})

        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, html, refers_to = (c[row].as_py() for c in batch.columns)
                record = warc_record(page_id, url, html, refers_to)
                index.append(json.dumps({"page_id": page_id, "offset": size, "length": len(record)}))
                records.append(record)
                size += len(record)
                if size >= package_bytes:
                    yield package()
                    records, index, size = [], [], 0
        if records:
            yield package()

    return cut_lineage(pages.mapInArrow(run, "path string, records long"), "archive_paths")


#: Up to this many packages are read by a task each; of more, a task reads eight.
PACKAGE_TASKS = 1000
RECORD = ("page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the packages named in ``path``, one row each.

    Returns ``page_id, url, record_type`` (response or revisit), ``payload`` (null for revisits), ``payload_bytes`` and
    ``payload_digest`` (bare hex SHA-1) of the full payload, and ``refers_to`` (the response's ``page_id`` for revisits).
    A payload that does not match its digest raises an error.
    """

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, local = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_file(local) as file:
                    members = zip_members(file, file.size())
                    index = next(read_ranges(file, [members[INDEX]])).decode()
                    places = [json.loads(line) for line in index.split("\n") if line]
                    rows, size = [], 0
                    for data in read_ranges(file, sorted((members[RECORDS][0] + p["offset"], p["length"]) for p in places)):
                        rows.append(parse_record(data))
                        size += rows[-1]["payload_bytes"]
                        if size > MOST_READ:
                            yield _rows(rows)
                            rows, size = [], 0
                    if rows:
                        yield _rows(rows)

    # A few bytes of paths stand for whole packages, so the number of tasks follows from the number of packages.
    packages = archives.count()
    return archives.select("path").repartition(max(1, min(packages, PACKAGE_TASKS), packages // 8)).mapInArrow(run, RECORD)


def _rows(rows: list[dict]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
        ("page_id", number), ("url", text), ("record_type", text), ("payload", pa.binary()), ("payload_bytes", number),
        ("payload_digest", text), ("refers_to", number)]))
