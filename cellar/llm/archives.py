"""Web archives in ZIP packages, read record by record where they lie.

A package is a ZIP file with stored (not compressed) members of WARC records,
each gzipped by itself, and an index that names each record's place.  The reader
takes the ZIP directory from the end of the file, finds the archives and the
indexes, and then reads only the bytes of the records, in parallel.  Nothing is
extracted.  ZIP64 fields are read and written, so members may pass 4 GB.

Packages written elsewhere can hold several archives and indexes in JSON or CDXJ
lines, gzipped or not.  Records that no index lists are not read.

Files are opened through Arrow's file systems, which reach local, HDFS, S3 and
GCS paths from the executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.text import saved, small
from cellar.session import new_work_path

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Bytes of records after which a task starts the next package.
PACKAGE_BYTES = 1 << 30
#: Bytes that one read of neighbouring records takes at most, unless one record is larger.
READ_BYTES = 8 << 20
#: Such reads that a task makes at least, where there are enough for all cores.
PLACES_PER_TASK = 16
BROADCAST_ROWS = 100_000
PLACES = "package string, at long, length long"
RECORDS = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _line(value: str | None) -> str:
    """A header value without control characters, which are percent-encoded like the percent sign."""
    return re.sub(r"[\x00-\x20\x7f%<>]", lambda m: f"%{ord(m[0]):02X}", value or "")


def _plain(value: str) -> str:
    return re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), value)


def warc_record(record_id: str | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    """One gzipped record.  A revisit keeps the HTTP headers, size included, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        *([] if record_id is None else [f"WARC-Record-ID: <urn:record:{_line(record_id)}>"]),
        f"WARC-Target-URI: {_line(url)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:record:{_line(refers_to)}>",
        ]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 2, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of :data:`RECORDS` of one gzipped record."""
    raw = gzip.decompress(data)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    size = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    size = int(size[1]) if size else len(payload)
    if kind == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest or found, size):
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is damaged: its payload does not match its digest")
        digest = found
    name = lambda field: _plain(fields[field].strip("<>").removeprefix("urn:record:")) if field in fields else None
    return {
        "record_id": name("WARC-Record-ID"),
        "record_type": kind,
        "url": _plain(fields.get("WARC-Target-URI", "")),
        "refers_to": name("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if kind == "response" else None,
    }


def _package_writer(folder: str, package_bytes: int):
    """A function that writes the records of a task and returns the packages it finished."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            # A name of its own for each attempt: packages of a lost task are never listed.
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(posixpath.join(root, name)) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as member:
                    while row is not None and at < package_bytes:
                        payload = row["payload"] or b""
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        record = warc_record(row["record_id"], row["url"], payload, len(payload), digest, row["refers_to"])
                        member.write(record)
                        index.append((at, len(record)))
                        at += len(record)
                        row = next(rows, None)
                with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
                    for offset, length in index:
                        member.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
            yield pa.record_batch({"package": [f"{folder}/{name}"], "records": pa.array([len(index)], pa.int64())})

    return write


def write_packages(records: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write (record_id, url, payload, refers_to) as packages in ``folder`` and list them (package, records).

    A null payload is written as an empty one; a null record_id is left out and read back as null.  Rows with ``refers_to`` become
    revisit records.  The list is stored in the work folder, and only packages
    on it count: a task that runs again leaves its earlier file unlisted.
    """
    spark = records.sparkSession
    columns = [F.col("record_id").cast("string"), F.col("url").cast("string"), F.col("payload").cast("binary"), F.col("refers_to").cast("string")]
    written = new_work_path(spark, "packages")
    records.select(*columns).mapInArrow(_package_writer(folder, package_bytes), "package string, records long").write.parquet(written)
    return spark.read.schema("package string, records long").parquet(written)


def zip_members(read, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member's data, by name.

    ``read(at, length)`` reads bytes of the file.  Only the directory at the
    end and the members' short local headers are read.
    """
    tail_at = max(0, size - 22 - 65_535 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no directory")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if tail[end - 20 : end - 16] == b"PK\x06\x07" and (count == 0xFFFF or 0xFFFFFFFF in (length, start)):
        (at,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        length, start = struct.unpack("<QQ", read(at, 56)[40:56])
    directory, members, at = read(start, length), {}, 0
    while at < length:
        flags, method = struct.unpack("<HH", directory[at + 8 : at + 12])
        packed, full, names, extras, notes = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        (header,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + names].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, own = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: the 8-byte values of those fields that are full, in this order
                values = iter(struct.unpack(f"<{own // 8}Q", extra[4 : 4 + own // 8 * 8]))
                full, packed, header = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + own :]
        if method == 0:
            names_here, extras_here = struct.unpack("<HH", read(header + 26, 4))
            members[name] = (header + 30 + names_here + extras_here, packed)
        at += 46 + names + extras + notes
    return members


def _opened(path: str):
    store, at = fs.FileSystem.from_uri(path)
    return store.open_input_file(at)


def _indexed(lines: bytes) -> Iterator[tuple[str | None, int, int]]:
    """(archive or None, offset, length) of each index line that has a JSON part; CDXJ lines have a key before it."""
    for line in lines.splitlines():
        start = line.find(b"{")
        entry = json.loads(line[start:]) if start >= 0 else {}
        if "offset" in entry and "length" in entry:
            yield entry.get("filename"), int(entry["offset"]), int(entry["length"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packages to the places of their records: neighbouring records together, READ_BYTES at a time."""
    for batch in batches:
        for path in batch["package"].to_pylist():
            with _opened(path) as file:
                members = zip_members(lambda at, length: file.read_at(length, at), file.size())
                archives = {posixpath.basename(name): at for name, (at, _) in members.items() if name.startswith("archive/")}
                records = set()
                for name, (at, length) in members.items():
                    if name.startswith("indexes/") and length:
                        lines = file.read_at(length, at)
                        for archive, offset, size in _indexed(gzip.decompress(lines) if lines[:2] == b"\x1f\x8b" else lines):
                            # An index of a single archive need not name it.
                            start = next(iter(archives.values())) if archive is None and len(archives) == 1 else archives[posixpath.basename(archive or "")]
                            records.add((start + offset, size))
            spans: list[list[int]] = []
            for start, size in sorted(records):
                if spans and sum(spans[-1]) == start and spans[-1][1] + size <= READ_BYTES:
                    spans[-1][1] += size
                else:
                    spans.append([start, size])
            if spans:
                at, length = zip(*spans, strict=True)
                yield pa.record_batch({"package": [path] * len(spans), "at": pa.array(at, pa.int64()), "length": pa.array(length, pa.int64())})


def _record_reader(payloads: bool):
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string()) for n, t in (x.split() for x in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                with _opened(place["package"]) as file:
                    data = file.read_at(place["length"], place["at"])
                rows = []
                while data:
                    one = zlib.decompressobj(wbits=31)
                    one.decompress(data)
                    row = parse_record(data[: len(data) - len(one.unused_data)])
                    rows.append(row if payloads else row | {"payload": None})
                    data = one.unused_data
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """The records (:data:`RECORDS`) of packages, listed in a column ``package``.

    The records' places are spread over all tasks, so one large package is read
    by many.  ``payloads=False`` checks the payloads but leaves them out.
    """
    places = saved(packages.select("package").repartition("package").mapInArrow(_places, PLACES), "record-places")
    # The rows are tiny and what they stand for is not, so Spark cannot tell how many tasks they need.
    count, cores = places.count(), packages.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(count, 2 * cores), count // PLACES_PER_TASK)
    return places.repartition(tasks).mapInArrow(_record_reader(payloads), RECORDS)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(record_id, url, payload, refers_to) of (page_id, url, html), repeated payloads referring to the first.

    Of equal payloads of ``least_bytes`` or more, the page with the smallest
    page_id is kept in full.  Pages that share that page_id are kept too.
    """
    payload: Column = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digest = F.sha2(payload, 256)
    repeated = (
        pages.where(F.octet_length(payload) >= least_bytes)
        .groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1 and first_id is not null")
        .select("digest", "first_id")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(), F.col("first_id"))
    return (
        pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest"))
        .join(small(repeated, BROADCAST_ROWS), "digest", "left")
        .select(F.col("page_id").alias("record_id"), "url", "payload", refers_to.alias("refers_to"))
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    packages = write_packages(with_revisits(pages), new_work_path(spark, "archives"))
    return read_packages(packages, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url",
    )
