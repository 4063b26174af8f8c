"""Web archives packed as ZIP files: writing pages and reading records in place.

Each ZIP holds a WARC file of records compressed one by one and an index with
every record's offset and length.  Both are *stored*, not compressed again, so a
record is a byte range of the ZIP.  The reader finds the members through the ZIP's
central directory (or its 64-bit form) and reads only the ranges it needs; nothing
is extracted.

Tasks write archives under fresh names and report those they finished, so a task
that ran twice leaves an unlisted file behind but no record is read twice.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.sinks.versioned import materialize, new_run_id, work_root

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# An archive is closed after this many bytes, and read in ranges of about this size.
ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths with one slash.
    return fs.FileSystem.from_uri("file:///" + path[5:].lstrip("/") if path.startswith("file:") else path)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which holds no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode("utf-8") + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` as archives into ``folder``; returns their paths."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open_folder(folder)
        files.create_dir(base, recursive=True)
        rows = (row for batch in batches for i in range(0, batch.num_rows, 256) for row in batch.slice(i, 256).to_pylist())
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            with files.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                index, at = [], 0
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < ARCHIVE_BYTES:
                        record = warc_record(row["page_id"], row["url"], (row["html"] or "").encode("utf-8"), row["refers_to"], date)
                        data.write(record)
                        entry = json.dumps({"url": row["url"], "offset": at, "length": len(record)})
                        index.append(f"{row['page_id']} {date} {entry}\n")
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(index))
            yield pa.record_batch({"path": pa.array([f"{folder}/{name}"])})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string")


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of every stored member's bytes, from the central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", file.read_at(56, at), 40)
    directory, at, found = file.read_at(length, start), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8")
        extra, at = directory[at + 46 + name_size :][:extra_size], at + 46 + name_size + extra_size + comment_size
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            # The local header repeats the name and has extra fields of its own length.
            name_size, extra_size = struct.unpack("<HH", file.read_at(4, header + 26))
            found[name] = (header + 30 + name_size + extra_size, packed)
    return found


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of whole records in each archive, by its index."""
    for path in (path for batch in batches for path in batch.column("path").to_pylist()):
        files, name = _open_folder(path)
        with files.open_input_file(name) as file:
            members = zip_members(file)
            (start, _), (index, size) = members[DATA], members[INDEX]
            runs: list[tuple[int, list[int]]] = []
            for line in file.read_at(size, index).splitlines():
                entry = json.loads(line.split(b" ", 2)[2])
                if not runs or start + entry["offset"] - runs[-1][0] >= RANGE_BYTES:
                    runs.append((start + entry["offset"], []))
                runs[-1][1].append(entry["length"])
        yield pa.record_batch({
            "path": pa.array([path] * len(runs), pa.string()), "offset": pa.array([at for at, _ in runs], pa.int64()),
            "sizes": pa.array([sizes for _, sizes in runs], pa.list_(pa.int64())),
        })


def parse_record(raw: bytes) -> dict:
    """The fields of an unpacked record that :func:`read_archives` returns."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(text) if (text := fields.get(name, "")[len("<urn:page:") : -1]) else None
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.decode("latin-1").rpartition("Content-Length: ")[2]),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


_RECORD = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
           "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_digest`` and ``payload_bytes`` (of the full payload)
    and, if asked for, ``payload``, null for revisits."""
    names = [name for name in _RECORD if payloads or name != "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            files, name = _open_folder(row["path"])
            with files.open_input_file(name) as file:
                packed = memoryview(file.read_at(sum(row["sizes"]), row["offset"]))
            records = []
            for size in row["sizes"]:
                records.append(parse_record(zlib.decompress(packed[:size], wbits=31)))
                packed = packed[size:]
            yield pa.record_batch({name: pa.array([r[name] for r in records], _RECORD[name]) for name in names})

    kinds = {"page_id": "long", "refers_to": "long", "payload_bytes": "long", "payload": "binary"}
    ranges = paths.select("path").mapInArrow(_ranges, "path string, offset long, sizes array<long>")
    return ranges.repartition("path", "offset").mapInArrow(read, ", ".join(f"{name} {kinds.get(name, 'string')}" for name in names))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` into archives in ``folder``; returns their paths.

    Of equal payloads the one with the smallest ``page_id`` is stored, the others
    refer to it.  A null ``html`` is an empty payload.  Rows that repeat the stored
    ``page_id``, and all rows of a payload without any ``page_id``, are stored too.
    """
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    stored = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    written = write_archives(rows.join(stored, "digest", "left").withColumn("refers_to", refers_to), folder)
    return materialize(written, "archive-paths")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list the records of the archives."""
    folder = f"{work_root(spark)}/chargewatch-archives/{new_run_id()}"
    paths = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(paths, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
