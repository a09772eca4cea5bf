"""Write web pages to Zstandard-compressed WARC archives, and read such archives back.

An archive begins with a skippable frame that holds the compression dictionary; every record after it is a frame
of its own, so a reader can begin at any record.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.llm.text import stored
from capacity_kb.session import fresh_dir, ship_package
from capacity_kb.sources import read_table

#: Begins the frame that holds the dictionary, and any compressed frame.
DICTIONARY_MAGIC, FRAME_MAGIC = 0x184D2A5D, 0xFD2FB528

#: An archive is closed beyond this size.
ARCHIVE_BYTES = 256 << 20
#: An archive's dictionary is trained on its own first records, up to these bounds.
DICTIONARY_BYTES, SAMPLE_RECORDS, SAMPLE_BYTES = 32 << 10, 200, 4 << 20

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ = 1 << 20


def _record(row: dict, date: str) -> bytes:
    """One WARC record: an HTTP response, or a revisit that has its header alone."""
    payload = (row["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    header = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
              "WARC-Date": date, "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
              "WARC-Payload-Digest": f"sha1:{digest}"}
    if row["url"] is not None:
        header["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"])
    if revisit:
        header |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": IDENTICAL}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few or too short records: they serve as they are
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES])


def _archived(folder: str, date: str, most: int):
    """Write a task's rows to archives of their own names, so a repeated attempt can't damage another's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        records = (_record(row, date) for batch in batches for row in batch.to_pylist())
        while True:
            samples: list[bytes] = []
            for record in records:
                samples.append(record)
                if len(samples) >= SAMPLE_RECORDS or sum(map(len, samples)) >= SAMPLE_BYTES:
                    break
            if not samples:
                return
            name, n = f"{uuid.uuid4().hex}.warc.zst", 0
            words = _dictionary(samples)
            press = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True).compress
            with files.open_output_stream(f"{base}/{name}") as out:
                held = words.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(held)) + held)
                for record in samples:
                    out.write(press(record))
                    n += 1
                while out.tell() < most and (record := next(records, None)) is not None:
                    out.write(press(record))
                    n += 1
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([n], pa.int64())], names=["archive", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every page (page_id, url, html) and return the archives: (archive, records).

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest page_id holds the
    payload; the others revisit it. A null html is an empty payload. Pages without an id hold their own payload.
    Only the archives returned count; others in the folder are left from lost attempts.
    """
    spark = pages.sparkSession
    ship_package(spark)
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(payload).alias("digest"))
    light = pages.select("page_id", "digest").where(F.octet_length(payload) >= min_bytes)
    holders = light.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = light.join(holders, "digest").where("page_id != refers_to").distinct()
    rows = pages.join(revisits, ["page_id", "digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(spark, rows.mapInArrow(_archived(folder, date, archive_bytes), "archive string, records long"), "archives")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields, names in lower case, and the block of a record; ValueError if it is damaged."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not gap or not version.startswith("WARC/1."):
        raise ValueError("a record doesn't begin with a WARC header")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields):
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    if not fields["content-length"].isdigit() or rest[int(fields["content-length"]):] != b"\r\n\r\n":
        raise ValueError(f"the length of record {fields['warc-record-id']} is not its Content-Length")
    return fields, rest[:-4]


def archive_frames(stream) -> Iterator[tuple[int, bytes]]:
    """Each record of an archive, with the place of its frame; ValueError if the archive is damaged or cut off."""
    magic, size = struct.unpack("<II", head) if len(head := stream.read(8)) == 8 else (0, 0)
    words = stream.read(size) if magic == DICTIONARY_MAGIC else b""
    if magic != DICTIONARY_MAGIC or len(words) != size:
        raise ValueError("the archive doesn't begin with its dictionary")
    if words[:4] == struct.pack("<I", FRAME_MAGIC):
        words = zstandard.ZstdDecompressor().decompress(words)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
    at, data = 8 + size, stream.read(_READ)
    while data:
        frame, parts, begin = reader.decompressobj(), [], at
        while not frame.eof:
            if not data:
                raise ValueError(f"the archive ends within the frame at {begin}")
            parts.append(frame.decompress(data))
            at += len(data) - len(frame.unused_data)
            data = frame.unused_data or stream.read(_READ)
        yield begin, b"".join(parts)


def _records(payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("position", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())),
                            ("http", pa.string()), ("payload", pa.binary())])

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [()] * 5, schema, strict=True)],
                                   schema=schema)

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, name = pyarrow.fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with files.open_input_stream(name) as stream:
                for at, record in archive_frames(stream):
                    fields, block = parse_record(record)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    rows.append((path, at, list(fields.items()), http.decode("utf-8", "replace"), payload if payloads else None))
                    size += len(payload) * payloads + 1000
                    if size > 8 * _READ:
                        yield batch_of(rows)
                        rows, size = [], 0
            yield batch_of(rows)

    return run


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives named in the column ``archive``, as many at once as there are cores.

    Returns a row per record: archive, position of its frame, WARC fields by lower-case name, HTTP header and
    payload (null unless ``payloads``). A damaged archive raises ValueError.
    """
    ship_package(archives.sparkSession)
    paths = archives.select("archive")
    # A number of its own for the partitions, because the few bytes of all paths would otherwise make one task.
    paths = paths.repartitionByRange(max(paths.count(), 1), "archive")
    return paths.mapInArrow(_records(payloads), "archive string, position long, fields map<string,string>, http string, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record says of its payload."""
    archives = write_archives(read_table(spark, root, "pages"), fresh_dir(spark, "warc"))
    fields = F.col("fields")

    def page(name: str) -> Column:
        return F.regexp_extract(fields[name], r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return read_archives(archives, payloads=False).select(
        page("warc-record-id").alias("page_id"),
        F.regexp_extract("http", r"Content-Length: (\d+)", 1).cast("long").alias("payload_bytes"),
        F.substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        fields["warc-type"].alias("record_type"), page("warc-refers-to").alias("refers_to"))
