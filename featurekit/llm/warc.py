"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into frames that decompress on their own. The file ends with
the seek table of the seekable Zstandard format: a skippable frame with every
frame's compressed and decompressed size. An index maps each record to its
bundle, frame and place in the frame, so one record is read by decompressing
one frame; any Zstandard reader can still read the whole bundle.

Equal payloads are stored once: the record with the smallest page id is the
response, the others are revisits that refer to it. Payloads shorter than a
minimum are always stored.

Defined results: a null html is an empty payload; a null url is an empty target;
every record is dated with the time of archiving and has an id of its own, so
repeated page ids stay separate records (a repeat of the response row is a
response too); pages with a null id are stored as responses.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.storage import new_folder, read_file, store, write_file

#: Magic numbers of the seekable Zstandard format: skippable frame, seek table.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

INDEX = ("page_id long, file string, frame int, frame_start long, frame_bytes long, "
         "offset long, length long")
RECORDS = ("page_id long, record_type string, url string, payload_digest string, "
           "payload_bytes long, refers_to long, payload binary")


def seekable_bundle(frames: list[tuple[bytes, int]]) -> bytes:
    """Compressed frames, each with its decompressed size, and the seek table."""
    entries = b"".join(struct.pack("<II", len(data), size) for data, size in frames)
    table = entries + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return b"".join(data for data, _ in frames) + struct.pack(
        "<II", SKIPPABLE_MAGIC, len(table)) + table


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the seek table at the end."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table")
    places, start = [], 0
    for size, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count:-9]):
        places.append((start, size))
        start += size
    return places


def record_bytes(page: dict, date: str) -> bytes:
    """One WARC record with an id of its own; a revisit has no payload of its own."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["payload"]
    url = "".join(c for c in page["url"] if c not in "\r\n")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
             f"Page-ID: {'' if page['page_id'] is None else page['page_id']}", f"WARC-Target-URI: {url}", "Content-Type: text/html; charset=utf-8",
             f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
             f"Payload-Length: {page['payload_bytes']}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"Refers-To-Page: {page['refers_to']}"]
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of a decompressed frame, or of one record's bytes."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body - 4].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        end = body + int(fields["Content-Length"])
        page_id = fields["Page-ID"]
        yield {"page_id": int(page_id) if page_id else None, "record_type": fields["WARC-Type"],
               "url": fields["WARC-Target-URI"],
               "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
               "payload_bytes": int(fields["Payload-Length"]),
               "refers_to": int(fields["Refers-To-Page"]) if "Refers-To-Page" in fields else None,
               "payload": data[body:end] if fields["WARC-Type"] == "response" else None}
        at = end + 4


def write_bundles(pages: DataFrame, least_shared: int = 100, frame_size: int = 1 << 20,
                  bundle_size: int = 64 << 20) -> DataFrame:
    """Archive pages (page_id, url, html); returns the stored index, one row per record.

    Payloads of at least least_shared bytes are stored once. A frame ends when
    its records reach frame_size bytes, a bundle at bundle_size compressed bytes.
    """
    folder = new_folder(pages.sparkSession, "warc-bundles")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"))
    # only digests that occur more than once are joined back
    shared = rows.filter(F.col("payload_bytes") >= least_shared).groupBy("payload_digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    linked = rows.join(shared, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))).withColumn(
        "payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).drop("first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem = f"pages-{TaskContext.get().partitionId():06d}"
        compressor = zstandard.ZstdCompressor(level=3)
        frames, places, records, n_open, start = [], [], [], 0, 0

        def close_frame() -> None:
            nonlocal records, n_open, start
            data = b"".join(r for _, r in records)
            frames.append((compressor.compress(data), len(data)))
            offset = 0
            for page_id, record in records:
                places.append({"page_id": page_id, "frame": len(frames) - 1, "frame_start": start,
                               "frame_bytes": len(frames[-1][0]), "offset": offset,
                               "length": len(record)})
                offset += len(record)
            start += len(frames[-1][0])
            records, n_open = [], 0

        def close_bundle() -> pa.RecordBatch:
            nonlocal frames, places, start
            file = write_file(folder, stem, ".warc.zst", seekable_bundle(frames))
            index = pa.Table.from_pylist(
                [p | {"file": file} for p in places],
                pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()),
                           ("frame_start", pa.int64()), ("frame_bytes", pa.int64()),
                           ("offset", pa.int64()), ("length", pa.int64())]))
            frames, places, start = [], [], 0
            return index.combine_chunks().to_batches()[0]

        for batch in batches:
            for i in range(len(batch)):
                page = batch.slice(i, 1).to_pylist()[0]
                record = record_bytes(page, date)
                records.append((page["page_id"], record))
                n_open += len(record)
                if n_open >= frame_size:
                    close_frame()
                    if start >= bundle_size:
                        yield close_bundle()
        if records:
            close_frame()
        if frames:
            yield close_bundle()

    return store(linked.mapInArrow(write, INDEX), "warc-index")


def _records(found: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("refers_to", pa.int64()), ("payload", pa.binary())])
    yield from pa.Table.from_pylist(list(found), schema).to_batches()


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles, frame by frame through their seek tables."""
    files = index.select("file").distinct()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                bundle = read_file(file)
                for start, size in frame_places(bundle):
                    frame = zstandard.decompress(bundle[start:start + size])
                    yield from _records(parse_records(frame))

    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def read_record(file: str, frame_start: int, frame_bytes: int, offset: int, length: int) -> dict:
    """One record by its index row, decompressing only its frame."""
    from pyarrow import fs

    files, name = fs.FileSystem.from_uri(file)
    with files.open_input_file(name) as source:
        source.seek(frame_start)
        frame = zstandard.decompress(source.read(frame_bytes))
    return next(parse_records(frame[offset:offset + length]))
