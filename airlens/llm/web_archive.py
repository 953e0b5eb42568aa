"""WARC archives of pages in seekable Zstandard files, with an index of record positions.

Records are grouped into frames that decompress on their own.  A seek table at the
end of a file, itself a frame that decompressors skip, lists the sizes of all frames, and
the index maps each record to its frame and its place inside it.  So one record costs
one read of the table and one frame.

Payloads that repeat are stored once: the page with the largest id holds the
response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads under this size are stored in full each time.
LEAST_SHARED_BYTES = 1000
#: Uncompressed bytes after which a frame, and a file, is closed.
FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 27

# Numbers of the seekable format: its skippable frame, and the end of its table.
_TABLE_FRAME, _TABLE_END = 0x184D2A5E, 0x8F92EAB1

INDEX_SCHEMA = "page_id bigint, path string, frame int, first bigint, length bigint"
_RECORD_ID = "urn:page:"


def plan_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, url, payload, digest, refers_to)``; ``refers_to`` is NULL for responses.

    A NULL html is an empty payload.  Rows that repeat the id of a response are
    responses too, since a record cannot refer to its own id.  A NULL id counts as the smallest.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), payload.alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    first = pages.select(F.col(key).alias("page_id"), payload.alias("payload")) \
        .where(F.octet_length("payload") >= LEAST_SHARED_BYTES) \
        .groupBy(F.sha1("payload").alias("digest")).agg(F.max("page_id").alias("top"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").drop("n")
    return rows.join(first, "digest", "left") \
        .select("page_id", "url", "payload", "digest",
                F.when(~F.col("page_id").eqNullSafe(F.col("top")), F.col("top")).alias("refers_to"))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit has no block but names the full payload's size and digest."""
    block = b"" if refers_to is not None else payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{_RECORD_ID}{'' if page_id is None else page_id}>"),
              ("WARC-Target-URI", " ".join((url or "").split())), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Payload-Length", len(payload)), ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<{_RECORD_ID}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record, and its block under ``block``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    found = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return found | {"block": rest[:int(found["Content-Length"])]}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame of a file, from the (compressed, plain) size of each frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _TABLE_END)
    return struct.pack("<II", _TABLE_FRAME, len(body)) + body


def read_frames(data: bytes) -> Iterator[bytes]:
    """The plain content of each frame, found through the seek table."""
    count, _, end = struct.unpack("<IBI", data[-9:])
    if end != _TABLE_END:
        raise ValueError("no seek table at the end of the file")
    at, table = 0, len(data) - 9 - 8 * count
    for packed, plain in struct.iter_unpack("<II", data[table:len(data) - 9]):
        yield zstandard.ZstdDecompressor().decompress(data[at:at + packed], max_output_size=plain)
        at += packed


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (see :func:`plan_records`) to files under ``folder``; return the index.

    Every task writes files with names of their own, and the index, committed last,
    names only those of the tasks that succeeded.  So a task that is lost and run again leaves
    at most a file that nothing refers to.  ``folder`` must be one that all executors share.
    """

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(f"{folder}/records")
        store.create_dir(root)
        press = zstandard.ZstdCompressor(level=3)
        out, sizes, written, frame, places = None, [], 0, bytearray(), []

        def flush() -> None:
            nonlocal written, frame
            packed = press.compress(bytes(frame))
            out.write(packed)
            sizes.append((len(packed), len(frame)))
            written, frame = written + len(frame), bytearray()

        def close() -> pd.DataFrame:
            nonlocal out, sizes, written, places
            if frame:
                flush()
            out.write(seek_table(sizes))
            out.close()
            index = pd.DataFrame(places, columns=["page_id", "frame", "first", "length"]).assign(path=name)
            out, sizes, written, places = None, [], 0, []
            return index.astype({"page_id": "Int64"})[["page_id", "path", "frame", "first", "length"]]

        for batch in batches:
            for page_id, url, payload, digest, refers_to in batch.itertuples(index=False, name=None):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                record = warc_record(page_id, url, bytes(payload), digest, refers_to)
                places.append((page_id, len(sizes), len(frame), len(record)))
                frame += record
                if len(frame) >= FRAME_BYTES:
                    flush()
                if written >= FILE_BYTES:
                    yield close()
        if out is not None:
            yield close()

    records.mapInPandas(files, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return records.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read every indexed record back: id, payload size and digest, type, and what it refers to.

    Sizes and digests of responses are taken from the stored payloads, those of
    revisits from their fields.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(f"{folder}/records")
        for batch in batches:
            for name, places in zip(batch["path"], batch["places"]):
                with store.open_input_file(f"{root}/{name}") as file:
                    frames = read_frames(file.read())
                rows, at, frame = [], -1, b""
                for place in sorted(places, key=lambda p: (p["frame"], p["first"])):
                    while at < place["frame"]:
                        at, frame = at + 1, next(frames)
                    found = parse_record(frame[place["first"]:place["first"] + place["length"]])
                    own, other = (found.get(k, "")[len(_RECORD_ID) + 1:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    revisit = found["WARC-Type"] == "revisit"
                    rows.append((int(own) if own else None,
                                 int(found["Payload-Length"]) if revisit else len(found["block"]),
                                 found["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                                 else hashlib.sha1(found["block"]).hexdigest(),
                                 found["WARC-Type"], int(other) if other else None))
                columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    # One row per file, whose size and so number of records is bounded when it is written.
    by_file = index.groupBy("path").agg(F.collect_list(F.struct("frame", "first", "length")).alias("places"))
    # The index is small, so Spark would read many large files in one task.
    by_file = by_file.repartition(max(1, index.select("path").distinct().count()), "path")
    return by_file.mapInPandas(records, "page_id bigint, payload_bytes bigint, payload_digest string,"
                                        "record_type string, refers_to bigint")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to archives under ``folder`` and return what reading them back gives."""
    return read_archives(write_archives(plan_records(pages), folder), folder)


def open_record(spark: SparkSession, folder: str, page_id: int) -> dict:
    """One record by id, through the index and its frame."""
    place = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").where(F.col("page_id") == page_id).first()
    store, root = fs.FileSystem.from_uri(f"{folder}/records")
    with store.open_input_file(f"{root}/{place['path']}") as file:
        size = file.size()
        count, _, _ = struct.unpack("<IBI", file.read_at(9, size - 9))
        sizes = list(struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)))
        packed, plain = sizes[place["frame"]]
        data = file.read_at(packed, sum(x[0] for x in sizes[:place["frame"]]))
    frame = zstandard.ZstdDecompressor().decompress(data, max_output_size=plain)
    return parse_record(frame[place["first"]:place["first"] + place["length"]])
