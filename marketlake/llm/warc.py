"""Web archives of crawled pages: WARC records, each compressed alone with a shared dictionary.

Every archive starts with a skippable Zstandard frame that holds a dictionary built from the first
pages it archives. The records follow, one frame each, so that a reader can decompress any record
alone and small pages still compress well. A payload is stored once; its other captures are revisit
records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
import zstandard

from marketlake.operators.lookups import join_lookup
from marketlake.sources.store import new_run_folder

_DICTIONARY_FRAME = 0x184D2A5D
_DICTIONARY_BYTES = 64 * 1024
_SAMPLED_BYTES = 4 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SPACE = 0x6D61726B65746C61  # upper half of the record ids; the lower half is the page id

RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, archive string"
)


def _record_uri(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_RECORD_SPACE << 64 | page_id % (1 << 64))}>"


def _page_of(record_uri: str) -> int:
    low = uuid.UUID(record_uri.strip("<>").removeprefix("urn:uuid:")).int % (1 << 64)
    return low - (1 << 64) if low >> 63 else low


def build_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` names another page."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_uri(page_id)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", " ".join(url.split())))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _record_uri(refers_to)), ("WARC-Profile", _SAME_PAYLOAD)]
        payload = b""
    fields.append(("Content-Length", str(len(http) + len(payload))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8") + http + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record written by :func:`build_record` or any writer of the same profile."""
    head, _, block = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    sizes = [x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    refers_to = fields.get("warc-refers-to")
    return {
        "page_id": _page_of(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": None if refers_to is None else _page_of(refers_to),
        "payload_bytes": int(sizes[0]) if sizes else len(payload),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload": payload if refers_to is None else None,
    }


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on records; with too few to train on, their own bytes serve as one."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        raw = b"".join(records)[-_DICTIONARY_BYTES:].ljust(8, b" ")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(out: io.RawIOBase, records: Iterator[bytes]) -> int:
    """Writes the dictionary frame and one frame per record; returns the number of records."""
    sample, held = [], 0
    for record in records:
        sample.append(record)
        held += len(record)
        if held > _SAMPLED_BYTES:
            break
    dictionary = build_dictionary(sample)
    packed = zstandard.ZstdCompressor(level=3).compress(dictionary.as_bytes())
    out.write(struct.pack("<II", _DICTIONARY_FRAME, len(packed)) + packed)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    count = 0
    for part in (sample, records):
        for record in part:
            out.write(compressor.compress(record))
            count += 1
    return count


def read_archive(source: io.RawIOBase) -> Iterator[bytes]:
    """The records of an archive, one after the other, reading it once from start to end."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    data = zstandard.ZstdDecompressor().decompress(source.read(size))
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
    waiting = b""
    while waiting or (waiting := source.read(1 << 20)):
        frame, record = decompressor.decompressobj(), []
        while not frame.eof:
            if not waiting and not (waiting := source.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            record.append(frame.decompress(waiting))
            waiting = frame.unused_data if frame.eof else b""
        yield b"".join(record)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "2000-01-01T00:00:00Z",
    least_bytes: int = 0,
) -> DataFrame:
    """Archive every page under ``folder``, one file per task; returns path and records per file.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal payloads of at least
    ``least_bytes`` the one with the largest id is stored; the others become revisits of it. Rows that
    repeat that id are all stored. A null html is an empty payload, a null url is left out, rows
    without an id have no name to be archived under and are skipped, and an empty table gives no
    files. ``date`` is the capture time written into the records. A file is written under a name of
    its task attempt and moved into place when complete, so a repeated task replaces its own file.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.filter("page_id is not null").withColumn("payload_key", F.sha1("html"))
    # A payload's copies are dealt over many tasks, however many there are.
    shared = (
        rows.filter(F.octet_length("html") >= least_bytes)
        .groupBy("payload_key")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    refers_to = F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id"))
    rows = join_lookup(rows, shared, "payload_key", "stored_id", "page_id", pieces=32).select(
        "page_id", "url", "html", refers_to.alias("refers_to")
    )

    def written(batches):
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}.warc.zst"

        def records():
            for batch in batches:
                for at in range(batch.num_rows):
                    page_id, url, text, target = (column[at].as_py() for column in batch.columns)
                    yield build_record(page_id, url, text.encode("utf-8"), target, date)

        found = records()
        first = next(found, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        attempt = f"{root}/.{name}.{task.taskAttemptId()}"

        def rest():
            yield first
            yield from found

        with store.open_output_stream(attempt, compression=None) as out:
            count = write_archive(out, rest())
        store.move(attempt, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    return rows.mapInArrow(written, "archive string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the files in column ``archive``; revisits have no payload of their own."""

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as source:
                    rows, held = [], 0
                    for record in read_archive(source):
                        rows.append(parse_record(record) | {"archive": path})
                        held += len(record)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORDS.split(", "))])
    return archives.select("archive").mapInArrow(read, RECORDS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives on the storage that all executors share, as a URI."""
    folder = new_run_folder(spark, "warc")
    return folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
