"""Web archives with one Zstandard dictionary per file.

Each archive starts with a skippable frame that holds a dictionary built from
the records of that archive; every record is then compressed in a frame of its
own, so a reader can start at any record. Pages with equal content are stored
once: the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import new_run_dir
from matchday.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds a dictionary
DICTIONARY_BYTES = 64_000
SAMPLE_BYTES = 4_000_000  # records that a dictionary is built from
ID = "urn:page:"
PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def archive_plan(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide how each page is stored: adds ``payload``, ``digest`` and ``response_id``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the largest page_id is the response, whose id the others carry. Smaller
    payloads are all responses. A null html is an empty payload. Rows that
    repeat both page_id and payload are stored alike; a page without an id is
    a revisit if a copy has one, and else a response."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    # Only digests and ids are grouped. The contents move once, to the few digests that have copies.
    shared = pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("copies")
    )
    copies = shared.where("copies > 1").select(F.col("digest").alias("_digest"), "response_id")
    return pages.join(copies, F.col("digest") == F.col("_digest"), "left").drop("_digest")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, response: int | None, date: str) -> bytes:
    revisit = response is not None and response != page_id
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: <{ID}{response}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train on the records; too few of them serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(sample)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(planned: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write planned pages as ``.warc.zst`` files below ``folder``.

    ``folder`` is a path or URI that every executor reaches; ``date`` is the
    capture time for the records. Returns ``path`` and ``records`` of each file.
    A file appears under its name only when complete, and a task that runs again
    replaces it with the same records. No pages give no files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(row["page_id"], row["url"], row["payload"],
                    base64.b32encode(bytes.fromhex(row["digest"])).decode(), row["response_id"], date)
            for batch in batches for row in batch.to_pylist()
        )
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        path = f"{root}/pages-{task.partitionId():06d}.warc.zst"
        draft = f"{path}.{task.taskAttemptId()}"
        words = _dictionary(sample)
        compressor, count = zstandard.ZstdCompressor(dict_data=words), 0
        with store.open_output_stream(draft, compression=None) as out:
            data = words.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            for some in (sample, records):
                for record in some:
                    out.write(compressor.compress(record))
                    count += 1
        store.move(draft, path)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], names=["path", "records"])

    # Pages stay in the tasks that the plan puts them in; their order makes a repeated task write the same file.
    return planned.sortWithinPartitions("digest", "page_id", "url").mapInArrow(write, "path string, records long")


def _records(file: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    words = zstandard.ZstdCompressionDict(file.read(size))
    reader = zstandard.ZstdDecompressor(dict_data=words).stream_reader(file, read_across_frames=True)
    text = io.BufferedReader(reader, 1 << 20)
    while line := text.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError("a record does not start where the one before ends")
        headers = {}
        while (line := text.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        block = text.read(int(headers["Content-Length"]))
        if text.read(4) != b"\r\n\r\n":
            raise ValueError("a record is cut short")
        yield headers, block


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Read the records of archives (``path``) back, checking each payload's digest.

    Returns ``page_id``, ``payload_bytes`` (of the full payload, also for a
    revisit), ``payload_digest``, ``record_type``, ``refers_to`` and ``payload``
    (null for a revisit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ])
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(path, compression=None) as file:
                for headers, block in _records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = headers["WARC-Type"] == "revisit"
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{path}: a payload does not match its digest")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    page, response = (
                        headers.get(name, "").strip("<>").removeprefix(ID) for name in ("WARC-Record-ID", "WARC-Refers-To")
                    )
                    rows.append((int(page) if page else None, length, digest, headers["WARC-Type"],
                                 int(response) if response else None, None if revisit else payload))
                    size += len(payload)
                    if size > SAMPLE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)

    return files.repartition(max(files.count(), 1), "path").mapInArrow(read, PAGE)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, then list the records as read back from the files."""
    folder = new_run_dir(spark, "archives")
    write_archives(archive_plan(read_table(spark, tables, "pages")), f"{folder}/warc").write.parquet(f"{folder}/files")
    return read_archives(spark.read.parquet(f"{folder}/files"), f"{folder}/warc").drop("payload")
