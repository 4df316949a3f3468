"""WARC archives: write pages as records and read archives back by their boundaries.

Writing: one record per page with an HTTP block. Of equal payloads of at least
``REVISIT_MIN_BYTES`` the smallest page id keeps the payload; the others become
revisit records that refer to it.

Reading: tasks take every ``WARC/1.`` in a file for a possible record and note
its offset with that of the record that would follow. Starting at the start of
the file, pointer jumping along these links keeps the reachable records only, so
a header quoted inside a payload is never read as one. Only these are read and hashed.

A null page counts as empty. Repeated rows of the page that keeps the payload
are written as responses too. Files hold ``RECORDS_PER_FILE`` records at most; a
file is read by one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.common import ARROW_BATCH_BYTES, load, map_batches, small_or_shuffled
from tickcast.session import new_work_dir

REVISIT_MIN_BYTES = 100
RECORDS_PER_FILE = 2_000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORDS = ("path string, at bigint, next bigint, record_type string, record_id string, "
           "target_uri string, refers_to string, payload_digest string, payload_bytes bigint, "
           "payload binary")
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
BLANK_LINE = re.compile(rb"\r\n(?=\r\n)")
LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?=\r\n)", re.IGNORECASE)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``(page_id, url, html)`` rows as uncompressed WARC files below ``folder``."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": F.sha2("html", 256), "bytes": F.octet_length("html")})
    shared = (pages.where(F.col("bytes") >= REVISIT_MIN_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first_id"))
    pages = pages.join(small_or_shuffled(shared), "digest", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(),
                         F.lit(False))
    block = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "html"))

    def field(name, value):
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        field("WARC-Refers-To", F.when(revisit, F.concat(
            F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Payload-Length", F.col("bytes").cast("string")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    (pages.select(record.alias("record")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def candidates(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every possible record of a file: where it and its block start, and where the next record would.

    The ends of headers and the lengths are looked up among all of the file, each found
    by one scan, so that quoted headers cost no more than other text.
    """
    starts = np.array([m.start() for m in MAGIC.finditer(content)], np.int64)
    blanks = np.array([m.start() for m in BLANK_LINE.finditer(content)] + [len(content)], np.int64)
    found = [(m.start(), int(m[1])) for m in LENGTH.finditer(content)] + [(len(content), 0)]
    at, lengths = np.array(found, np.int64).T
    header_ends, fields = blanks[np.searchsorted(blanks, starts)], np.searchsorted(at, starts)
    known = at[fields] < header_ends
    blocks = header_ends[known] + 4
    return starts[known], blocks, blocks + lengths[fields[known]] + 4


def reachable(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Mask of the records that a chain from offset 0 visits; ``starts`` ascend."""
    end = len(starts)
    jump = np.append(np.searchsorted(starts, successors), end)
    found = np.append(starts, -1)[jump[:end]] == successors
    jump[:end][~found] = end
    visited = np.append(starts == 0, False)
    for _ in range(end.bit_length()):
        visited[jump[visited]] = True
        jump = jump[jump]
    return visited[:end]


def record_at(content: bytes, start: int, block: int, stop: int) -> dict:
    """The record between two offsets of a file; its ``payload`` is the block without HTTP headers."""
    lines = content[start:block - 4].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if fields.get("content-type", "").startswith("application/http"):
        block = content.find(b"\r\n\r\n", block, stop) + 4
    payload = content[block:stop]
    whole = fields.get("warc-type") != "revisit"
    return {"at": start, "next": stop + 4, "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload": payload,
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole else
            fields.get("warc-payload-digest", "").removeprefix("sha256:"),
            "payload_bytes": len(payload) if whole else int(fields.get("warc-payload-length", 0))}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives below ``folder``, in the columns of ``RECORDS``."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def emit(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            content = content.as_py()
            starts, blocks, successors = candidates(content)
            rows, size = [], 0
            for k in np.flatnonzero(reachable(starts, successors)):
                record = record_at(content, int(starts[k]), int(blocks[k]), int(successors[k]) - 4)
                rows.append(record | {"path": path} | ({} if with_payload else {"payload": None}))
                size += record["payload_bytes"] if with_payload else 0
                if size > ARROW_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(f.split()[0], {"string": pa.string(), "bigint": pa.int64(),
                                        "binary": pa.binary()}[f.split()[1]])
                        for f in RECORDS.split(", ")])
    return map_batches(files, emit, RECORDS)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and report each record as it reads back."""
    folder = new_work_dir(spark, "warc")
    write_archives(load(spark, tables_dir, "pages", "page_id", "url", "html"), folder)
    records = read_archives(spark, folder, with_payload=False)

    def page(record_id):
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1)

    return records.select(
        F.nullif(page("record_id"), F.lit("")).cast("long").alias("page_id"), "payload_bytes",
        "payload_digest", "record_type",
        F.nullif(page("refers_to"), F.lit("")).cast("long").alias("refers_to"))
