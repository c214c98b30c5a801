"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks therefore emit only
*candidates*: offsets at which a record parses, each with the offset of its successor. The real records are those
reachable from the start of the file. They are found by pointer jumping, first within each byte range and then across
ranges using joins, in a number of passes that is logarithmic in the file size.

Tasks open files through ``pyarrow.fs``, so the folder must be on a shared mount, HDFS, S3, GCS or Azure storage.
"""

from __future__ import annotations

import base64
import hashlib
import math
import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesloom.llm.arrays import chunks
from salesloom.llm.columns import text_or_empty, sanitize_text
from salesloom.llm.joins import join_skewed_groups
from salesloom.llm.warc_records import BLANK_LINE, ByteRange, Record, encode_record
from salesloom.operators.keyed import project, summarize
from salesloom.sources.files import Folder
from salesloom.sources.scratch import iterate_until, materialize, save_parquet

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 2 << 20
TASK_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
MANIFEST = "_manifest"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
RECORD_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    gzip_level: int | None = 3,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    ``response`` and its duplicates as ``revisit`` records that refer to it. All other pages are responses. Returns the
    ``path`` and ``size`` of each file and stores that list under ``_manifest``. Each task attempt writes its own files,
    and only those from the attempt Spark commits are listed, so executor loss cannot cause duplicate or partial
    records.

    A null ``html`` becomes an empty payload, and long payloads are written in full. A missing URL becomes
    ``about:blank``. Duplicate rows are each written, and a page with a null id is always a response. Other columns are
    not read. Empty input produces no archives.
    """
    folder_uri = Folder(pages.sparkSession, folder).address
    crawl_id = uuid.uuid4()
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for chunk in chunks(batches, "payload") for row in chunk.to_pylist()
        )
        records = (
            encode_record(*_build_page_record(crawl_id, date, **row), gzip_level)
            for row in rows
        )
        fs, fs_path = _resolve_filesystem(folder_uri)
        for first_record in records:
            name = f"{uuid.uuid4().hex}{suffix}"
            with fs.open_output_stream(
                f"{fs_path}/{name}.open", compression=None, buffer_size=1 << 20
            ) as file:
                size = 0
                for record in chain([first_record], records):
                    if (size := size + file.write(record)) >= archive_bytes:
                        break
            fs.move(f"{fs_path}/{name}.open", f"{fs_path}/{name}")
            yield pa.record_batch([[f"{folder_uri}/{name}"], [size]], ["path", "size"])

    files = _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, size long"
    )
    return save_parquet(files, f"{folder}/{MANIFEST}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``path`` and ``size`` from the folder's manifest, falling back to a recursive listing."""
    if Folder(spark, folder).exists(MANIFEST):
        return spark.read.parquet(f"{folder}/{MANIFEST}")
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return project(files, "path", size="length")


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read ``files`` (``path``, ``size``), returning each record's ``path``, ``offset``, main headers and ``payload``.

    The payload of an HTTP message is its raw body. If a file's record chain breaks before EOF, one row is emitted with
    ``record_type`` set to ``damaged``. The rest of the file is skipped, as it cannot be distinguished from a payload.
    """
    files = materialize(
        files.select("path", "size").where("size > 0").distinct(), "archives"
    )
    total_bytes, max_size = (
        size or 0 for size in files.agg(F.sum("size"), F.max("size")).first()
    )
    num_partitions = max(
        math.ceil(total_bytes / TASK_BYTES),
        files.sparkSession.sparkContext.defaultParallelism,
    )

    def to_ranges(starts: DataFrame) -> DataFrame:
        end = F.least(
            F.col("offset") - F.col("offset") % range_bytes + range_bytes, "size"
        )
        return project(starts, "path", "size", "offset", end=end).repartition(
            num_partitions, "path", "offset"
        )

    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    candidates = materialize(
        _find_candidates(to_ranges(files.withColumn("offset", starts))), "candidates"
    )
    return _read_ranges(
        to_ranges(
            _find_range_entry_offsets(
                files, candidates, math.ceil(max_size / range_bytes)
            )
        )
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it refers to, or with nulls if that response is missing.

    ``records`` is scanned several times, so it should be materialized first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*columns)
    revisit_counts = summarize(revisits, ["refers_to"], revisits=F.count("*"))
    responses = project(
        records.where("record_type = 'response'"), *columns, refers_to="record_id"
    )
    # Payload size is unbounded, so avoid broadcasting. Salt hot keys to spread them across tasks instead.
    originals = responses.join(revisit_counts, "refers_to").dropDuplicates(
        ["refers_to"]
    )
    num_salts = F.ceil(F.col("revisits") / 100)
    salted_df = join_skewed_groups(
        revisits, revisit_counts, "refers_to", "revisits", "left"
    )
    salted_df = salted_df.withColumn(
        "salt", F.pmod(F.xxhash64("record_id"), num_salts)
    ).drop("revisits")
    originals = originals.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    resolved_df = salted_df.join(originals, ["refers_to", "salt"], "left")
    return records.where(~is_revisit).unionByName(resolved_df.select(*records.columns))


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``."""
    return F.regexp_extract(
        record_id_col, r"^<urn:uuid:[-0-9a-f]+#page=(-?\d+)>$", 1
    ).try_cast("long")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and, for revisits, the ``original`` page id."""
    df = project(
        pages,
        page_id=F.col("page_id").cast("long"),
        url=sanitize_text("url"),
        payload=text_or_empty("html").cast("binary"),
    )
    can_dedupe = (F.length("payload") >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    # Ineligible pages get evenly distributed, non-matching join keys to avoid skew when many share a payload.
    join_key = F.when(can_dedupe, F.sha2("payload", 256)).otherwise(
        F.hex(F.xxhash64("page_id", "url"))
    )
    df = df.withColumn("key", join_key)
    payload_counts = summarize(
        df.where(can_dedupe), ["key"], last=F.max("page_id"), copies=F.count("*")
    )
    duplicates = payload_counts.where("copies > 1")
    joined_df = join_skewed_groups(
        df, materialize(duplicates, "repeated-payloads"), "key", "copies", "left"
    )
    return project(
        joined_df, "page_id", "url", "payload", original=F.nullif("last", "page_id")
    )


def _build_page_record(
    crawl_id: uuid.UUID,
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<{crawl_id.urn}#page={page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        return fields, header + payload
    return (
        fields
        | {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{crawl_id.urn}#page={original}>",
        },
        header,
    )


def _open_byte_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, ByteRange]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        fs, fs_path = _resolve_filesystem(row["path"])
        with fs.open_input_file(fs_path) as file:
            yield row, ByteRange(file, row["offset"], row["end"])


def _find_candidates(ranges: DataFrame) -> DataFrame:
    """Return each candidate's ``offset``, ``successor`` and ``exit`` (where its chain leaves the range, or null)."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, reader in _open_byte_ranges(batches):
            parsed = (
                (offset, reader.record_at(offset, with_block=False))
                for offset in reader.magic_offsets()
            )
            links = [(offset, record.end) for offset, record in parsed if record]
            if not links:
                continue
            offsets, successors = np.array(links).T
            exits = successors
            for _ in range(len(links).bit_length()):
                next_index = np.searchsorted(offsets, exits).clip(max=len(links) - 1)
                exits = np.where(offsets[next_index] == exits, exits[next_index], exits)
            valid_exits = pa.array(exits, mask=exits < row["end"])
            columns = [
                [row["path"]] * len(links),
                [row["size"]] * len(links),
                offsets,
                successors,
                valid_exits,
            ]
            yield pa.record_batch(
                columns, ["path", "size", "offset", "successor", "exit"]
            )

    return ranges.mapInArrow(
        scan_partition, "path string, size long, offset long, successor long, exit long"
    )


def _find_range_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Find the ``offset`` where the chain from the start of a file enters each range. Each pass doubles the jump."""
    starts = project(files, "path", "size", offset=F.lit(0).cast("long"))
    if max_ranges <= 1:
        return starts
    entries = starts.union(
        candidates.where("exit < size").select("path", "size", "exit").distinct()
    )
    nodes = entries.join(
        candidates.select("path", "offset", "exit"), ["path", "offset"], "left"
    )

    def jump_pointers(nodes: DataFrame) -> DataFrame:
        targets = project(
            nodes.where("reached AND exit IS NOT NULL"),
            "path",
            offset="exit",
            landed=F.lit(True),
        )
        next_hops = nodes.select(
            "path", F.col("offset").alias("exit"), F.col("exit").alias("beyond")
        )
        joined_df = nodes.join(targets, ["path", "offset"], "left").join(
            next_hops, ["path", "exit"], "left"
        )
        return joined_df.selectExpr(
            "path",
            "size",
            "offset",
            "beyond AS exit",
            "reached OR landed IS TRUE AS reached",
        )

    pass_counter = count(1)
    nodes = nodes.withColumn("reached", F.col("offset") == 0)
    return iterate_until(
        nodes, jump_pointers, done=lambda _: 2 ** next(pass_counter) >= max_ranges
    ).where("reached")


def _read_ranges(ranges: DataFrame) -> DataFrame:
    fields_ddl = ", ".join(f"{name} string" for name in RECORD_FIELDS)
    schema = StructType.fromDDL(
        f"path string, offset long, {fields_ddl}, payload binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, reader in _open_byte_ranges(batches):
            offset, rows, num_bytes = row["offset"], [], 0
            while offset < row["end"]:
                record = reader.record_at(offset)
                rows.append(
                    {"path": row["path"], "offset": offset}
                    | _extract_record_columns(record)
                )
                offset, num_bytes = (
                    (record.end, num_bytes + len(record.block))
                    if record
                    else (row["end"], num_bytes)
                )
                if num_bytes >= BATCH_BYTES or offset >= row["end"]:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, num_bytes = [], 0

    return ranges.mapInArrow(read_partition, schema)


def _extract_record_columns(record: Record | None) -> dict:
    if record is None:
        return {"record_type": "damaged"}
    is_http = record.fields.get("content-type", "").startswith("application/http")
    payload = record.block.partition(BLANK_LINE)[2] if is_http else record.block
    return {
        column: record.fields.get(field) for column, field in RECORD_FIELDS.items()
    } | {"payload": payload}
