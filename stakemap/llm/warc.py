"""Read and write web archives in the WARC 1.1 format (ISO 28500).

Record DataFrames follow ``RECORD_SCHEMA``. A ``response`` record contains its payload. A
``revisit`` record contains only the payload digest and a reference to the original response.
Header DataFrames have ``payload_bytes`` in place of the payload.
"""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    conv,
    format_string,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stakemap.llm.batches import configure_workers, text_bytes
from stakemap.sources.folders import Folder

RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_id": pa.string(),
        "refers_to_url": pa.string(),
        "refers_to_date": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)
HEADER_SCHEMA = pa.schema([*list(RECORD_SCHEMA)[:-1], ("payload_bytes", pa.int64())])
RECORDS_PER_FILE = 20_000

# Maps columns to standard WARC header fields. The page ID is an extension field.
_WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Stakemap-Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_START = b"WARC/"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_BATCH_BYTES = 4 * 2**20


def build_response_records(
    pages: DataFrame, fetched_at: datetime | None = None
) -> DataFrame:
    """Build a response record per page (``page_id``, ``url``, ``html``), dated now by default.

    The payload is the UTF-8 encoded HTML, or empty if null. A null URL becomes ``about:blank``.
    """
    fetched_at_utc = (fetched_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = text_bytes("html")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    responses = pages.select(
        lit("response").alias("record_type"),
        col("page_id").cast("bigint"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url"),
        lit(f"{fetched_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        _hex_to_base32(F.sha1(payload)).alias("payload_digest"),
        *(
            lit(None).cast("string").alias(f"refers_to_{name}")
            for name in ("id", "url", "date")
        ),
        format_string(header_template, octet_length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )
    records = responses.withColumn(
        "record_id", make_record_id("page_id", "url", "date", "payload_digest")
    )
    return records.select(*RECORD_SCHEMA.names)


def make_record_id(*columns: str) -> Column:
    """Build a name-based UUID from the columns, so record IDs are stable across task retries."""
    md5_hex = md5(to_json(struct(*columns)))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(
    records: DataFrame,
    folder: str,
    records_per_file: int = RECORDS_PER_FILE,
    gzip_level: int = 1,
) -> None:
    """Write ``.warc.gz`` files to a new folder, with one gzip member per record.

    Lengths and block digests are recomputed. Spaces and control characters in header values are
    percent-encoded. Spark's writer commits the files, so failed tasks leave no partial output.
    The ``_SUCCESS`` marker is written only after all files have been renamed.
    """
    spark = records.sparkSession
    configure_workers(spark)

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                compressed = [
                    _to_gzip_member(row, gzip_level)
                    for row in batch.slice(start, 256).to_pylist()
                ]
                yield pa.record_batch({"member": pa.array(compressed, pa.binary())})

    members = records.select(*RECORD_SCHEMA.names).mapInArrow(
        compress_batches, "member binary"
    )
    writer = members.selectExpr("string(member)").write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.option(_SUCCESS_MARKER_CONF, False).text(
        folder, compression="none", lineSep="\0"
    )

    output_dir = Folder(spark, folder)
    part_files = list(output_dir.last_to_first("part-*.txt"))
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                output_dir.rename,
                part_files,
                [name.replace(".txt", ".warc.gz") for name in part_files],
            )
        )
    output_dir.touch("_SUCCESS", replace=True)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from all ``.warc`` and ``.warc.gz`` files under a path.

    Compressed files are streamed and can be any size. Uncompressed files are loaded whole, which
    Spark limits to 2 GB. Response digests are computed from the payload. A truncated or malformed
    file fails the job.
    """
    return _read_warc(spark, path, RECORD_SCHEMA)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read records like ``read_archives``, keeping only the size and digest of each payload."""
    return _read_warc(spark, path, HEADER_SCHEMA)


def to_headers(records: DataFrame) -> DataFrame:
    """Project records to ``HEADER_SCHEMA``. Header DataFrames pass through unchanged."""
    if "payload" in records.columns:
        records = records.withColumn(
            "payload_bytes", octet_length("payload").cast("bigint")
        )
    return records.select(*HEADER_SCHEMA.names)


def _read_warc(spark: SparkSession, path: str, schema: pa.Schema) -> DataFrame:
    """Read WARC files into a DataFrame with the given schema.

    Spark decompresses each gzip file sequentially in one task, splitting on the record start
    marker. Payloads can contain that marker too, so the chunks are reassembled and then parsed
    by content length.
    """
    configure_workers(spark)
    compressed = spark.read.text(
        path,
        lineSep=_RECORD_START.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    uncompressed = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    chunks = uncompressed.select("path", "content").union(
        compressed.selectExpr("_metadata.file_path", "binary(value)")
    )
    return chunks.mapInArrow(
        partial(_parse_record_batches, schema=schema), from_arrow_schema(schema)
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, ten digits at a time."""
    hex_chunks = regexp_extract_all(sha1, lit("(.{10})"))
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize_record(record: dict) -> bytes:
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    fields = {
        field: record[column] for column, field in _WARC_HEADER_FIELDS.items()
    } | {
        "WARC-Payload-Digest": record["payload_digest"]
        and f"sha1:{record['payload_digest']}",
        "WARC-Profile": (
            _REVISIT_PROFILE if record["record_type"] == "revisit" else None
        ),
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Type": (
            "application/http;msgtype=response" if record["http_headers"] else None
        ),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{field}: {_INVALID_FIELD_CHARS.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for field, value in fields.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _to_gzip_member(record: dict, gzip_level: int) -> bytes:
    """Gzip a record, omitting the final zero byte that the text writer adds as a line separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is
    nonzero for records of 16 MiB or more, so an empty member is appended in that case.
    """
    member = gzip.compress(_serialize_record(record), gzip_level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


class _ReassembledStream(io.RawIOBase):
    """A stream over a file's chunks that reinserts the record start marker between them."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces = pieces
        self._current = io.BytesIO(next(pieces))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if (bytes_read := self._current.readinto(buffer)) or (
            chunk := next(self._pieces, None)
        ) is None:
            return bytes_read
        self._current = io.BytesIO(_RECORD_START + chunk)
        return self._current.readinto(buffer)


def _parse_record_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    records, buffered_bytes = [], 0
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        stream = io.BufferedReader(_ReassembledStream(map(itemgetter(1), file_chunks)))
        for fields, block in _iter_raw_records(stream, path):
            if fields.get("warc-type") in ("response", "revisit"):
                records.append(_parse_record(fields, block))
                buffered_bytes += len(block) + sum(map(len, fields.values()))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _iter_raw_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for version in filter(bytes.strip, stream):
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip(" ")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not version.startswith(_RECORD_START) or not length.isdecimal():
            raise ValueError(f"{path} has a malformed record header")
        if len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"{path} ends within a record")
        yield fields, block


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    record = {
        column: fields.get(field.lower())
        for column, field in _WARC_HEADER_FIELDS.items()
    }
    record["page_id"] = int(record["page_id"]) if record["page_id"] else None
    payload_offset = 0
    if fields.get("content-type", "").startswith("application/http"):
        payload_offset = (
            match.end() if (match := _BLANK_LINE.search(block)) else len(block)
        )
    record["http_headers"] = block[:payload_offset]
    if record["record_type"] == "response":
        record["payload"] = block[payload_offset:]
        record["payload_bytes"] = len(block) - payload_offset
        record["payload_digest"] = _sha1_base32(record["payload"])
    elif record["payload_digest"]:
        record["payload_digest"] = (
            record["payload_digest"].upper().removeprefix("SHA1:")
        )
    return record
