"""Tests for WARC serialization, round trips and revisit records, using synthetic pages."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from stakemap.llm.revisits import deduplicate, deduplicate_archives, resolve_revisits
from stakemap.llm.warc import (
    to_headers,
    build_response_records,
    read_archives,
    read_headers,
    write_archives,
)
from tests.llm.support import (
    collect_by_key,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, collect_rows, settings

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_page_records(spark, pages):
    return build_response_records(
        with_conflicting_columns(
            make_df(spark, PAGES_SCHEMA, pages), "payload", "date"
        ),
        NOON,
    )


def iter_gzip_members(folder):
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def make_raw_warc_record(record_type, record_id, block, extra_headers=""):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\n{extra_headers}"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_write_read_round_trip_preserves_records(spark, tmp_path):
    html_bodies = [
        None,
        "",
        "é\0",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        "x" * 17_000_000,
    ]
    records_df = make_page_records(
        spark,
        [(n, f"http://é.example/{n}", html) for n, html in enumerate(html_bodies)],
    )
    write_archives(records_df.coalesce(1), str(tmp_path / "out"), records_per_file=3)
    actual = collect_by_key(read_archives(spark, str(tmp_path / "out")), "page_id")
    assert actual == collect_by_key(records_df, "page_id")
    assert all(
        actual[n]["payload_digest"] == digest((html_bodies[n] or "").encode())
        for n in actual
    )
    assert len(list((tmp_path / "out").glob("*.warc.gz"))) == 2


def test_each_record_is_a_gzip_member_with_valid_headers(spark, tmp_path):
    pages = [
        (1, "http://example.com/a b\r\nWARC-Type: forged", "<p>"),
        (2, None, "<p>"),
    ]
    write_archives(deduplicate(make_page_records(spark, pages)), str(tmp_path / "out"))
    headers_by_type = {}
    for member in iter_gzip_members(tmp_path / "out"):
        raw_headers, _, block = member.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ") for line in lines)
        assert (version, int(headers["Content-Length"])) == ("WARC/1.1", len(block))
        assert headers["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest(b'<p>')}"
        assert block.endswith(b"<p>") == (headers["WARC-Type"] == "response")
        headers_by_type[headers["WARC-Type"]] = headers
    assert (
        headers_by_type["revisit"]["WARC-Refers-To"]
        == headers_by_type["response"]["WARC-Record-ID"]
    )
    assert headers_by_type["revisit"]["WARC-Refers-To-Target-URI"] == "about:blank"
    assert headers_by_type["revisit"]["WARC-Profile"].endswith(
        "identical-payload-digest"
    )


@pytest.mark.parametrize("min_payload_bytes", [0, 3])
def test_duplicates_become_revisits_of_highest_page_id(
    spark, like_a_cluster, min_payload_bytes
):
    pages = [(n, "u", "hot") for n in range(40)] + [(None, "u", "hot"), (3, "u", "hot")]
    pages += [(50, "u", None), (51, "u", ""), (52, "u", "own"), (52, "u", "own")]
    resolved_df = resolve_revisits(
        deduplicate(make_page_records(spark, pages), min_payload_bytes)
    )
    expected = [(n, "revisit", 39, 3) for n in (*range(39), None, 3)] + [
        (39, "response", 39, 3)
    ]
    expected += [(50, "response" if min_payload_bytes else "revisit", 51, 0)]
    expected += [
        (51, "response", 51, 0),
        (52, "response", 52, 3),
        (52, "response", 52, 3),
    ]
    select_exprs = [
        "page_id",
        "record_type",
        "original.page_id AS refers_to",
        "original.payload_bytes",
    ]
    assert_same_rows(resolved_df.selectExpr(*select_exprs), expected)


def test_deduplicates_external_archives_and_updates_revisit_references(spark, tmp_path):
    http_headers = b"HTTP/1.1 200 OK\n\n"
    digest_header = f"WARC-Payload-Digest: sha1:{digest(b'body')}\r\n"
    (source_dir := tmp_path / "in").mkdir()
    (source_dir / "notes.txt").write_text("no archive")
    (source_dir / "a.warc").write_bytes(
        make_raw_warc_record("warcinfo", "info", b"")
        + make_raw_warc_record("response", "a", http_headers + b"body")
        + make_raw_warc_record(
            "revisit", "r", http_headers, digest_header + "WARC-Refers-To: <urn:a>\r\n"
        )
        + make_raw_warc_record(
            "revisit", "lost", http_headers, "WARC-Refers-To: <urn:elsewhere>\r\n"
        )
    )
    (source_dir / "b.warc.gz").write_bytes(
        gzip.compress(make_raw_warc_record("response", "b", http_headers + b"body"))
    )
    deduplicate_archives(spark, str(source_dir), str(tmp_path / "out"))
    records_df = read_archives(spark, str(tmp_path / "out"))
    assert_same_rows(
        records_df.select("record_type", "refers_to_id", "http_headers", "payload"),
        [
            ("response", None, http_headers, b"body"),
            ("revisit", "<urn:elsewhere>", http_headers, None),
        ]
        + [("revisit", "<urn:b>", http_headers, None)] * 2,
    )


def test_truncated_archive_raises_instead_of_dropping_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_raw_warc_record("response", "a", b"a long enough block")[:-10]
    )
    with pytest.raises(PythonException, match="ends within a record"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("missing_bytes", [3, 30])
def test_truncated_gzip_member_raises(spark, tmp_path, missing_bytes):
    member = gzip.compress(make_raw_warc_record("response", "a", bytes(range(256))))
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:-missing_bytes])
    with pytest.raises(Py4JJavaError, match="Unexpected end of input"):
        read_archives(spark, str(tmp_path)).collect()


def test_streams_compressed_files_regardless_of_size_or_payload(spark, tmp_path):
    http_headers = b"HTTP/1.1 200 OK\r\n\r\n"
    nested_record = make_raw_warc_record("response", "inner", b"\xff\xfe")
    payloads = [
        nested_record * 3,
        b"WARC/",
        b"WWARWARC/WARC/WARC",
        bytes(range(256)) * 9000,
        b"",
    ]
    for name in "ab":
        members = (
            gzip.compress(
                make_raw_warc_record("response", name, http_headers + payload)
            )
            for payload in payloads
        )
        (tmp_path / f"{name}.warc.gz").write_bytes(b"".join(members))
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        records_df = read_archives(spark, str(tmp_path))
        assert sorted(column(records_df, "payload")) == sorted(payloads * 2)
        assert_same_rows(read_headers(spark, str(tmp_path)), to_headers(records_df))


def test_payload_digest_is_computed_once(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, [(1, "u", "same"), (2, "u", "same")]).write.parquet(
        str(tmp_path / "in")
    )
    pages_df = spark.read.parquet(str(tmp_path / "in"))
    assert (
        get_physical_plan(deduplicate(build_response_records(pages_df, NOON))).count(
            "sha1("
        )
        == 1
    )


def test_success_marker_is_written_only_after_archives_are_renamed(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise OSError("connection lost")

    records_df = make_page_records(spark, [(1, "u", "<p>")])
    write_archives(records_df, str(tmp_path / "whole"))
    monkeypatch.setattr(
        "stakemap.sources.folders.Folder.rename", raise_connection_error
    )
    with pytest.raises(OSError, match="connection lost"):
        write_archives(records_df, str(tmp_path / "stopped"))
    assert [marker.parent.name for marker in tmp_path.glob("*/_SUCCESS")] == ["whole"]


def test_empty_input_produces_no_records(spark, folder):
    write_archives(deduplicate(make_page_records(spark, [])), folder)
    assert collect_rows(resolve_revisits(read_archives(spark, folder))) == []
