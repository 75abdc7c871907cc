"""The pages and corrupt packages here are synthetic test data."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from queuelens.llm.queries import ARCHIVED_PAGES_SQL, run_web_archives
from queuelens.llm.warc_reader import (
    describe_captures,
    parse_record,
    read_index,
    read_records,
)
from queuelens.llm.warc_writer import write_archives, written_packages
from queuelens.llm.zip_directory import list_members, read_member
from tests.llm.corpus import assert_matches_sql, random_text

RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:note\r\nContent-Length: 6\r\n\r\n"
RECORD += b"a\r\n\r\nb\r\n\r\n"


def build_zip_archive(members, comment=b""):
    """Return a ZIP archive as bytes, deflating members whose names end in .cdxj, .txt or .warc."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            should_deflate = name.endswith((".cdxj", ".txt", ".warc"))
            archive.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if should_deflate else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def make_index_line(filename, offset, length):
    fields = json.dumps({"filename": filename, "offset": str(offset), "length": length})
    return f"key 20240101000000 {fields}\n".encode()


def write_and_read_index(spark, output_dir, members):
    (output_dir / "foreign.wacz").write_bytes(build_zip_archive(members))
    return read_index(
        spark.createDataFrame(
            [(str(output_dir / "foreign.wacz"),)] * 2 + [(None,)], "path string"
        )
    )


@pytest.mark.parametrize("zip64_from", [2**31, 3000, 0])
def test_reads_central_directories_written_by_zipfile(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "empty": b"",
        "ü/large": bytes(range(256)) * 20,
        "long.txt": b"text " * 500_000,
        "last": b"PK\x05\x06",
    }
    data = build_zip_archive(
        members, comment=b"PK\x05\x06 looks like the end" + b"." * 60_000
    )
    assert (b"PK\x06\x06" in data) == (zip64_from < 2**31)
    reader = pa.BufferReader(data)
    assert {
        member.name: b"".join(read_member(reader, member))
        for member in list_members(reader)
    } == members


def test_corrupt_archives_and_records_raise():
    data = build_zip_archive({"member": b"content"})
    assert list(list_members(pa.BufferReader(build_zip_archive({})))) == []
    for corrupt_data in (
        b"",
        b"PK",
        data[:-3],
        data[10:],
        data.replace(b"content", b"CONTENT"),
    ):
        with pytest.raises(ValueError):
            reader = pa.BufferReader(corrupt_data)
            [list(read_member(reader, member)) for member in list_members(reader)]
    for corrupt_data in (RECORD[:-8], RECORD[1:]):
        with pytest.raises(ValueError):
            parse_record(corrupt_data)


def test_reads_only_indexed_byte_ranges_of_third_party_package(spark, tmp_path):
    compressed = gzip.compress(RECORD)
    index_lines = [
        make_index_line("b.warc.gz", offset, len(compressed))
        for offset in (0, len(compressed))
    ]
    members = {
        "archive/a.warc.gz": b"not gzip" + compressed + b"nor this",
        "archive/b.warc.gz": compressed * 2,
        "indexes/a.cdxj": b'!meta 0 {"format": "cdxj"}\n'
        + make_index_line("a.warc.gz", 8, len(compressed)),
        "indexes/b.cdx.gz": b"".join(map(gzip.compress, index_lines)),
    }
    records_df = read_records(write_and_read_index(spark, tmp_path, members)).select(
        "record_type", "url", "payload"
    )
    assert (
        list(map(tuple, records_df.collect()))
        == [("resource", "urn:note", b"a\r\n\r\nb")] * 3
    )


def test_raises_if_package_does_not_support_range_reads(spark, tmp_path):
    members = {
        "archive/a.warc": RECORD,
        "indexes/a.cdxj": make_index_line("a.warc", 0, len(RECORD)),
    }
    with pytest.raises(PythonException, match="stored WARC files"):
        write_and_read_index(spark, tmp_path, members).collect()


def test_sample_pages_match_sql_definition(spark, corpus_dir):
    assert_matches_sql(
        run_web_archives(spark, corpus_dir), ARCHIVED_PAGES_SQL, corpus_dir
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    html = "é" * 50
    short_html = "x" * 99
    warc_like_html = f"\r\n\r\nWARC/1.1\r\n{random_text(1, 50)}\r\n\r\n"
    rows = [
        (2, "http://a.example/1", html),
        (2, "http://a.example/1", html),
        (5, None, html),
        (None, "", html),
    ]
    rows += [
        (6, "http://b.example/a b\r\nWARC-Type: x", warc_like_html),
        (7, "u", short_html),
        (8, "u", short_html),
        (9, "u", None),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).selectExpr("*", "1 AS digest")
    output_dir = str(tmp_path / "archives")
    write_archives(pages_df.coalesce(1), output_dir, package_records=3)

    packages = sorted((tmp_path / "archives").glob("*.wacz"))
    assert len(packages) == 3 and all(
        zipfile.ZipFile(path).testzip() is None for path in packages
    )
    index_df = read_index(written_packages(spark, output_dir))
    (record,) = read_records(index_df.filter("url LIKE 'http://b.%'")).collect()
    assert (record["url"], record["payload"]) == (
        "http://b.example/a%20b%0D%0AWARC-Type:%20x",
        warc_like_html.encode(),
    )
    captures_df = describe_captures(read_records(index_df)).select(
        "page", "record_type", "payload_bytes", "refers_to"
    )
    assert list(map(tuple, captures_df.orderBy("page").collect())) == [
        (None, "revisit", 100, "2"),
        *[("2", "response", 100, None)] * 2,
        ("5", "revisit", 100, "2"),
        ("6", "response", len(warc_like_html.encode()), None),
        ("7", "response", 99, None),
        ("8", "response", 99, None),
        ("9", "response", 0, None),
    ]
