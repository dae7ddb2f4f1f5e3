"""Tests for chunked WARC write/read round trips, using synthetic pages and corrupt files."""

import gzip
import re
import tracemalloc
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from rowmend.llm import warc
from rowmend.llm.warc_format import (
    ArchiveWriter,
    DamagedArchiveError,
    RecordHead,
    read_records,
)
from tests.support import create_df, collect_sorted_rows, sort_rows

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE = "é" * 500
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 40


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    expected = [
        (1, LARGE, "revisit", 7),
        (None, LARGE, "revisit", 7),
        (7, LARGE, "response", None),
        (7, LARGE, "response", None),
        (2, "x" * 999, "response", None),
        (3, "x" * 999, "response", None),
        (4, None, "response", None),
        (5, "", "response", None),
        (5, TRICKY, "response", None),
    ]
    pages_df = create_df(
        spark, PAGE_SCHEMA, *[(page_id, None, html) for page_id, html, *_ in expected]
    )
    pages_df = pages_df.withColumn("payload", F.lit("mine"))
    output_dir = f"{tmp_path}/the 100% archive"
    warc.write_archives(
        warc.chunk_records(warc.build_page_records(pages_df), 333),
        output_dir,
        in_order=True,
    )
    index_df = warc.build_payload_index(
        warc.read_archives(spark, output_dir, 100)
    ).drop("record_id", "url")
    payloads = [(html or "").encode() for _, html, *_ in expected]
    assert collect_sorted_rows(index_df) == sort_rows(
        (
            record_type,
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            original_page_id,
        )
        for (page_id, _, record_type, original_page_id), payload in zip(
            expected, payloads
        )
    )


def test_unordered_chunks_round_trip_as_valid_warc_with_running_digests(
    spark, tmp_path
):
    pages_df = create_df(
        spark, PAGE_SCHEMA, (1, "http://example.org/\r\nWARC-Type: forged", TRICKY)
    )
    chunks_df = warc.chunk_records(
        warc.build_page_records(pages_df, captured_at=datetime(2025, 1, 2, tzinfo=UTC)),
        64,
    )
    warc.write_archives(chunks_df.union(chunks_df).repartition(4), f"{tmp_path}/out")
    (archive_path,) = tmp_path.glob("out/*.warc.gz")
    warc_header, http_header, body = (
        gzip.decompress(archive_path.read_bytes()).decode().split("\r\n\r\n", 2)
    )
    assert (http_header[:15], body) == ("HTTP/1.1 200 OK", TRICKY + "\r\n\r\n")
    assert re.match(
        r"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>\r\n",
        warc_header,
    )
    assert "\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n" in warc_header
    assert warc_header.endswith(
        f"\r\nContent-Length: {len(http_header) + 4 + len(TRICKY)}"
    )
    assert "\nWARC-Type: forged" not in warc_header

    (tmp_path / "out" / "left by a lost executor.warc.gz").write_bytes(
        archive_path.read_bytes()
    )
    read_chunks = (
        warc.read_archives(spark, f"{tmp_path}/out", 500).orderBy("chunk_no").collect()
    )
    assert b"".join(chunk.data for chunk in read_chunks) == TRICKY.encode()
    expected_digests = [
        sha1(TRICKY.encode()[:end]).hexdigest() for end in (500, 1000, 1500)
    ]
    assert [chunk.sha1_so_far for chunk in read_chunks] == expected_digests


def test_write_rolls_over_archives_and_rejects_existing_directory(spark, tmp_path):
    chunks_df = warc.chunk_records(
        warc.build_page_records(
            create_df(spark, PAGE_SCHEMA, *[(i, "u", "x") for i in range(3)])
        )
    ).coalesce(1)
    warc.write_archives(chunks_df, f"{tmp_path}/out", in_order=True, archive_bytes=1)
    assert len(list(tmp_path.glob("out/*.warc.gz"))) == 3
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, f"{tmp_path}/out")


@pytest.mark.parametrize("missing", [0, 1, 2])
def test_rejects_record_with_missing_chunk(spark, tmp_path, missing):
    schema = (
        "record_id string, headers map<string,string>, http_head binary, payload binary"
    )
    record_df = create_df(spark, schema, ("r", {}, None, b"abcde"))
    with pytest.raises(Exception, match="DamagedArchiveError"):
        warc.write_archives(
            warc.chunk_records(record_df, 2).filter(F.col("chunk_no") != missing),
            f"{tmp_path}/out",
        )


def test_empty_input_produces_empty_index(spark, tmp_path):
    warc.write_archives(
        warc.chunk_records(warc.build_page_records(create_df(spark, PAGE_SCHEMA))),
        f"{tmp_path}/out",
    )
    assert warc.build_payload_index(
        warc.read_archives(spark, f"{tmp_path}/out")
    ).isEmpty()


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-record-id: <a>\r\nNote: one\r\n two\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "other tool.warc").write_bytes(record * 2)
    chunks_df = warc.read_archives(spark, str(tmp_path)).selectExpr(
        "record_id", "headers.Note", "data"
    )
    assert collect_sorted_rows(chunks_df) == [("<a>", "one two", b"hi")] * 2


def test_index_ignores_header_case_and_treats_null_data_as_empty(spark, tmp_path):
    response_headers = {
        "warc-type": "response",
        "warc-record-id": "<a>",
        "WARC-TARGET-URI": "one",
    }
    revisit_headers = {
        "Warc-Type": "revisit",
        "Warc-Record-Id": "<b>",
        "warc-refers-to": "<a>",
    }
    schema = "record_id string, chunk_no int, headers map<string,string>, http_head binary, payload_bytes long"
    rows = [
        ("<a>", 0, response_headers, None, 2, b"hi"),
        ("<b>", 0, revisit_headers, None, 0, None),
    ]
    warc.write_archives(
        create_df(spark, f"{schema}, data binary", *rows), f"{tmp_path}/out"
    )
    index_df = warc.build_payload_index(warc.read_archives(spark, f"{tmp_path}/out"))
    result_df = index_df.select("record_id", "record_type", "url", "payload_bytes")
    assert collect_sorted_rows(result_df) == [
        ("<a>", "response", "one", 2),
        ("<b>", "revisit", None, 2),
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.1\r\nContent-Le",
        b"WARC/1.1\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab",
    ],
)
def test_rejects_corrupt_archive(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(DamagedArchiveError):
        [list(chunks) for *_, chunks in read_records(f"file:{tmp_path}/a.warc", 4)]


def test_streams_large_record_with_bounded_memory(tmp_path):
    path = f"file:{tmp_path}/huge.warc.gz"
    chunk = bytes(2**16)
    tracemalloc.start()
    writer = ArchiveWriter(path, level=1)
    writer.begin(RecordHead({}, b"", 1_000 * len(chunk)))
    for _ in range(1_000):
        writer.write(chunk)
    writer.end()
    writer.close()
    payload_sizes = [
        sum(map(len, chunks)) for *_, chunks in read_records(path, len(chunk))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert payload_sizes == [1_000 * len(chunk)]
    assert peak_bytes < 4 * 2**20
