"""Test WARC archiving and export against an independent WARC parser."""

import gzip
import io
import uuid
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.functions.reshape import create_small_dataframe
from panelcast.llm import jobs
from panelcast.llm.warc import archive_pages, archive_records, read_archive
from panelcast.llm.warc_files import read_warc_files, write_warc_files
from tests.llm.corpora import (
    generate_text,
    has_same_rows,
    read_table_rows,
    collect_tuples,
    with_clashing_columns,
)

LARGE, SMALL = "é" * 50, "é" * 49 + "x"
# Input pages and their expected record fields: page_id, url, html, record_type, refers_to.
PAGES = [
    (9, "http://a.example/9", LARGE, "revisit", 3),
    (3, "http://a.example/3", LARGE, "response", None),
    (3, "http://a.example/3b", LARGE, "revisit", 3),
    (None, "http://a.example/none", LARGE, "revisit", 3),
    (4, "http://b.example/4", SMALL, "response", None),
    (5, "http://b.example/5", SMALL, "response", None),
    (6, None, None, "response", None),
    (7, "http://c.example/a b\r\nWARC-Type: revisit", "", "response", None),
    (
        8,
        "http://c.example/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
        "response",
        None,
    ),
    (10, "http://d.example/", generate_text(200_000), "response", None),
    (10, "http://d.example/", generate_text(200_000), "response", None),
]


def round_trip_archive(spark, rows, path):
    pages = create_small_dataframe(
        spark, [row[:3] for row in rows], "page_id BIGINT, url STRING, html STRING"
    )
    archive_pages(with_clashing_columns(pages), str(path))
    return read_archive(spark, str(path))


def parse_records(content):
    stream = io.BytesIO(content)
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = dict(
            line.decode()[:-2].split(": ", 1) for line in iter(stream.readline, b"\r\n")
        )
        http_headers, _, payload = stream.read(
            int(headers["Content-Length"])
        ).partition(b"\r\n\r\n")
        assert http_headers.startswith(b"HTTP/1.1 200")
        assert stream.read(4) == b"\r\n\r\n"
        yield headers, payload


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    records = round_trip_archive(spark, PAGES, tmp_path)
    payloads = [(html or "").encode() for _, _, html, _, _ in PAGES]
    expected = [
        (page[0], *page[3:], payload, sha256(payload).hexdigest())
        for page, payload in zip(PAGES, payloads)
    ]
    assert has_same_rows(
        collect_tuples(
            records, "page_id", "record_type", "refers_to", "payload", "payload_digest"
        ),
        expected,
    )
    assert sorted(
        pq.read_table(tmp_path / "payloads")["payload"].to_pylist()
    ) == sorted(set(payloads))


def test_exported_files_are_valid_and_revisits_point_to_their_response(spark, tmp_path):
    write_warc_files(
        round_trip_archive(spark, PAGES, tmp_path), str(tmp_path / "export")
    )
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "export").glob("*.gz")
    )
    records = list(parse_records(content))
    responses = {
        headers["WARC-Record-ID"]: payload
        for headers, payload in records
        if headers["WARC-Type"] == "response"
    }
    assert len(records) == len(PAGES)
    for headers, payload in records:
        assert uuid.UUID(headers["WARC-Record-ID"].strip("<>")).version == 8
        if headers["WARC-Type"] == "revisit":
            assert payload == b""
            payload = responses[headers["WARC-Refers-To"]]
        assert headers["WARC-Payload-Digest"] == f"sha256:{sha256(payload).hexdigest()}"


def make_warc_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%b\r\ncontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


# A synthetic crawl with non-canonical header formatting and binary content.
IMAGE = bytes(range(256)) * 20_000
HTTP = b"WARC-Type: response\r\nContent-Type: application/http; msgtype=response"
CRAWL_RECORDS = [
    make_warc_record(
        b"WARC-Type: warcinfo\r\nX-Note:\t\xe9", b"software: test\r\n\r\n"
    ),
    make_warc_record(HTTP, b"HTTP/1.0 200 OK\r\nServer: a\r\n\r\n" + IMAGE),
    make_warc_record(HTTP, b"HTTP/1.1 200 OK\r\nServer: b\r\n\r\n" + IMAGE),
    make_warc_record(HTTP, b"HTTP/1.1 304 Not Modified"),
]


def test_crawler_files_round_trip_byte_for_byte(spark, tmp_path):
    (tmp_path / "my crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, CRAWL_RECORDS))
    )
    archive_records(
        read_warc_files(spark, str(tmp_path / "my crawl.warc.gz")), str(tmp_path)
    )
    assert pq.read_table(tmp_path / "payloads").num_rows == 3
    write_warc_files(
        read_archive(spark, str(tmp_path)).orderBy("file", "number"),
        str(tmp_path / "out"),
    )
    part_files = sorted((tmp_path / "out").glob("*.gz"))
    assert b"".join(
        gzip.decompress(file.read_bytes()) for file in part_files
    ) == b"".join(CRAWL_RECORDS)


@pytest.mark.parametrize(
    "content", [CRAWL_RECORDS[0][:-5], CRAWL_RECORDS[0][:20], b"no record\n"]
)
def test_malformed_record_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "cut.warc").write_bytes(CRAWL_RECORDS[0] + content)
    with pytest.raises(Exception, match=r"Malformed WARC record in .*cut\.warc"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, tmp_path):
    assert round_trip_archive(spark, [], tmp_path).collect() == []


@pytest.mark.parametrize(
    "column, fault", [("payload", "Damaged"), ("digest", "Missing")]
)
def test_corrupt_or_missing_payload_raises_on_read(spark, tmp_path, column, fault):
    round_trip_archive(spark, PAGES[:2], tmp_path / "sound")
    # Use fake content to simulate a corrupt or missing payload.
    corrupt_payloads = {
        "payload": [b"forged"],
        "digest": [
            sha256(b"forged" if column == "digest" else LARGE.encode()).digest()
        ],
    }
    pq.write_to_dataset(pa.table(corrupt_payloads), tmp_path / "broken/payloads")
    pq.write_to_dataset(
        pq.read_table(tmp_path / "sound/headers"), tmp_path / "broken/headers"
    )
    with pytest.raises(
        Exception, match=f"{fault} payload sha256:{sha256(LARGE.encode()).hexdigest()}"
    ):
        read_archive(spark, str(tmp_path / "broken")).collect()


def test_job_reports_every_page(spark, small_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(read_table_rows(small_dir, "pages", "page_id", "html")):
        first_id = (
            first_id_by_html.setdefault(html, page_id)
            if len(html.encode()) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (page_id, len(html.encode()), sha256(html.encode()).hexdigest(), *record)
        )
    assert (
        sorted(
            row[:5] for row in collect_tuples(jobs.warc_round_trip(spark, small_dir))
        )
        == expected
    )
