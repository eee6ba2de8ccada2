"""Tests for ARC parsing and WARC conversion. All captures, valid or corrupt, are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import datetime

import pytest

from cabstand.llm.arc import parse_arc, read_arc
from cabstand.llm.warc import convert_to_warc, parse_warc, read_warc, resolve_revisits
from cabstand.operators import lookup
from tests.llm.corpora import make_df, with_clashing_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
BINARY_PAYLOAD = bytes(range(256)) * 4


def make_record(version, url, content, date="19961104142103", length=None):
    v2_fields = "200 - - 209 old.arc " if version == 2 else ""
    header = f"{url} 192.0.2.7 {date} text/html {v2_fields}{length or len(content)}\n"
    return header.encode() + content + b"\n"


def make_archive(version, *records):
    file_header = make_record(
        version, "filedesc://old.arc", b"%d 0 test\nfields\n" % version
    )
    return b"".join([file_header, *records])


def convert_and_read_warc(spark, records_df, output_dir):
    convert_to_warc(records_df, str(output_dir))
    return read_warc(spark, str(output_dir))


@pytest.mark.parametrize("version", [1, 2])
def test_splits_records_by_declared_length(version):
    nested = make_record(version, "http://inner.example/", b"not a record of this file")
    data = make_archive(
        version,
        make_record(
            version, "http://a.example/a b", HTTP_HEADER + nested, "199611041421"
        ),
    )
    header, page = parse_arc(io.BytesIO(data))
    assert header["url"] == "filedesc://old.arc"
    assert (page["url"], page["version"]) == ("http://a.example/a b", version)
    assert (page["http_header"], page["payload"]) == (HTTP_HEADER, nested)
    assert page["date"] == datetime(1996, 11, 4, 14, 21)
    assert data[page["offset"] :].startswith(b"http://a.example/")


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_corrupt_record_does_not_affect_other_records(spark, tmp_path, pack):
    valid_record = make_record(1, "http://good.example/", BINARY_PAYLOAD * 30)
    corrupt_records = [
        make_record(1, "http://a.example/", b"line\nline", date="19961304142103"),
        make_record(2, "http://b.example/", b"of the other version"),
        make_record(1, "http://c.example/", b"too long", length=3),
        make_record(1, "http://d.example/", b"too short", length=10**15),
    ]
    members = [make_archive(1), *(record + valid_record for record in corrupt_records)]
    (tmp_path / "damaged").write_bytes(b"".join(map(pack, members)))
    rows = read_arc(spark, str(tmp_path)).collect()[1:]
    assert [row.payload for row in rows] == [None, BINARY_PAYLOAD * 30] * 4
    expected_errors = ["unreadable header line"] * 2 + ["wrong declared length"] * 2
    assert [row["error"] for row in rows[::2]] == expected_errors


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_deduplicates_large_payloads(spark, tmp_path, monkeypatch, broadcast_limit):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_limit)
    large = HTTP_HEADER + BINARY_PAYLOAD[:1000]
    small = HTTP_HEADER + BINARY_PAYLOAD[:999]
    recrawl = make_record(1, "http://late/", large, "20010101000000")
    v1_archive = make_archive(1, recrawl, make_record(1, "http://s/", small))
    captures = {
        "http://early/": large,
        "http://tied/": large,
        "http://t/": small,
        "dns:a": b"A 1",
    }
    v2_archive = make_archive(
        2, *(make_record(2, url, content) for url, content in captures.items())
    )
    (tmp_path / "a.arc").write_bytes(v1_archive)
    (tmp_path / "b.arc.gz").write_bytes(gzip.compress(v2_archive))
    (tmp_path / "cut.arc.gz").write_bytes(gzip.compress(v2_archive)[:15])
    records_df = read_arc(spark, f"{tmp_path}/*.arc*")
    assert [
        row.file_name for row in records_df.filter("error IS NOT NULL").collect()
    ] == ["cut.arc.gz"]

    rows = resolve_revisits(
        convert_and_read_warc(spark, records_df, tmp_path / "warc"), "url"
    ).collect()
    assert len({row.record_id for row in rows}) == 8 and not any(
        row.error for row in rows
    )
    by_url = {row.url: row for row in rows if row.record_type != "warcinfo"}
    blocks = {
        url: (row.record_type, row.http_header + row.payload)
        for url, row in by_url.items()
    }
    assert blocks == {
        "http://early/": ("response", large),
        "http://tied/": ("revisit", HTTP_HEADER),
        "http://late/": ("revisit", HTTP_HEADER),
        "http://s/": ("response", small),
        "http://t/": ("response", small),
        "dns:a": ("resource", b"A 1"),
    }
    revisit = by_url["http://late/"]
    assert (revisit.original.url, revisit.date) == (
        "http://early/",
        "2001-01-01T00:00:00Z",
    )
    assert revisit.payload_sha1 == hashlib.sha1(BINARY_PAYLOAD[:1000]).hexdigest()
    rerun_df = convert_and_read_warc(
        spark, records_df.repartition(3), tmp_path / "again"
    )
    assert {row.record_id for row in rerun_df.collect()} == {
        row.record_id for row in rows
    }


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(
        make_record(1, "http://a.example/a b", HTTP_HEADER + BINARY_PAYLOAD)
    )
    convert_to_warc(read_arc(spark, str(tmp_path / "a.arc")), str(tmp_path / "warc"))
    [warc_file] = (tmp_path / "warc").glob("*.warc.gz")
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    content = decompressor.decompress(warc_file.read_bytes())
    assert decompressor.eof and not decompressor.unused_data

    header, _, body = content.partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\n")
        and body == HTTP_HEADER + BINARY_PAYLOAD + b"\r\n\r\n"
    )
    assert {
        b"WARC-Target-URI: http://a.example/a%20b",
        b"WARC-IP-Address: 192.0.2.7",
        b"WARC-Payload-Digest: sha1:"
        + base64.b32encode(hashlib.sha1(BINARY_PAYLOAD).digest()),
        b"Content-Length: %d" % len(HTTP_HEADER + BINARY_PAYLOAD),
    } < set(header.split(b"\r\n"))
    corrupt_content = content.replace(b"200 OK", b"500 OK") + content[:-50]
    errors = [row["error"] for row in parse_warc(io.BytesIO(corrupt_content))]
    assert errors == ["wrong block digest", "unreadable record"]


def test_handles_edge_cases(spark, tmp_path):
    schema = (
        "http_header binary, payload binary, file_name string, offset long, url string,"
        " ip_address string, date timestamp_ntz, content_type string, payload_sha1 string,"
        " error string"
    )
    large_payload = BINARY_PAYLOAD * 17_000
    contents = [
        (None, None),
        (HTTP_HEADER, b""),
        (HTTP_HEADER, b""),
        (HTTP_HEADER, large_payload),
        (HTTP_HEADER, b"after"),
    ]
    records_df = make_df(
        spark, [content + (None,) * 8 for content in contents], schema, partitions=1
    )
    rows = convert_and_read_warc(
        spark, with_clashing_columns(records_df), tmp_path / "warc"
    ).collect()
    assert [row.payload for row in rows] == [b"", b"", b"", large_payload, b"after"]
    assert {(row.url, row.date, row.error) for row in rows} == {
        ("", "1970-01-01T00:00:00Z", None)
    }
    assert (
        convert_and_read_warc(
            spark, make_df(spark, [], schema), tmp_path / "empty"
        ).collect()
        == []
    )
