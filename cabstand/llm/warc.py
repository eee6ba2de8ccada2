"""Convert legacy ARC archives to WARC 1.1 with payload deduplication, and read WARC files."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.arc import FILE_HEADER_PREFIX, split_content
from cabstand.llm.record_files import read_exactly, read_records, write_records
from cabstand.operators.lookup import Lookup
from cabstand.scratch import materialize

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each output column to the WARC header it is read from.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "ip_address": "warc-ip-address",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
}

_RECORD_SCHEMA = ", ".join(
    [*(f"{name} string" for name in HEADERS)]
    + ["http_header binary, payload binary, payload_sha1 string, error string"]
)
_ORIGIN_COLUMNS = ("file_name", "offset", "url", "date")
_UNKNOWN_ADDRESSES = ("", "-", "0.0.0.0")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def convert_to_warc(
    records: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> None:
    """Write records from :func:`~cabstand.llm.arc.read_arc` as WARC files in a new directory.

    A file header becomes a "warcinfo" record, an HTTP capture a "response" and anything else a
    "resource". Responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the one with the lowest ``precedence`` (by default the earliest) keeps its
    payload, and the others become "revisit" records that refer to it. Record ids are derived from
    each record's origin, so they are stable across reruns.

    Rows with an ``error`` are dropped. A null payload or URL is treated as empty, a null date
    defaults to the Unix epoch, and a null precedence sorts last. Ties are broken by file and
    offset, and duplicate rows produce duplicate records. Payloads are not truncated. Empty input
    produces an archive with no records, and extra columns are ignored.
    """
    rank = F.col("date") if precedence is None else precedence
    valid_df = records.filter("error IS NULL").select(
        "file_name",
        "offset",
        F.expr("nvl(url, '') AS url"),
        F.expr("nvl(date, TIMESTAMP_NTZ '1970-01-01') AS date"),
        "ip_address",
        "content_type",
        F.expr("nvl(http_header, X'') AS http_header"),
        F.expr("nvl(payload, X'') AS payload"),
        F.expr("nvl(payload_sha1, sha1(nvl(payload, X''))) AS payload_sha1"),
        rank.alias("rank"),
    )
    is_dedup_candidate = (F.length("http_header") > 0) & (
        F.length("payload") >= min_revisit_bytes
    )
    sort_key = F.struct(F.isnull("rank"), "rank", *_ORIGIN_COLUMNS)
    originals = Lookup.compute(
        valid_df.filter(is_dedup_candidate)
        .groupBy("payload_sha1")
        .agg(F.count("*").alias("n"), F.min(sort_key).alias("first"))
        .filter("n > 1")
        .select(
            "payload_sha1",
            F.struct(*(f"first.{name}" for name in _ORIGIN_COLUMNS)).alias("original"),
        )
    )
    is_revisit = is_dedup_candidate & (F.col("original") != F.struct(*_ORIGIN_COLUMNS))
    joined_df = originals.join_to(valid_df.drop("rank"), ["payload_sha1"], "left")
    joined_df = joined_df.withColumn("original", F.when(is_revisit, F.col("original")))
    write_records(joined_df, path, _serialize, sized_by="payload", suffix=".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, returning one row per record.

    ``payload_sha1`` is computed from the payload, or read from the header for revisit records.
    ``error`` is set on records whose block does not match its digest, and on the last row of a file
    that cannot be read to the end.
    """
    return read_records(spark, path, parse_warc, _RECORD_SCHEMA)


def resolve_revisits(index_df: DataFrame, *columns: str) -> DataFrame:
    """Self-join ``refers_to`` to ``record_id``, adding an ``original`` struct of ``columns``."""
    index_df = materialize(index_df)
    referenced_ids = index_df.select("refers_to").dropna().distinct()
    originals_df = index_df.select("record_id", F.struct(*columns)).toDF(
        "refers_to", "original"
    )
    referenced_df = originals_df.join(referenced_ids, "refers_to").dropDuplicates(
        ["refers_to"]
    )
    return Lookup.compute(referenced_df).join_to(index_df, ["refers_to"], "left")


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of a single WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while header_line := stream.readline().strip():
            name, _, value = header_line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip(" \t")
        content_length = headers.get("content-length", "")
        is_record = line.startswith(b"WARC/") and content_length.isdecimal()
        if (
            not is_record
            or (block := read_exactly(stream, int(content_length))) is None
        ):
            yield {"error": "unreadable record"}
            return

        row = {
            column: headers.get(name) for column, name in HEADERS.items()
        } | split_content(block)
        if row["record_type"] == "revisit":
            row["payload_sha1"] = _parse_sha1_digest(
                headers.get("warc-payload-digest", "")
            )
        expected_digest = _parse_sha1_digest(headers.get("warc-block-digest", ""))
        if expected_digest not in (None, hashlib.sha1(block).hexdigest()):
            row["error"] = "wrong block digest"
        yield row


def _serialize(row: dict) -> bytes:
    original = row["original"]
    is_http = bool(row["http_header"])
    block = row["http_header"] if original else row["http_header"] + row["payload"]
    headers = {"WARC-Record-ID": _record_id(row), "WARC-Date": _format_warc_date(row)}
    if row["url"].startswith(FILE_HEADER_PREFIX):
        record_type = "warcinfo"
        headers["WARC-Filename"] = _escape_header_value(
            row["url"].removeprefix(FILE_HEADER_PREFIX)
        )
    else:
        record_type = "revisit" if original else "response" if is_http else "resource"
        headers["WARC-Target-URI"] = _escape_header_value(row["url"])
        headers["WARC-Payload-Digest"] = _format_sha1_digest(
            bytes.fromhex(row["payload_sha1"])
        )
        if (row["ip_address"] or "") not in _UNKNOWN_ADDRESSES:
            headers["WARC-IP-Address"] = _escape_header_value(row["ip_address"])
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original)
        headers["WARC-Refers-To-Target-URI"] = _escape_header_value(original["url"])
        headers["WARC-Refers-To-Date"] = _format_warc_date(original)

    headers["WARC-Block-Digest"] = _format_sha1_digest(hashlib.sha1(block).digest())
    headers["Content-Type"] = (
        "application/http;msgtype=response" if is_http else _media_type(row)
    )
    headers["Content-Length"] = len(block)
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"".join(
        [
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\n{header_lines}\r\n".encode(),
            block,
            b"\r\n\r\n",
        ]
    )


def _record_id(record: dict) -> str:
    name = f"arc:{record['file_name']}#{record['offset']} {_format_warc_date(record)} {record['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(record: dict) -> str:
    return f"{record['date'].isoformat(timespec='seconds')}Z"


def _media_type(row: dict) -> str:
    content_type = row["content_type"] or ""
    return (
        _escape_header_value(content_type)
        if "/" in content_type
        else "application/octet-stream"
    )


def _escape_header_value(value: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), value)


def _format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_sha1_digest(header_value: str) -> str | None:
    """Convert a Base32 SHA-1 digest header to hex, or return None for any other format."""
    match = re.fullmatch("sha1:([A-Z2-7]{32})", header_value)
    return match and base64.b32decode(match[1]).hex()
