"""Reader for versions 1 and 2 of ARC, the web-archive format that preceded WARC.

A record consists of a header line, content of the declared length, and a newline. A "filedesc"
record declares the version, which determines the fields of subsequent header lines.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from cabstand.llm.record_files import read_exactly, read_records

# Header line fields by ARC version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "declared_offset",
        "declared_file",
        "length",
    ),
}
FILE_HEADER_PREFIX = "filedesc://"

_RECORD_SCHEMA = (
    "offset long, version int, url string, ip_address string, date timestamp_ntz,"
    " content_type string, http_header binary, payload binary, payload_sha1 string, error string"
)
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n")
_TIMESTAMP_PATTERN = re.compile(
    "([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})(?:([0-9]{2})[0-9]{0,3})?"
)
_LENGTH_PATTERN = re.compile("[0-9]{1,18}")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ARC files at ``path``, one row per record, including file headers.

    ``offset`` is the record's byte offset in the decompressed file, and ``date`` is in UTC. The
    content is split into ``http_header`` (empty if absent) and ``payload``. A corrupt record does
    not affect the others: it yields a row with an ``error``, and parsing resumes at the next header.
    """
    return read_records(spark, path, parse_arc, _RECORD_SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one file, accepting both header versions until the file declares one."""
    versions, is_resyncing = (2, 1), False
    while line := stream.readline():
        offset = stream.tell() - len(line)
        header = _parse_header(
            line, (2, 1) if line.startswith(FILE_HEADER_PREFIX.encode()) else versions
        )
        if header is None:
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"offset": offset, "error": "unreadable header line"}
            continue

        content = read_exactly(stream, int(header["length"]))
        is_file_header = header["url"].startswith(FILE_HEADER_PREFIX)
        # Writers differ on whether a file header's length includes its trailing newline.
        is_resyncing = content is None or not (
            is_file_header or stream.read(1) in (b"\n", b"")
        )
        if is_resyncing:
            yield header | {"offset": offset, "error": "wrong declared length"}
            stream.seek(offset + len(line))
            continue
        if is_file_header and content[:2] in (b"1 ", b"2 "):
            versions = (int(content[:1]),)
        yield header | {"offset": offset} | split_content(content)


def split_content(content: bytes) -> dict:
    """Return the ``http_header`` with its trailing blank line, the ``payload`` and its SHA-1."""
    match = (
        _END_OF_HTTP_HEADER.search(content) if content.startswith(b"HTTP/") else None
    )
    header, payload = (
        (content[: match.end()], content[match.end() :]) if match else (b"", content)
    )
    digest = hashlib.sha1(payload).hexdigest()
    return {"http_header": header, "payload": payload, "payload_sha1": digest}


def _parse_header(line: bytes, versions: tuple[int, ...]) -> dict | None:
    text = line.rstrip(b"\r\n").decode(errors="replace")
    for version in versions:
        # Old crawlers left spaces in URLs, so split the fields from the right.
        field_names = HEADER_FIELDS[version]
        header = dict(zip(field_names, text.rsplit(" ", len(field_names) - 1)))
        if _LENGTH_PATTERN.fullmatch(header.get("length", "")) and (
            date := _parse_date(header["date"])
        ):
            return header | {"version": version, "date": date}
    return None


def _parse_date(timestamp: str) -> datetime | None:
    """Parse a 14-digit timestamp. Some crawlers omitted the seconds or added fractional seconds."""
    match = _TIMESTAMP_PATTERN.fullmatch(timestamp)
    try:
        return match and datetime(*map(int, match.groups("0")))
    except ValueError:
        return None
