"""Read and write binary record files, one gzip member per record, on any Spark file system."""

import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.llm.frames import map_batches, map_slices
from cabstand.sources.filesystem import SharedPath

# About 100 MB of compressed web pages. Files are not splittable on read, so they must stay small.
RECORDS_PER_FILE = 5_000

_BATCH_BYTES = 4 * 2**20
_CHUNK_BYTES = 8 * 2**10
_ROW_BYTES = 256
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_records(
    df: DataFrame,
    path: str,
    serialize: Callable[[dict], bytes],
    sized_by: str,
    suffix: str,
    level: int = zlib.Z_BEST_SPEED,
) -> None:
    """Serialize each row with ``serialize`` and write the gzipped records to a new directory.

    Spark's text writer passes bytes through unchanged and only commits output from successful tasks.
    It appends a line separator to each row, which here supplies the last byte of the gzip member.
    """

    def compress_batch(batch: pa.RecordBatch) -> dict:
        return {
            "member": [
                _compress_record(serialize(row), level) for row in batch.to_pylist()
            ]
        }

    compressed_df = map_slices(
        df, compress_batch, "member binary", sized_by, _BATCH_BYTES
    )
    writer = compressed_df.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, "none", lineSep="\0"
    )
    output_dir = SharedPath(df.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).move_to(
                output_dir / (name.removesuffix(".txt") + suffix)
            )


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterable[dict]],
    fields: str,
) -> DataFrame:
    """Parse each plain or gzipped file into rows with ``parse``, prepending a ``file_name`` column.

    Decompression is streamed. A file with corrupt gzip data ends with a row in which ``error`` is
    the only parsed field set, so ``fields`` must include ``error``.
    """
    spark_schema = StructType.fromDDL(f"file_name string, {fields}")
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for name, content in zip(*batch.columns):
                for row in _parse_file(content.as_buffer(), parse):
                    rows.append(row | {"file_name": name.as_py()})
                    buffered_bytes += _ROW_BYTES + sum(
                        len(v) for v in row.values() if isinstance(v, bytes)
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = spark.read.format("binaryFile").load(path)
    return map_batches(
        files_df.select("_metadata.file_name", "content"), parse_batches, spark_schema
    )


def read_exactly(stream: BinaryIO, length: int) -> bytes | None:
    """Read exactly ``length`` bytes, or return None if the stream ends first.

    Reads in chunks so that a corrupt length cannot trigger a huge up-front allocation.
    """
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return None if length else b"".join(chunks)


def _compress_record(record: bytes, level: int) -> bytes:
    """Gzip a record and strip the trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MB. Larger records are followed by an empty member so that the last byte is still zero.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return (member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _parse_file(content: pa.Buffer, parse: Callable) -> Iterator[dict]:
    is_gzipped = content[:2].to_pybytes() == _GZIP_MAGIC
    try:
        yield from parse(
            io.BufferedReader(_GzipMemberReader(content))
            if is_gzipped
            else io.BytesIO(content)
        )
    except zlib.error:
        yield {"error": "damaged compression"}


class _GzipMemberReader(io.RawIOBase):
    """Streaming reader for concatenated gzip members. Twice as fast as ``gzip`` on small members."""

    def __init__(self, compressed: pa.Buffer) -> None:
        self._packed = memoryview(compressed)
        self._member = None
        self._used = 0
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        self._member, self._used, self._position = None, 0, 0
        while self._position < position and self.read(
            min(position - self._position, _CHUNK_BYTES)
        ):
            pass
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and (self._member or self._used < len(self._packed)):
            decompressor = self._member or zlib.decompressobj(_GZIP_WBITS)
            chunk = self._packed[self._used : self._used + _CHUNK_BYTES]
            decompressed = decompressor.decompress(chunk, len(buffer))
            if not (chunk or decompressed or decompressor.eof):
                raise zlib.error("the last member is cut short")
            unconsumed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._used += len(chunk) - len(unconsumed)
            self._member = None if decompressor.eof else decompressor
        buffer[: len(decompressed)] = decompressed
        self._position += len(decompressed)
        return len(decompressed)
