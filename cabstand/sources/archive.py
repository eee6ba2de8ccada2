"""Unpack CSV exports that are archived as a table of numbered lines."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.scratch import collect_bounded
from cabstand.session import get_shuffle_partitions

MIN_LINES_PER_CHUNK = 2_000
MAX_LINES_PER_CHUNK = 1_000_000
MAX_ARCHIVES = 10_000

# File names may contain any character, so folders use their MD5 hash. This table maps them back.
_FILE_NAMES_PATH = "_archive/names"
_CHUNK_PATH_PATTERN = r"^(.*)/export=([0-9a-f]{32})/first_line=(-?[0-9]+)/[^/]+$"


def unpack_archive(
    lines: DataFrame, folder: str, lines_per_piece: int | None = None
) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``line_text``) out as CSV files.

    Large files are split into chunks that each repeat the header, so they are written in parallel.
    Missing lines, including the header, are left empty. Each chunk's path encodes its source file
    and first line number, so :func:`with_source_files` can trace every line back.
    """
    if lines_per_piece is None:
        target_chunk_size = (
            lines.count() // get_shuffle_partitions(lines.sparkSession) // 2
        )
        lines_per_piece = min(
            max(target_chunk_size, MIN_LINES_PER_CHUNK), MAX_LINES_PER_CHUNK
        )
    file_names = lines.select("file_name").distinct()
    file_names.write.mode("append").parquet(f"{folder}/{_FILE_NAMES_PATH}")

    chunk_expr = f"line_no DIV {lines_per_piece} AS piece"
    keyed_lines = lines.selectExpr(
        "md5(file_name) AS export", chunk_expr, "line_no", "line_text"
    )
    headers = keyed_lines.filter("line_no = 1").select("export", "line_text")
    chunk_headers = (
        keyed_lines.select("export", "piece").distinct().join(headers, "export", "left")
    )
    chunk_window = Window.partitionBy("export", "piece")
    missing_count = (
        F.col("line_no") - F.lag("line_no").over(chunk_window.orderBy("line_no")) - 1
    )
    (
        keyed_lines.filter("line_no != 1")
        .unionByName(chunk_headers.fillna({"line_text": ""}), allowMissingColumns=True)
        .withColumns(
            {"absent": missing_count, "first_line": F.min("line_no").over(chunk_window)}
        )
        .fillna({"absent": 0, "first_line": 1})
        .sortWithinPartitions("export", "first_line", "line_no")
        .selectExpr(
            "export", "first_line", r"repeat('\r\n', int(absent)) || line_text AS value"
        )
        .write.partitionBy("export", "first_line")
        .mode("append")
        .text(folder, lineSep="\r\n")
    )


def with_source_files(files: DataFrame) -> DataFrame:
    """Add the source file (``origin``) and line number offset (``shift``) of each ``file_name``.

    Chunks of an unpacked archive map to the archived file name; other files map to themselves.
    """
    folder, name_hash, first_line = (
        F.regexp_extract("file_name", _CHUNK_PATH_PATTERN, n) for n in (1, 2, 3)
    )
    archives = files.select(folder.alias("folder")).filter("folder != ''").distinct()
    folders = collect_bounded(archives, MAX_ARCHIVES, "unpacked archives")[
        "folder"
    ].to_pylist()
    if not folders:
        return files.withColumns({"origin": F.col("file_name"), "shift": F.lit(0)})

    reader = files.sparkSession.read.schema("file_name string")
    source_names = reader.parquet(
        *(f"{unquote(folder)}/{_FILE_NAMES_PATH}" for folder in folders)
    ).distinct()
    joined_df = files.join(
        source_names.toDF("origin"), name_hash == F.md5("origin"), "left"
    )
    line_offset = F.coalesce(first_line.try_cast("long") - 2, F.lit(0))
    return joined_df.withColumns(
        {"origin": F.coalesce("origin", "file_name"), "shift": line_offset}
    )
