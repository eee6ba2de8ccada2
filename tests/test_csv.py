"""Tests for CSV ingestion. All malformed lines in this file are synthetic."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cabstand.functions import fields
from cabstand.operators.csv_records import HeadedLines, list_rejects
from cabstand.plans.ingest import convert_csv, convert_csv_leniently, is_parquet
from cabstand.schema import TRIPS
from cabstand.sources.archive import unpack_archive
from cabstand.sources.csv import CsvFiles, CsvFormat, read_with_widened_types
from cabstand.sources.parquet import read_parquet, write_parquet
from tests.builders import columns, collect_sorted_tuples, values
from tests.comparison import rows_moved

CSV_SCHEMA = (
    StructType()
    .add("id", "string")
    .add("passenger_count", "integer")
    .add("x", "double")
)


def write_csv_files(directory, **files):
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("a,,b,", ["a", "", "b", ""]),
        ('"a,b","say ""hi""",""', ["a,b", 'say "hi"', ""]),
        (' a ,"\\",é', [" a ", "\\", "é"]),
        pytest.param(
            '"' + 'x,""' * 20_000 + '",1', ['x,"' * 20_000, "1"], id="very long"
        ),
    ],
)
def test_split_fields_respects_quoting(spark, line, expected):
    [actual] = (
        columns(spark, line=[line]).select(fields.split_fields(F.col("line"))).first()
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("kind", "fit", "unfit"),
    [
        (
            "int",
            {"2": 2, "-2.00": -2, "+7": 7},
            ["2.9", " 2", "2\n", "2147483648", "two", "٢"],
        ),
        ("long", {"9223372036854775807.0": 2**63 - 1}, ["9223372036854775808"]),
        (
            "double",
            {"1e3": 1000, ".5": 0.5, "-4.": -4},
            ["1e999", "inf", "1d", "0x1p3", "1 ", "."],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024/02/09", "0000-01-01", "2024-02-09 "],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "2024-01-01T10:00:00",
                "2024-01-01",
            ],
        ),
    ],
)
def test_parse_field_enforces_strict_formats(spark, kind, fit, unfit):
    parsed_col = fields.parse_field(F.col("text"), DataType.fromDDL(kind))
    actual = columns(spark, text=[*fit, *unfit]).select("text", parsed_col).collect()
    assert dict(actual) == fit | dict.fromkeys(unfit)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    path = write_csv_files(
        tmp_path,
        plain='id,passenger_count,x\na,1,0.5\n"NA",null,""\n',
        reordered='\ufeff"x",other,id\r\n1.5,ignored,b\r\n',
        other_case="ID,x\nc,2.5",
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"id\nd\n\nid\n"))
    valid_df, rejected_df = CsvFiles.at(spark, path).validate(CSV_SCHEMA)
    assert rejected_df.isEmpty()
    assert collect_sorted_tuples(valid_df) == [
        (None, None, None),
        (None, None, 2.5),
        ("a", 1, 0.5),
        ("b", None, 1.5),
        ("d", None, None),
        ("id", None, None),
    ]


def test_rejects_report_line_number_and_first_invalid_column(spark, tmp_path):
    header = "x,passenger_count,id"
    lines = [header, "1,1,a", "", "?,?,b", "1,2.5,c", "1,1", "?,1,d,e", header]
    path = write_csv_files(tmp_path, dirty="\n".join(lines), headless="\n1\n")
    _, rejected_df = CsvFiles.at(spark, path).validate(CSV_SCHEMA)
    assert collect_sorted_tuples(rejected_df.drop("file_name")) == [
        (2, "field_count", None, "1"),
        (4, "bad_value", "x", "?,?,b"),
        (5, "bad_value", "passenger_count", "1,2.5,c"),
        (6, "field_count", None, "1,1"),
        (7, "field_count", None, "?,1,d,e"),
        (8, "bad_value", "x", header),
    ]


def test_line_numbers_are_correct_across_input_partitions(spark, tmp_path, setting):
    lines = [
        "id,x",
        *(f"{line_no},{'?' if line_no % 50 == 0 else 1}" for line_no in range(2, 1001)),
    ]
    path = write_csv_files(tmp_path, long="\n".join(lines))
    setting("spark.sql.files.maxPartitionBytes", "1000")
    assert spark.read.text(path).select(F.spark_partition_id()).distinct().count() > 4

    valid_df, rejected_df = CsvFiles.at(spark, path).validate(CSV_SCHEMA)
    assert valid_df.count() == 979
    expected = [(line_no, f"{line_no},?") for line_no in range(50, 1001, 50)]
    assert collect_sorted_tuples(rejected_df.select("line_no", "line_text")) == expected


def test_lenient_read_keeps_short_lines_and_nulls_invalid_values(spark, tmp_path):
    path = write_csv_files(
        tmp_path, a="id,passenger_count,x\na,2.9,?\nb\nc,1,1,1\n", b="id\nd\n"
    )
    files = CsvFiles.at(spark, path)
    df = read_with_widened_types(files, CSV_SCHEMA, partitions=3)
    assert collect_sorted_tuples(df) == [
        ("a", 2.9, None),
        ("b", None, None),
        ("d", None, None),
    ]
    assert values(
        read_with_widened_types(files, CSV_SCHEMA, partitions=1, limit=2), "id"
    ) == ["a", "b"]
    assert files.read_leniently(CSV_SCHEMA, limit=0).isEmpty()


def test_preview_avoids_full_scan_and_conversion_is_single_pass(
    spark, tmp_path, setting
):
    num_rows = 300_000
    path = write_csv_files(
        tmp_path / "in",
        long="id,x\n" + "".join(f"{i:040},1\n" for i in range(num_rows)),
    )
    setting("spark.sql.files.maxPartitionBytes", "1m")
    with rows_moved(spark) as preview_metrics:
        assert CsvFiles.at(spark, path).read_leniently(CSV_SCHEMA, limit=5).count() == 5
    assert (
        0 < preview_metrics["read"] < num_rows / 10 and preview_metrics["written"] < 10
    )
    with rows_moved(spark) as conversion_metrics:
        convert_csv(spark, path, str(tmp_path / "table"))
    assert (
        num_rows < conversion_metrics["read"] < 1.1 * num_rows
        and conversion_metrics["written"] < num_rows + 10
    )
    assert spark.read.parquet(str(tmp_path / "table")).schema == TRIPS


def test_infers_schema_from_valid_lines_of_all_files(spark, tmp_path):
    path = write_csv_files(
        tmp_path / "in",
        a="n;mixed;at;a.b `c`;blank;pickup_datetime\n1;1;2024-01-01 00:00:00;1;NA;\nx;x;x;x;x;?\n",
        b='n;mixed;at;a.b `c`\n2;2.5;;"a;b"\nn;mixed;at;a.b `c`\nx\n',
    )
    convert_csv(
        spark, path, f"{tmp_path}/table", csv_format=CsvFormat(";", infer_types=True)
    )
    output_df = read_parquet(spark, f"{tmp_path}/table")
    assert output_df.schema == StructType.fromDDL(
        "n long, mixed double, at timestamp_ntz, `a.b ``c``` string, blank double,"
        " pickup_datetime timestamp_ntz"
    )
    expected = [
        (1, 1, datetime(2024, 1, 1), "1", None, None),
        (2, 2.5, None, "a;b", None, None),
    ]
    assert collect_sorted_tuples(output_df) == expected
    rejected_df = read_parquet(spark, f"{tmp_path}/table_quarantine").select(
        "line_no", "reason"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (3, "bad_value"),
        (3, "repeated_header"),
        (4, "field_count"),
    ]


def test_quarantines_malformed_lines_when_table_has_no_string_columns(spark, tmp_path):
    path = write_csv_files(tmp_path / "in", a="reason,line_text\n1,2\n3\n")
    convert_csv(
        spark, path, f"{tmp_path}/table", csv_format=CsvFormat(infer_types=True)
    )
    assert collect_sorted_tuples(read_parquet(spark, f"{tmp_path}/table")) == [(1, 2)]
    assert values(read_parquet(spark, f"{tmp_path}/table_quarantine"), "line_text") == [
        "3"
    ]


def test_conversion_partitions_by_source_date_column_and_overwrites_table(
    spark, tmp_path
):
    output_path = tmp_path / "table"
    convert_csv(
        spark,
        write_csv_files(tmp_path / "old", a="id,pickup_date\na,2024-01-01\n"),
        str(output_path),
    )
    new_input_path = write_csv_files(
        tmp_path / "new", a="id,pickup_date\nb,2024-01-02\nc,\nd,2024/01/02\n"
    )
    convert_csv(spark, new_input_path, str(output_path))

    output_df = read_parquet(spark, str(output_path)).select("id", "pickup_date")
    assert collect_sorted_tuples(output_df) == [("b", date(2024, 1, 2)), ("c", None)]
    assert [
        partition_dir.name for partition_dir in output_path.glob("pickup_date=2*")
    ] == ["pickup_date=2024-01-02"]
    assert values(read_parquet(spark, f"{output_path}_quarantine"), "line_text") == [
        "d,2024/01/02"
    ]


def test_lenient_conversion_widens_integers(spark, tmp_path):
    path = write_csv_files(tmp_path / "in", a="id,passenger_count\na,2.5\n")
    convert_csv_leniently(spark, path, str(tmp_path / "table"))
    assert values(read_parquet(spark, str(tmp_path / "table")), "passenger_count") == [
        2.5
    ]


def test_archive_parses_identically_in_place_and_unpacked_in_chunks(spark, tmp_path):
    archive_df = columns(
        spark,
        file_name=["_a/b c%.csv"] * 6 + ["headless.csv"],
        line_no=[1, 2, 3, 5, 40, 41, 2],
        line_text=["id,vendor_id", "a,1", "b,?", "b,!", "c,3", "c,3", "d,4"],
    )
    archive_rejected_df = list_rejects(
        HeadedLines.from_numbered(archive_df).parse(TRIPS)
    )
    expected_reasons = [(2, "field_count"), (3, "bad_value"), (5, "bad_value")]
    assert (
        collect_sorted_tuples(archive_rejected_df.select("line_no", "reason"))
        == expected_reasons
    )

    unpack_archive(archive_df, str(tmp_path / "files"), lines_per_piece=3)
    valid_df, rejected_df = CsvFiles.at(spark, str(tmp_path / "files")).validate(TRIPS)
    assert values(valid_df, "id") == ["a", "c", "c"]
    assert collect_sorted_tuples(rejected_df) == collect_sorted_tuples(
        archive_rejected_df
    )


@pytest.mark.parametrize(
    ("rows", "partition_by"), [(2, []), (2, ["day"]), (0, ["day"])]
)
def test_detects_parquet_table_without_file_extension(
    spark, tmp_path, rows, partition_by
):
    path = str(tmp_path / "trips")
    write_parquet(
        columns(spark, id=["a", "b"], day=[1, 2]).limit(rows), path, partition_by
    )
    assert is_parquet(spark, path)


@pytest.mark.parametrize("within", ["", "/a.csv", "/*.csv"])
def test_csv_next_to_converted_table_is_not_detected_as_parquet(
    spark, tmp_path, within
):
    export_dir = write_csv_files(tmp_path / "exports", a="id\n1\n")
    write_parquet(columns(spark, id=["1"]), f"{export_dir}/converted.parquet")
    assert not is_parquet(spark, export_dir + within)
