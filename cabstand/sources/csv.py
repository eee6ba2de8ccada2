"""Read CSV exports, parsing each file according to its own header row.

Files are scanned as text, so large files are split across tasks and each line is parsed once.
Each line is one record. Empty lines are skipped, and an empty first line means no header.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cabstand.operators.columns import quoted, create_small_df
from cabstand.operators.csv_records import (
    FIELD_CLASSES,
    HeadedLines,
    inferred_type,
    list_rejects,
)
from cabstand.operators.lookup import Lookup
from cabstand.operators.skew import repartition_salted_single_pass
from cabstand.schema import DATED_NEW_TRIPS, LABEL, PICKUP_DATE, PICKUP_TIME, TRIPS
from cabstand.scratch import (
    collect_bounded,
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)
from cabstand.sources.archive import with_source_files
from cabstand.sources.filesystem import ManagedFolder, SharedPath
from cabstand.sources.parquet import MAX_ROWS_PER_FILE, clear_table
from cabstand.sources.text_files import TextFiles

Transform = Callable[[DataFrame], DataFrame]

DEFAULT_PARTITIONS = 32
MAX_COLUMNS = 10_000

_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}

_REJECTED_LINES_SCHEMA = (
    "file_name string, _block long, _position long, reason string, bad_column string,"
    " line_text string"
)


@dataclass(frozen=True)
class CsvFormat:
    """CSV read options. By default, files use the trip schema and extra columns are ignored.

    With ``infer_types``, every column is kept and its type is inferred from all of its values,
    except that ``time_columns`` must be timestamps and ``text_columns`` remain strings.
    """

    separator: str = ","
    infer_types: bool = False
    time_columns: Sequence[str] = (PICKUP_TIME, "dropoff_datetime")
    text_columns: Sequence[str] = ()


class ValidationResult(NamedTuple):
    """Typed records parsed from valid lines, and the rejected lines with their reasons."""

    records: DataFrame
    rejects: DataFrame


class CsvFiles:
    """A set of whole CSV files. Strict reads reject lines with a bad field count or value."""

    def __init__(self, files: TextFiles, csv_format: CsvFormat = CsvFormat()) -> None:
        self._spark = files.spark
        self._files = files
        self._format = csv_format
        headers = files.first_lines().selectExpr(
            "file_name", "nullif(line_text, '') AS header"
        )
        self._headers = materialize(headers.hint("rebalance"))

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
    ) -> "CsvFiles":
        """Create an instance from a file path, folder or glob pattern."""
        return cls(TextFiles(spark, [path]), csv_format)

    def schema(self) -> StructType:
        """Infer the schema if ``infer_types`` is set, or select a trip schema from the headers."""
        if self._format.infer_types:
            return self._infer_schema()
        presence_checks = (
            f"bool_or(column_name = '{name}')" for name in (PICKUP_DATE, LABEL)
        )
        header_columns = self._headed(self._files.lines()).header_columns()
        has_date, has_label = header_columns.selectExpr(*presence_checks).first()
        if not has_date:
            return TRIPS
        return (
            StructType([*TRIPS, DATED_NEW_TRIPS[PICKUP_DATE]])
            if has_label
            else DATED_NEW_TRIPS
        )

    def convert(
        self,
        schema: StructType,
        table_path: str,
        partition_by: Sequence[str] = (),
        include_file_name: bool = False,
        transform: Transform | None = None,
    ) -> DataFrame:
        """Overwrite a Parquet table with the valid records and return the rejected lines.

        Both are staged in a single pass, and the records are moved into the table on success.
        ``include_file_name`` adds each record's source file name. ``transform`` runs before the
        write; it must preserve every row, including all-null rows, and any unknown columns.
        """
        target = SharedPath(self._spark, table_path)
        staging_folder = ManagedFolder(target.parent(), "_converting")
        try:
            lines = self._parse(schema, include_file_name)
            lines = transform(lines) if transform else lines
            records, rejects = self._sort_lines(
                lines, staging_folder / "lines", partition_by
            )
            clear_table(self._spark, table_path, records.schema)
            staging_folder.hand_over("lines/_accepted=true", target)
        finally:
            staging_folder.remove()
        return rejects

    def validate(self, schema: StructType | None = None) -> ValidationResult:
        """Validate the lines into a scratch table, for jobs that scan the records repeatedly."""
        folder = (
            SharedPath(self._spark, create_scratch_folder(self._spark, "csv")) / "lines"
        )
        return self._sort_lines(self._parse(schema or self.schema()), folder)

    def read_leniently(self, schema: StructType, limit: int | None = None) -> DataFrame:
        """Read permissively: invalid values become null; only lines with extra fields are dropped.

        ``limit`` keeps the first rows in file name and line order, and stops reading there.
        """

        def parse_records(lines: DataFrame) -> DataFrame:
            return (
                self._headed(lines)
                .parse(schema)
                .filter("extra_fields <= 0")
                .select("record.*")
            )

        if limit is None:
            return parse_records(self._files.lines())
        result_df = create_small_df(self._spark, [], schema.toDDL())
        for file in (
            self._headers.select("file_name").orderBy("file_name").toLocalIterator()
        ):
            if not limit:
                break
            file_df = parse_records(self._files.lines_of(file.file_name)).limit(limit)
            file_df, row_count = materialize_with_metric(file_df, F.count("*"))
            result_df = result_df.union(file_df)
            limit = limit - row_count
        return result_df

    def _headed(self, lines: DataFrame) -> HeadedLines:
        data_lines = lines.filter("(_block > 0 OR _position > 0) AND line_text != ''")
        return HeadedLines(
            data_lines, self._headers, self._format.separator, self._format.infer_types
        )

    def _infer_schema(self) -> StructType:
        field_classes = self._headed(self._files.lines()).field_classes(
            self._format.time_columns
        )
        class_counts = field_classes.groupBy("column_name").agg(
            F.min("column_no").alias("place"),
            *(F.sum(name).alias(name) for name in FIELD_CLASSES),
        )
        column_types = class_counts.orderBy("place", "column_name").select(
            "column_name", inferred_type()
        )
        type_overrides = dict.fromkeys(self._format.text_columns, "string")
        type_overrides |= dict.fromkeys(self._format.time_columns, "timestamp")
        schema = StructType()
        for name, dtype in zip(
            *collect_bounded(column_types, MAX_COLUMNS, "columns").to_pydict().values()
        ):
            schema.add(name, _SPARK_TYPES[type_overrides.get(name, dtype)])
        return schema

    @cached_property
    def _origins(self) -> Lookup:
        return Lookup.compute(with_source_files(self._headers.select("file_name")))

    def _parse(self, schema: StructType, include_file_name: bool = False) -> DataFrame:
        """Parse each line into a row. Invalid lines get nulls and JSON details in ``_rejected``."""
        parsed_df = self._headed(self._files.lines()).parse(schema)
        columns = {name: F.col("record")[name] for name in schema.names}
        if include_file_name:
            parsed_df = self._origins.join_to(parsed_df, ["file_name"])
            columns["file_name"] = F.col("origin")
        reject_json = F.to_json(
            F.struct(*StructType.fromDDL(_REJECTED_LINES_SCHEMA).names)
        )
        return parsed_df.select(
            *(
                F.when(F.isnull("reason"), column).alias(name)
                for name, column in columns.items()
            ),
            F.when(F.isnotnull("reason"), reject_json).alias("_rejected"),
        )

    def _sort_lines(
        self, lines: DataFrame, folder: SharedPath, partition_by: Sequence[str] = ()
    ) -> ValidationResult:
        """Write valid records and rejected lines to separate ``_accepted`` partitions."""
        schema = lines.drop("_rejected").schema.toNullable()
        # Both partitions share a schema, so rejects store their JSON in the first string column.
        string_columns = (name for name, dtype in lines.dtypes if dtype == "string")
        payload_column = next(
            name for name in string_columns if name not in partition_by
        )
        columns = {name: F.col(quoted(name)) for name in schema.names}
        columns[payload_column] = F.coalesce("_rejected", quoted(payload_column))
        columns["_accepted"] = F.isnull("_rejected")
        output_df = lines.select(
            *(column.alias(name) for name, column in columns.items())
        )
        writer = (
            repartition_salted_single_pass(output_df, partition_by)
            if partition_by
            else output_df
        ).write
        writer = writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        writer.partitionBy("_accepted", *partition_by).parquet(folder.uri)

        payloads = _read_parquet_or_empty(
            folder / "_accepted=false", StructType().add(payload_column, "string")
        )
        rejects = payloads.toDF("line").select(
            F.inline(F.array(F.from_json("line", _REJECTED_LINES_SCHEMA)))
        )
        numbered_rejects = self._origins.join_to(
            self._files.with_line_numbers(rejects), ["file_name"]
        )
        source_columns = {
            "file_name": F.col("origin"),
            "line_no": F.expr("line_no + shift"),
        }
        records = _read_parquet_or_empty(folder / "_accepted=true", schema)
        return ValidationResult(
            records, list_rejects(numbered_rejects.withColumns(source_columns))
        )


def read_with_widened_types(
    files: CsvFiles,
    schema: StructType | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    limit: int | None = None,
) -> DataFrame:
    """Read files permissively, widening integer columns to double, and repartition evenly."""
    widened_fields = [
        (
            StructField(field.name, DoubleType())
            if isinstance(field.dataType, IntegralType)
            else field
        )
        for field in schema or files.schema()
    ]
    return files.read_leniently(StructType(widened_fields), limit).repartition(
        partitions
    )


def _read_parquet_or_empty(folder: SharedPath, schema: StructType) -> DataFrame:
    if not folder.exists():
        return folder.spark.createDataFrame([], schema).limit(0)
    return folder.spark.read.schema(schema).parquet(folder.uri).to(schema)
