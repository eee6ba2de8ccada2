"""Parse CSV lines into typed records using each file's own header."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType, TimestampNTZType

from cabstand.functions import fields
from cabstand.operators.lookup import Lookup

# Each field is counted under the first of these type classes that it matches.
FIELD_CLASSES = (
    "null_fields",
    "integer_fields",
    "decimal_fields",
    "time_fields",
    "text_fields",
)


@dataclass(frozen=True)
class HeadedLines:
    """CSV ``lines`` (file_name, line_text) and their ``headers`` (file_name, header).

    Columns are matched to a file's header by exact name: missing ones are null and unknown ones
    are ignored. A file without a header has no fields. Other columns of ``lines`` pass through.
    With ``refuse_headers``, repeated header lines are rejected regardless of the column types.
    """

    lines: DataFrame
    headers: DataFrame
    separator: str = ","
    refuse_headers: bool = False

    @classmethod
    def from_numbered(cls, lines: DataFrame, separator: str = ",") -> "HeadedLines":
        """Use line 1 of each file as its header and the remaining non-empty lines as records."""
        non_empty_df = lines.filter("line_text != ''")
        headers = non_empty_df.filter("line_no = 1").selectExpr(
            "file_name", "line_text AS header"
        )
        return cls(non_empty_df.filter("line_no != 1"), headers, separator)

    def header_columns(self) -> DataFrame:
        """Return one row per file and header field, with 1-based ``column_no`` and ``column_name``."""
        exploded_df = self.headers.select(
            "file_name", F.posexplode(self._header_names())
        )
        return exploded_df.selectExpr(
            "file_name", "pos + 1 AS column_no", "col AS column_name"
        )

    def parse(self, schema: StructType) -> DataFrame:
        """Add a ``record`` struct with the given schema, plus validation columns.

        Missing or unparseable fields are null. ``extra_fields`` is the line's field count minus
        its header's, and ``reason`` is the rejection reason, if any. ``bad_column`` names the
        leftmost column whose value is present but cannot be parsed as its type.
        """
        names = F.lit(schema.names).cast("array<string>")
        raw_values = F.transform(
            "_places", lambda pos: fields.missing_to_null(F.get("_fields", pos - 1))
        )
        extracted_df = self._split(schema.names).withColumns(
            {
                "_texts": raw_values,
                "_extra": F.expr("size(_fields) - coalesce(_width, 0)"),
            }
        )

        values = {
            f"_value_{index}": fields.parse_field(
                F.expr(f"get(_texts, {index})"), field.dataType
            )
            for index, field in enumerate(schema)
        }
        null_flags = F.array(*map(F.isnull, values)).cast("array<boolean>")
        typed_df = extracted_df.withColumns(values).withColumn("_unread", null_flags)

        invalid_positions = (
            "filter(_places, (place, i) -> _unread[i] AND _texts[i] IS NOT NULL)"
        )
        first_invalid = F.expr(
            f"int(array_position(_places, array_min({invalid_positions})))"
        )
        # Catalyst would inline the whole parse expression into every filter on a plain column.
        # A single-row generator blocks that predicate pushdown.
        checks = F.struct(
            "_extra", F.element_at(names, first_invalid), self._is_refused_header()
        )
        record = F.struct(
            *(F.col(value).alias(name) for value, name in zip(values, schema.names))
        )
        validated_df = typed_df.select(
            *self.lines.columns,
            record.alias("record"),
            F.inline_outer(F.array(checks)).alias(
                "extra_fields", "bad_column", "_is_header"
            ),
        )
        reason = """CASE
            WHEN extra_fields != 0 THEN 'field_count'
            WHEN _is_header THEN 'repeated_header'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
        END"""
        return validated_df.withColumn("reason", F.expr(reason)).drop("_is_header")

    def field_classes(self, time_columns: Sequence[str] = ()) -> DataFrame:
        """Count the values in each type class per file and header field.

        Lines are skipped if their field count differs from the header's, or if they have an
        unparseable value in one of the ``time_columns``.
        """

        def is_time_or_missing(pos: Column) -> Column:
            field = fields.missing_to_null(F.get("_fields", pos - 1))
            return F.isnull(field) | F.isnotnull(
                fields.parse_field(field, TimestampNTZType())
            )

        text = F.col("text")
        is_integer = fields.matches_pattern(text, fields.INTEGER_PATTERN)
        type_checks = (
            fields.is_missing(text),
            is_integer & F.isnotnull(text.try_cast(LongType())),
            F.isnotnull(fields.parse_field(text, DoubleType())),
            F.isnotnull(fields.parse_field(text, TimestampNTZType())),
            F.lit(True),
        )
        class_index = F.coalesce(
            *(F.when(check, index) for index, check in enumerate(type_checks))
        )
        counts_df = (
            self._split(time_columns)
            # As in parse, the generator blocks pushdown so the filters do not re-split the line.
            .selectExpr(
                "* EXCEPT (_fields)", "explode_outer(array(_fields)) AS _fields"
            )
            .filter("size(_fields) = _width")
            .filter(
                F.forall("_places", is_time_or_missing) & ~self._is_refused_header()
            )
            .select("file_name", F.posexplode("_fields").alias("pos", "text"))
            .select(
                "file_name", F.expr("pos + 1 AS column_no"), class_index.alias("class")
            )
            .groupBy("file_name", "column_no")
            .agg(
                *(
                    F.expr(f"count_if(class = {i}) AS {c}")
                    for i, c in enumerate(FIELD_CLASSES)
                )
            )
        )
        columns_df = self.header_columns().join(
            counts_df, ["file_name", "column_no"], "left"
        )
        return columns_df.fillna(0, list(FIELD_CLASSES))

    def _header_names(self) -> Column:
        return fields.split_fields(F.col("header"), self.separator)

    def _is_refused_header(self) -> Column:
        return F.lit(self.refuse_headers) & (F.xxhash64("_fields") == F.col("_header"))

    def _split(self, names: Sequence[str]) -> DataFrame:
        """Split lines into ``_fields`` and join each file's header metadata.

        ``_width`` is the header's field count and ``_places`` holds the positions of ``names``.
        """
        requested_names = F.lit(list(names)).cast("array<string>")
        positions = F.transform(
            requested_names, lambda name: F.array_position("_names", name).cast("int")
        )
        header_lookup = Lookup.compute(
            self.headers.withColumn("_names", self._header_names()).select(
                "file_name",
                F.array_size("_names").alias("_width"),
                F.xxhash64("_names").alias("_header"),
                positions.alias("_places"),
            )
        )
        joined_df = header_lookup.join_to(self.lines, ["file_name"], "left")
        line_fields = fields.split_fields(F.col("line_text"), self.separator)
        return joined_df.withColumn("_fields", line_fields)


def list_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number and ``reason``."""
    bad_column = "if(reason = 'bad_value', bad_column, NULL) AS bad_column"
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    return rejected_df.selectExpr(
        "file_name", "line_no", "reason", bad_column, "line_text"
    )


def inferred_type() -> Column:
    """Infer a column's narrowest type from its class counts; double if all values are missing."""
    return F.expr("""CASE
            WHEN text_fields > 0 THEN 'string'
            WHEN time_fields > 0 AND integer_fields + decimal_fields > 0 THEN 'string'
            WHEN time_fields > 0 THEN 'timestamp'
            WHEN integer_fields > 0 AND decimal_fields = 0 THEN 'bigint'
            ELSE 'double'
        END AS inferred_type""")
