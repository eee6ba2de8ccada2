"""DuckDB SQL for the CSV and Parquet queries."""

from cabstand.queries.inputs_sql import (
    COORDINATES,
    MISSING_TOKENS,
    daily_totals,
    trip_stage_ctes,
)

_TRIP_TYPES = {
    "id": "VARCHAR",
    "vendor_id": "BIGINT",
    "pickup_datetime": "TIMESTAMP",
    "dropoff_datetime": "TIMESTAMP",
    "passenger_count": "INT",
    **dict.fromkeys(COORDINATES.split(", "), "DOUBLE"),
    "store_and_fwd_flag": "VARCHAR",
    "trip_duration": "BIGINT",
}
_NEW_TRIP_TYPES = {
    name: sql_type
    for name, sql_type in {**_TRIP_TYPES, "pickup_date": "DATE"}.items()
    if name not in ("dropoff_datetime", "trip_duration")
}
_WIDENED_TRIP_TYPES = {
    name: "DOUBLE" if "INT" in sql_type else sql_type
    for name, sql_type in _TRIP_TYPES.items()
}


def _try_cast_field(field_expr: str, sql_type: str) -> str:
    """Return SQL that casts a field to ``sql_type``, yielding null if it is missing or invalid."""
    cast_expr = f"try_cast({field_expr} AS {sql_type})"
    if sql_type == "VARCHAR":
        is_valid = f"{field_expr} NOT IN {MISSING_TOKENS}"
    elif sql_type == "DOUBLE":
        number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        is_valid = f"regexp_full_match({field_expr}, '{number_pattern}') AND isfinite({cast_expr})"
    elif "INT" in sql_type:
        is_valid = rf"regexp_full_match({field_expr}, '[+-]?\d+(\.0*)?')"
    else:
        date_format = "%Y-%m-%d" if sql_type == "DATE" else "%Y-%m-%d %H:%M:%S"
        is_valid = f"strftime({cast_expr}, '{date_format}') = {field_expr} AND year({cast_expr}) BETWEEN 1 AND 9999"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END"


def _split_lines_ctes(archive_table: str) -> str:
    """Return CTEs that parse CSV lines into ``headers`` and data rows joined to their header (``headed``)."""
    return f"""
    split AS (
        SELECT *, [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)
        ] AS fields
        FROM {archive_table} WHERE line_text <> ''
    ),
    headers AS (SELECT file_name, fields AS names FROM split WHERE line_no = 1),
    headed AS (
        SELECT *, len(fields) - coalesce(len(names), 0) AS extra_fields
        FROM split LEFT JOIN headers USING (file_name) WHERE line_no <> 1
    )"""


def _field_by_name(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _typed_columns(schema: dict[str, str]) -> str:
    return ", ".join(
        f"{_try_cast_field(_field_by_name(name), sql_type)} AS {name}"
        for name, sql_type in schema.items()
    )


def _validation_ctes(archive_table: str, schema: dict[str, str]) -> str:
    """Return CTEs for per-line validation results (``judged``) and valid, typed records (``accepted``)."""
    invalid_field_positions = ", ".join(
        f"""CASE WHEN {_field_by_name(name)} NOT IN {MISSING_TOKENS}
            AND {_try_cast_field(_field_by_name(name), sql_type)} IS NULL THEN list_position(names, '{name}') END"""
        for name, sql_type in schema.items()
    )
    return f"""{_split_lines_ctes(archive_table)},
    judged AS (
        SELECT *, CASE WHEN extra_fields = 0 THEN names[least({invalid_field_positions})] END AS bad_column,
            extra_fields = 0 AND bad_column IS NULL AS is_accepted
        FROM headed
    ),
    accepted AS (SELECT {_typed_columns(schema)} FROM judged WHERE is_accepted)"""


VALIDATED_TRIPS_CTES = _validation_ctes("trip_csv", _TRIP_TYPES)
VALIDATED_NEW_TRIPS_CTES = _validation_ctes("new_trip_csv", _NEW_TRIP_TYPES)
ACCEPTED_WITH_STRING_DATE = (
    "(SELECT * REPLACE (pickup_date::VARCHAR AS pickup_date) FROM accepted)"
)

CSV_TO_PARQUET = f"WITH {VALIDATED_TRIPS_CTES} SELECT * FROM accepted"

CSV_TO_PARQUET_BY_DATE = f"WITH {VALIDATED_NEW_TRIPS_CTES} SELECT * FROM accepted"

CSV_TO_FEATURE_STORE = f"WITH {VALIDATED_TRIPS_CTES}, {trip_stage_ctes('accepted')} {daily_totals('stored')}"

CSV_REJECTS = f"""WITH {VALIDATED_TRIPS_CTES}
SELECT file_name, line_no, if(extra_fields = 0, 'bad_value', 'field_count') AS reason,
    bad_column, line_text
FROM judged WHERE NOT is_accepted
"""

LINES_PER_FILE = f"""WITH {VALIDATED_TRIPS_CTES}
SELECT file_name,
    count(*) FILTER (is_accepted) AS accepted_rows,
    count(*) FILTER (NOT is_accepted) AS rejected_lines,
    (sum({_try_cast_field(_field_by_name("trip_duration"), "BIGINT")}) FILTER (is_accepted))::BIGINT AS total_seconds
FROM judged GROUP BY ALL
"""

CSV_SCAN = f"""WITH {_split_lines_ctes("trip_csv")}
SELECT {_typed_columns(_TRIP_TYPES)} FROM headed WHERE extra_fields <= 0
"""

CSV_SCAN_PARTITIONED = f"""WITH {_split_lines_ctes("trip_csv")}
SELECT {_typed_columns(_WIDENED_TRIP_TYPES)} FROM headed WHERE extra_fields <= 0
"""

_FIELD_TYPE = rf"""CASE
        WHEN field IN {MISSING_TOKENS} THEN 'null'
        WHEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
            THEN 'integer'
        WHEN {_try_cast_field("field", "DOUBLE")} IS NOT NULL THEN 'decimal'
        WHEN {_try_cast_field("field", "TIMESTAMP")} IS NOT NULL THEN 'time'
        ELSE 'text'
    END"""

_INFERRED_TYPE = """CASE
        WHEN coalesce(bool_and(class = 'null'), true) THEN 'double'
        WHEN bool_and(class IN ('null', 'integer')) THEN 'bigint'
        WHEN bool_and(class IN ('null', 'integer', 'decimal')) THEN 'double'
        WHEN bool_and(class IN ('null', 'time')) THEN 'timestamp'
        ELSE 'string'
    END"""

CSV_INFER_TYPES = f"""WITH {_split_lines_ctes("trip_csv")},
named AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM headers
),
texts AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field
    FROM headed WHERE extra_fields = 0
),
classed AS (
    SELECT *, {_FIELD_TYPE} AS class
    FROM texts
)
SELECT file_name, column_no, column_name,
    {_INFERRED_TYPE} AS inferred_type,
    count(*) FILTER (class = 'null') AS null_fields,
    count(*) FILTER (class = 'integer') AS integer_fields,
    count(*) FILTER (class = 'decimal') AS decimal_fields,
    count(*) FILTER (class = 'time') AS time_fields,
    count(*) FILTER (class = 'text') AS text_fields
FROM named LEFT JOIN classed USING (file_name, column_no) GROUP BY ALL
"""


def _auto_convert_query(archive_table: str) -> str:
    is_timestamp_column = "column_name IN ('pickup_datetime', 'dropoff_datetime')"
    return f"""(WITH {_split_lines_ctes(archive_table)},
    classed AS (
        SELECT *, {_FIELD_TYPE} AS class FROM (
            SELECT file_name, line_no, unnest(names) AS column_name, unnest(fields) AS field
            FROM headed WHERE extra_fields = 0 AND fields <> names
        )
    ),
    accepted AS (
        FROM classed QUALIFY NOT
            bool_or({is_timestamp_column} AND class NOT IN ('null', 'time'))
                OVER (PARTITION BY file_name, line_no)
    ),
    present AS (FROM accepted WHERE class <> 'null')
    SELECT '{archive_table}' AS source, column_name,
        if({is_timestamp_column}, 'timestamp', {_INFERRED_TYPE}) AS stored_type,
        any_value(line_count) AS stored_rows,
        stored_rows - count(field) AS null_rows,
        CASE stored_type
            WHEN 'bigint' THEN count(DISTINCT try_cast(field AS BIGINT))
            WHEN 'double' THEN count(DISTINCT try_cast(field AS DOUBLE))
            ELSE count(DISTINCT field)
        END AS distinct_values,
        if(stored_type IN ('bigint', 'double'), sum(try_cast(field AS DOUBLE)), NULL) AS total
    FROM (SELECT count(DISTINCT (file_name, line_no)) AS line_count FROM accepted),
        (SELECT DISTINCT unnest(names) AS column_name FROM headers)
        LEFT JOIN present USING (column_name)
    GROUP BY column_name)"""


CSV_AUTO_CONVERT = (
    f"{_auto_convert_query('trip_csv')} UNION ALL {_auto_convert_query('new_trip_csv')}"
)

READ_INPUT = f"""WITH {VALIDATED_NEW_TRIPS_CTES}
SELECT * FROM new_trips UNION ALL BY NAME SELECT * FROM {ACCEPTED_WITH_STRING_DATE}
"""

PARQUET_WRITE = "SELECT * FROM trips"
