"""Column expressions that split CSV lines into fields and parse them as typed values.

Spark's CSV reader binds columns by position, trims values and guesses formats. Exports differ in
column order and every rejected line needs a reason, so these expressions validate formats strictly.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from cabstand.functions.numbers import is_finite

# Tokens that exporters use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Regex patterns for the accepted format of each data type.
INTEGER_PATTERN = r"[+-]?[0-9]++"
WHOLE_NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.0*+)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line on the separators outside double quotes, and unquote the fields."""
    if len(separator) != 1 or separator == '"':
        raise ValueError(f"not a usable field separator: {separator!r}")
    sep = re.escape(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
    pattern = rf'{sep}((?:[^{sep}"]++|"[^"]*+"?)*+)'
    fields = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(pattern))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, sep)
    )


def is_missing(text: Column) -> Column:
    """Return whether a field is a missing-value token."""
    return text.isin(*MISSING_TOKENS)


def missing_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~is_missing(text), text)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the regex ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, or return null if invalid. Whitespace is not trimmed."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            digits = F.substring_index(text, ".", 1)
            return F.when(
                matches_pattern(text, WHOLE_NUMBER_PATTERN), digits.try_cast(data_type)
            )
        case FractionalType():
            number = F.when(matches_pattern(text, DECIMAL_PATTERN), text).cast(
                data_type
            )
            return F.when(is_finite(number), number)
        case DateType():
            return F.when(matches_pattern(text, DATE_PATTERN), text.try_cast(data_type))
        case TimestampNTZType():
            return F.when(
                matches_pattern(text, TIMESTAMP_PATTERN), text.try_cast(data_type)
            )
    raise TypeError(f"cannot read {data_type.simpleString()} from CSV")


def _unquote(field: Column) -> Column:
    """Strip the enclosing double quotes from a field and unescape doubled quotes inside it."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
