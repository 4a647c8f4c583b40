"""Splitting of raw CSV lines, and strict parsers for their fields.

Spark's casts are lenient: they accept ``2025-3-8``, ``1.5d`` and ``inf``. Each parser here first
validates the exact format, ignoring surrounding ASCII whitespace, and returns null on a mismatch.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcast.functions import ColumnOrName, as_column

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = DATE_PATTERN + r" \d{2}:\d{2}:\d{2}"
HOUR_PATTERN = r"[01]?\d|2[0-3]"
INTEGER_PATTERN = r"\d{1,9}"
NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"


def strip_quotes(line: ColumnOrName) -> Column:
    """Remove all double quotes."""
    return F.replace(line, F.lit('"'))


def split_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Split a line into its first ``num_fields`` fields, followed by the remainder, if any.

    Quoted commas still act as delimiters, because malformed lines often have unbalanced quotes.
    """
    return F.split(strip_quotes(line), ",", num_fields + 1)


def to_csv_line(columns: Sequence[ColumnOrName]) -> Column:
    """Serialize the columns as a CSV line, writing nulls as empty fields."""
    return F.to_csv(F.struct(*columns))


def extract_as(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Extract the first capture group as ``data_type``, or null if the match or cast fails."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast(data_type)


def _parse(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    field = as_column(text)
    return F.when(field.rlike(rf"\A\s*(?:{pattern})\s*\z"), field.try_cast(data_type))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timezone-naive timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _parse(text, TIME_PATTERN, "timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _parse(text, DATE_PATTERN, "date")


def parse_hour(text: ColumnOrName) -> Column:
    """Parse a one- or two-digit hour from 0 to 23."""
    return _parse(text, HOUR_PATTERN, "int")


def parse_code(text: ColumnOrName) -> Column:
    """Parse a tollgate or direction code of one to nine digits."""
    return _parse(text, INTEGER_PATTERN, "int")


def parse_count(text: ColumnOrName) -> Column:
    """Parse a vehicle count of one to nine digits."""
    return _parse(text, INTEGER_PATTERN, "bigint")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional sign, fraction and exponent."""
    number = _parse(text, NUMBER_PATTERN, "double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))
