"""Layouts and readers for the four CSV file types.

Input files contain truncated lines, misplaced headers and unbalanced quotes. Spark's CSV reader
would parse these on a best-effort basis and cannot report their location. These readers classify
every line as header, accepted or rejected, and preserve its file name and line number.

The ``*_from_lines`` functions take a DataFrame of lines; the ``read_*`` functions take a folder.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions import text
from flowcast.functions.clock import parse_window_label
from flowcast.functions.numeric import all_present
from flowcast.schemas import EXAMPLE_COLUMNS, FILE_MEASURES
from flowcast.sources.lines import read_lines

HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"


class RejectedLineError(ValueError):
    """Raised in strict mode when a line does not match its layout."""


class Field(NamedTuple):
    """A CSV field and its parser. A line is rejected if a required field cannot be parsed."""

    name: str
    parse: Callable[[Column], Column]
    required: bool = False


@dataclass(frozen=True)
class Layout:
    """The positional schema of a CSV file type."""

    fields: tuple[Field, ...]
    has_header: bool = True
    allows_extra_fields: bool = True

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each line into typed columns and add its ``status``."""
        expected_count = len(self.fields)
        required_cols, optional_cols = {}, {}
        for index, field in enumerate(self.fields):
            target_cols = required_cols if field.required else optional_cols
            target_cols[field.name] = field.parse(F.get("_fields", index))
        split_df = lines.withColumn(
            "_fields", text.split_fields("line", expected_count)
        )

        actual_count = F.size("_fields")
        has_valid_count = (
            actual_count >= expected_count
            if self.allows_extra_fields
            else actual_count == expected_count
        )
        is_header = F.col("line_no") == 1 if self.has_header else F.lit(False)
        status = F.when(is_header, HEADER).when(
            has_valid_count & all_present(required_cols), ACCEPTED
        )
        parse_result = F.struct(
            "_fields", *required_cols, status.otherwise(REJECTED).alias("status")
        )
        # Predicate pushdown would duplicate the parsing expressions for every column reference in
        # a filter. Filters on generator output are not pushed down, so each line is parsed once.
        validated_df = split_df.withColumns(required_cols).select(
            *lines.columns, F.inline(F.array(parse_result))
        )
        return validated_df.withColumns(optional_cols).drop("_fields")

    def accepted(self, parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Filter to accepted lines and select ``keep_cols`` and the parsed fields."""
        field_names = [field.name for field in self.fields]
        return parsed_df.where(F.col("status") == ACCEPTED).select(
            *keep_cols, *field_names
        )


PASSAGE_LAYOUT = Layout(
    (
        Field("pass_time", text.parse_timestamp, required=True),
        Field("tollgate_id", text.parse_code),
        Field("direction", text.parse_code),
    )
)
VOLUME_LAYOUT = Layout(
    (
        Field("tollgate_id", text.parse_code),
        Field("window_start", parse_window_label, required=True),
        Field("direction", text.parse_code),
        Field("volume", text.parse_count),
    )
)
WEATHER_LAYOUT = Layout(
    (
        Field("obs_date", text.parse_date, required=True),
        Field("obs_hour", text.parse_hour, required=True),
        *(Field(name, text.parse_number) for name in FILE_MEASURES),
    )
)
FEATURE_LAYOUT = Layout(
    tuple(Field(name, text.parse_number, required=True) for name in EXAMPLE_COLUMNS),
    has_header=False,
    allows_extra_fields=False,
)


def rejected_line_column() -> Column:
    """Build the ``fault`` column: a rejected line's text and location, or null for other lines.

    Used as a grouping key, it keeps each rejected line in its own group while the rest are
    aggregated, so a single pass can produce both the result and the rejected lines.
    """
    line_details = F.struct("file_name", "line_no", "line")
    return F.when(F.col("status") == REJECTED, line_details).alias("fault")


def extract_rejected_lines(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract the original rejected lines from a DataFrame with a ``fault`` column."""
    return df.where("fault IS NOT NULL").select(*keep_cols, "fault.*")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their area, file name and line number."""
    return extract_rejected_lines(
        parsed_df.select("area_id", rejected_line_column()), "area_id"
    )


def fail_on_rejected(rejected_df: DataFrame) -> None:
    """Raise ``RejectedLineError`` for the first line from ``filter_rejected_lines``, if any."""
    first_row = rejected_df.orderBy("area_id", "file_name", "line_no").first()
    if first_row is not None:
        raise RejectedLineError(
            f"Line {first_row.line_no} of {first_row.file_name} is rejected: {first_row.line!r}"
        )


def passages_from_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines into one row per vehicle passage. If ``strict``, raise on any rejected line."""
    parsed_df = PASSAGE_LAYOUT.parse(lines)
    if strict:
        fail_on_rejected(filter_rejected_lines(parsed_df))
    return PASSAGE_LAYOUT.accepted(parsed_df, "line_id", "area_id")


def volumes_from_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into one row per window count, accepting either window label format."""
    return VOLUME_LAYOUT.accepted(
        VOLUME_LAYOUT.parse(lines), "line_id", "area_id", "is_test"
    )


def weather_from_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into one row per observation. Non-numeric measures become null."""
    return WEATHER_LAYOUT.accepted(
        WEATHER_LAYOUT.parse(lines), "line_id", "area_id", "is_test"
    )


def examples_from_lines(lines: DataFrame) -> DataFrame:
    """Parse each line of exactly eleven numbers into ten features and a label."""
    return FEATURE_LAYOUT.accepted(FEATURE_LAYOUT.parse(lines), "line_id")


def read_passages(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Read vehicle passages from all CSV files under a folder."""
    return passages_from_lines(read_lines(spark, folder), strict)


def read_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Read window counts from all CSV files under a folder."""
    return volumes_from_lines(read_lines(spark, folder))


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Read weather observations from all CSV files under a folder."""
    return weather_from_lines(read_lines(spark, folder))


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read examples from all feature matrix files under a folder."""
    return examples_from_lines(read_lines(spark, folder))
