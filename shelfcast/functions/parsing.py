"""Strict parsers for date and number strings. Invalid input returns null.

A plain cast is too lenient here: it accepts `2024-03` as a date and `3f` as a number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, to_json, trim, when

from shelfcast.functions.numeric import finite
from shelfcast.functions.sql import as_column

DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_OF_DAY_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?Z?"
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
JSON_NUMBER_PATTERN = rf'(?:{NUMBER_PATTERN}|"-?\d+(?:\.\d+)?")'


def full_match(text: Column, pattern: str) -> Column:
    """Return true if the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return regexp_extract(text, rf"\A({DATE})\z", 1).try_cast("date")


def iso_day(text: Column | str) -> Column:
    """Parse the date part of an optionally padded ISO date or timestamp, with no zone conversion."""
    return regexp_extract(
        text, rf"\A *({DATE})(?:{TIME_OF_DAY_PATTERN})? *\z", 1
    ).try_cast("date")


def number(text: Column | str) -> Column:
    """Parse a finite number with optional padding, sign and exponent."""
    text = trim(as_column(text))
    return when(full_match(text, NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_leading_number(text: Column | str) -> Column:
    """Parse the finite number at the start of the string, such as 12.5 in `12.5 kg`."""
    return finite(regexp_extract(text, rf"\A({NUMBER_PATTERN})", 1).try_cast("double"))


def parse_json_number(variant: Column) -> Column:
    """Parse a finite number from a variant holding a JSON number or a quoted plain decimal."""
    return when(
        full_match(to_json(variant), JSON_NUMBER_PATTERN), variant.try_cast("double")
    )
