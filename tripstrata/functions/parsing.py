"""Strict parsers for string columns. Values that don't match the expected format become null.

Spark's own casts also accept `NaN`, `1e3`, `2023-4-1` or tab padding. In a text export such
values indicate corruption, so each parser first validates the whole value against a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.months import INPUT_DATE_PATTERN

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_DATE_PATTERN = rf"\A{INPUT_DATE_PATTERN}(?<!0000)\z"


def parse_number(text: Column) -> Column:
    """Parse a double from an optional minus sign, ASCII digits and an optional fractional part."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` string as `timestamp_ntz`."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid `dd/MM/yyyy` string as a date, allowing single-digit days and months."""
    return F.when(
        text.rlike(_DATE_PATTERN),
        F.regexp_replace(text, _DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )
