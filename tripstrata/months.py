"""Parse date and month arguments for jobs. Months are always formatted as `yyyy-MM`."""

from __future__ import annotations

import re
from datetime import date

# Matches a user-supplied day/month/year date. The regex behaves the same in Python and Spark.
INPUT_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"


def parse_typed_date(text: str) -> date:
    """Parse a `dd/MM/yyyy` date. Day and month may be single digits; whitespace is not trimmed."""
    match = re.fullmatch(INPUT_DATE_PATTERN, text or "")
    if not match:
        raise ValueError(f"{text!r} is not a date of the form dd/MM/yyyy")
    day, month, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date: {error}") from error


def first_day(month: str) -> date:
    """Return the first day of a `yyyy-MM` month."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"{month!r} is not a month of the form yyyy-MM")
    return date.fromisoformat(f"{month}-01")


def month_range(date_start: str, date_end: str) -> list[str]:
    """Return the months between two `dd/MM/yyyy` dates, inclusive, ignoring the day of month."""
    start_index, end_index = (
        day.year * 12 + day.month - 1
        for day in map(parse_typed_date, (date_start, date_end))
    )
    if end_index < start_index:
        raise ValueError(f"the range ends ({date_end}) before it starts ({date_start})")
    years_and_months = (
        divmod(index, 12) for index in range(start_index, end_index + 1)
    )
    return [f"{year:04d}-{month + 1:02d}" for year, month in years_and_months]
