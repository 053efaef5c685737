"""Date and time arithmetic on wall-clock (`timestamp_ntz`) timestamps.

`date_trunc`, `timestampdiff` and `date_format` first interpret such values in the session time
zone, which shifts times that fall in a daylight saving gap. These expressions avoid that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.months import first_day

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def month_of(ts_col: str | Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(ts_col, "month")


def month_label(date_col: str | Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: str | Column) -> Column:
    """Return an index that increases by one each month, including across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_sequence(start_col: str, end_col: str) -> Column:
    """Return the array of month starts between two month-start columns, inclusive."""
    offsets = F.sequence(F.lit(0), month_index(end_col) - month_index(start_col))
    return F.transform(offsets, lambda offset: F.add_months(start_col, offset))


def period_start(ts_col: str, duration: str) -> Column:
    """Truncate a timestamp to the start of its window of `duration`, such as "1 hour".

    Uses a tumbling window: only one is allowed per select, and null timestamps are filtered out.
    """
    return F.window(ts_col, duration)["start"]


def iso_weekday(ts_col: str) -> Column:
    """Return the ISO weekday: 1 for Monday through 7 for Sunday."""
    return F.weekday(ts_col) + 1


def is_weekend(ts_col: str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(ts_col) >= 5


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the fractional wall-clock seconds from `start_col` to `end_col` as a double."""
    return F.expr(f"(({end_col} - {start_col}) DIV {_MICROSECOND}) / 1e6")


def to_micros(ts_col: str) -> Column:
    """Convert a timestamp to wall-clock epoch microseconds for exact, cheap arithmetic."""
    return F.expr(f"({ts_col} - {_EPOCH}) DIV {_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `to_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def within_months(ts_col: str, first_month: str, last_month: str) -> Column:
    """Return true for timestamps from the start of `first_month` to the end of `last_month`.

    Uses a half-open range directly on the column to allow Parquet predicate pushdown. Filtering
    on a formatted month, or on `year()` and `month()`, would require a full scan.
    """
    first = first_day(first_month)
    last = first_day(last_month)
    if last < first:
        raise ValueError(
            f"the range ends ({last_month}) before it starts ({first_month})"
        )
    return F.expr(
        f"{ts_col} >= TIMESTAMP_NTZ '{first}'"
        f" AND {ts_col} < TIMESTAMP_NTZ '{last}' + INTERVAL 1 MONTH"
    )
