"""Date and time helpers for literals, differences, labels, month windows and free-text parsing.

All timestamps are `timestamp_ntz`, so results do not depend on the session time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats used in reports, as Spark datetime patterns.
LABEL_STYLES = {
    "month_name": "MMMM",
    "month": "MMMM yyyy",
    "short_month": "MMM yy",
    "day": "MMMM dd, yyyy",
    "short_day": "MMM dd, yyyy",
}

# Date formats found on source pages, as (validation regex, Spark datetime pattern) pairs.
DATE_FORMS = {
    "long": ("[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}", "MMMM d, yyyy"),
    "short": ("[A-Za-z]{3} [0-9]{1,2}, (?!0000)[0-9]{4}", "MMM d, yyyy"),
    "iso": ("(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd"),
}

MONTH_STEPS = ("month", "30d")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, avoiding the local time zone conversion that `lit` applies."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates. The result is negative if `end` is earlier."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def trailing_months(as_of: Column | date, n: int = 3, step: str = "month") -> Column:
    """Return an array of start dates for the `n` months up to `as_of`, oldest first.

    Step `month` uses calendar months. Step `30d` uses 30-day intervals, which can skip or repeat a
    month: from 31 March it returns January, March and March.
    """
    if step not in MONTH_STEPS:
        raise ValueError(f"step must be one of {MONTH_STEPS}, not {step!r}")
    if n < 1:
        raise ValueError("a window needs at least one month")
    as_of_date = F.lit(as_of)
    if step == "30d":
        return F.array(
            *[
                F.trunc(F.date_sub(as_of_date, 30 * offset), "month")
                for offset in reversed(range(n))
            ]
        )
    end_month = F.trunc(as_of_date, "month")
    return F.sequence(
        F.add_months(end_month, 1 - n), end_month, F.expr("INTERVAL 1 MONTH")
    )


def format_date_label(date_col: Column, style: str) -> Column:
    """Format a date in English using one of `LABEL_STYLES`."""
    return F.date_format(date_col, LABEL_STYLES[style])


def period_label(months: Column) -> Column:
    """An array of months as `January 2025 - March 2025`."""
    first, last = (
        format_date_label(F.element_at(months, index), "month") for index in (1, -1)
    )
    return F.concat(first, F.lit(" - "), last)


def shorten_date_text(
    text: Column, keep_commas: bool = True, width: int = 12
) -> Column:
    """Truncate a free-text date to `width` characters, optionally removing commas first."""
    return F.substring(text if keep_commas else F.replace(text, F.lit(",")), 1, width)


def parse_date_text(text: Column, forms: Iterable[str] = ("long",)) -> Column:
    """Parse `text` as a date, returning null unless it is valid and fully matches one of `forms`.

    Supported formats are `long` (March 5, 2024), `short` (Mar 5, 2024) and `iso` (2024-03-05). Month
    names are English and case-insensitive.
    """
    return F.coalesce(*[_parse_date_form(text, format_name) for format_name in forms])


def _parse_date_form(text: Column, format_name: str) -> Column:
    regex, datetime_pattern = DATE_FORMS[format_name]
    return F.when(text.rlike(rf"\A{regex}\z"), F.try_to_date(text, datetime_pattern))
