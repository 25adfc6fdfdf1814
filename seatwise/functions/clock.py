"""Column expressions for hours of the day, treatment windows and local timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    day,
    lit,
    make_timestamp_ntz,
    month,
    regexp_extract,
    regexp_replace,
    sequence,
    when,
    year,
)

from seatwise.design import HOURS_PER_DAY
from seatwise.functions import ColumnOrName, as_column
from seatwise.functions.text import split_piece

# Windows are entered in 12-hour format; hours up to and including this one are interpreted as PM.
LAST_AFTERNOON_HOUR = 6
WINDOW_SEPARATOR = "-"
# An input hour has at most two digits, which bounds the range of hours a window can span.
LAST_TYPED_HOUR = 99

_BARE_HOUR_PATTERN = r"^ *([0-9]{1,2}) *\z"
_CLOCK_HOUR_PATTERN = r"(?i)^ *(0?[1-9]|1[0-2]) *[ap]m *\z"


def to_24h(hour: ColumnOrName, pivot: int = LAST_AFTERNOON_HOUR) -> Column:
    """Convert to 24-hour format, treating hours up to and including ``pivot`` as PM."""
    hour = as_column(hour)
    return when(hour <= pivot, hour + 12).otherwise(hour)


def strip_meridiem(text: ColumnOrName) -> Column:
    """Remove all occurrences of lowercase ``am`` and ``pm``."""
    return regexp_replace(text, "[ap]m", "")


def parse_window(
    window: ColumnOrName, *, strip_suffix: bool = False, honor_suffix: bool = False
) -> dict[str, Column]:
    """Parse a window such as ``9-1`` into ``tstart`` and ``tend``; an unparseable bound is null.

    With ``strip_suffix``, ``am`` and ``pm`` are ignored, so ``3pm-7pm`` parses as the reversed range 15 to 7.
    With ``honor_suffix``, a bound that is a valid 12-hour time is converted using its suffix, giving 15 to 19.
    """

    def parse_hour(bound: Column) -> Column:
        hour_text = strip_meridiem(bound) if strip_suffix else bound
        inferred_hour = to_24h(
            regexp_extract(hour_text, _BARE_HOUR_PATTERN, 1).try_cast("int")
        )
        if not honor_suffix:
            return inferred_hour
        hour_mod_12 = regexp_extract(bound, _CLOCK_HOUR_PATTERN, 1).try_cast("int") % 12
        return coalesce(
            hour_mod_12 + when(bound.rlike("(?i)pm"), 12).otherwise(0), inferred_hour
        )

    return {
        "tstart": parse_hour(split_piece(window, WINDOW_SEPARATOR, 1)),
        "tend": parse_hour(split_piece(window, WINDOW_SEPARATOR, 2)),
    }


def in_window(hour: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Check whether ``start <= hour < end``; false if any argument is null."""
    hour = as_column(hour)
    return coalesce((hour >= as_column(start)) & (hour < as_column(end)), lit(False))


def window_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours in ``[start, end)`` as an array; null if the window is empty, reversed or has a null bound."""
    start, end = as_column(start), as_column(end)
    return when(start < end, sequence(start, end - 1))


def is_hour_of_day(hour: ColumnOrName) -> Column:
    """Check whether the hour is between 0 and 23 inclusive; null for a null hour."""
    return as_column(hour).between(0, HOURS_PER_DAY - 1)


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour as a label, e.g. 9 as ``9:00``."""
    return concat(as_column(hour).cast("string"), lit(":00"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds between two local timestamps, regardless of the session time zone."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def start_of_hour(ts: ColumnOrName) -> Column:
    """Truncate a local timestamp to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    return make_timestamp_ntz(year(ts), month(ts), day(ts), F.hour(ts), lit(0), lit(0))
