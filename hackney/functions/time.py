"""Zone-less time expressions: parsing, hour of day, dates and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_LAYOUT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into a zone-less timestamp.

    Text in any other layout, or naming a time that does not exist on the
    calendar (day 31 of a short month, hour 24), gives null.
    """
    value = _col(text)
    return F.when(
        value.rlike(TIMESTAMP_LAYOUT_REGEX), value.try_cast("timestamp_ntz")
    )


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a zone-less timestamp."""
    return F.hour(_col(ts))


def trip_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a zone-less timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")


def _second_of_day(ts: Column) -> Column:
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("bigint")


def duration_seconds(
    start: Column | str, end: Column | str, zero_value: int | None = None
) -> Column:
    """``end - start`` in whole seconds of wall-clock time.

    The result may be zero or negative and is null when either end is null.
    ``zero_value`` optionally replaces a zero duration with a sentinel.

    Built from calendar days and seconds of the day, which are fields of the
    zone-less value.  ``timestampdiff`` would route a time that does not exist
    in the session zone (inside a spring-forward gap) through that zone.
    """
    begin, finish = _col(start), _col(end)
    days = F.datediff(F.to_date(finish), F.to_date(begin)).cast("bigint")
    seconds = days * 86400 + (_second_of_day(finish) - _second_of_day(begin))
    if zero_value is None:
        return seconds
    return F.when(seconds == 0, F.lit(zero_value).cast("bigint")).otherwise(seconds)


EPOCH_DATE = "1970-01-01"


def wall_clock_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less time, on the wall clock."""
    value = _col(ts)
    days = F.datediff(F.to_date(value), F.lit(EPOCH_DATE).cast("date")).cast("bigint")
    return days * 86400 + _second_of_day(value)


def event_time(ts: Column | str) -> Column:
    """A zoned timestamp whose UTC reading equals the zone-less wall clock.

    Streaming watermarks and windows need a zoned type; with this mapping,
    hour windows align with hours of the wall clock in any session zone.
    """
    return F.timestamp_seconds(wall_clock_seconds(ts))


def wall_clock_from_event_time(ts: Column | str) -> Column:
    """Inverse of :func:`event_time`, back to a zone-less timestamp."""
    seconds = F.unix_seconds(_col(ts))
    day = F.date_add(F.lit(EPOCH_DATE).cast("date"), F.floor(seconds / 86400).cast("int"))
    second_of_day = F.pmod(seconds, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (second_of_day / 3600).cast("int"),
        ((second_of_day % 3600) / 60).cast("int"),
        (second_of_day % 60).cast("int"),
    )


def hour_start(ts: Column | str) -> Column:
    """The zone-less time truncated to its whole hour."""
    value = _col(ts)
    return F.make_timestamp_ntz(
        F.year(value), F.month(value), F.dayofmonth(value), F.hour(value), F.lit(0), F.lit(0)
    )
