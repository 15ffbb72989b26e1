"""Time arithmetic and display text for exams and deadlines.

All timestamps are ``TIMESTAMP_NTZ``; durations are minutes. Differences are
taken with ``timestampdiff``, which works on time-zone-free values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def ts_lit(value: str | datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ``datetime`` or 'yyyy-MM-dd HH:mm:ss' text."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def plus_minutes(ts: Column, minutes: Column) -> Column:
    """``ts`` plus a whole number of minutes (negative allowed); NULL if either is NULL."""
    return F.timestamp_add("MINUTE", minutes, ts)


def plus_hours(ts: Column, hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours, ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def epoch_seconds(ts: Column) -> Column:
    return F.timestamp_diff("SECOND", ts_lit(EPOCH), ts)


def remaining_text(gap_seconds: Column) -> Column:
    """'D days, H hours, M minutes' from a day upward, else 'H hours, M minutes, S seconds'."""
    days = F.floor(gap_seconds / 86400)
    hours = F.floor((gap_seconds % 86400) / 3600)
    minutes = F.floor((gap_seconds % 3600) / 60)
    seconds = gap_seconds % 60
    return F.when(
        gap_seconds >= 86400,
        F.format_string("%d days, %d hours, %d minutes", days, hours, minutes),
    ).otherwise(F.format_string("%d hours, %d minutes, %d seconds", hours, minutes, seconds))


def clock_text(seconds_left: Column) -> Column:
    """'MM:SS Minutes', each part zero-padded to at least two digits; minutes may exceed 99."""
    return F.format_string("%02d:%02d Minutes", F.floor(seconds_left / 60), seconds_left % 60)


def iso_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH24:MI:SS'."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def long_text(ts: Column) -> Column:
    """'HH:MI AM on <Day, padded to 9>, DD <Month, padded to 9>, YYYY' (12-hour clock)."""
    return F.concat(
        F.date_format(ts, "hh:mm a"), F.lit(" on "),
        F.rpad(F.date_format(ts, "EEEE"), 9, " "), F.lit(", "),
        F.date_format(ts, "dd"), F.lit(" "),
        F.rpad(F.date_format(ts, "MMMM"), 9, " "), F.lit(", "),
        F.date_format(ts, "yyyy"),
    )


def register_text(ts: Column) -> Column:
    """'HH:MI AM on <Day, padded to 9>-DD-<Month, padded to 9>-YYYY' (12-hour clock)."""
    return F.concat(F.date_format(ts, "hh:mm a"), F.lit(" on "), F.rpad(F.date_format(ts, "EEEE"), 9, " "), F.date_format(ts, "-dd-"),
                    F.rpad(F.date_format(ts, "MMMM"), 9, " "), F.date_format(ts, "-yyyy"))


def parse_form_time(text: Column) -> Column:
    """A posted 'yyyy-MM-ddTHH:mm[:ss]' value: 'T' to a blank, first 16 characters, seconds dropped.

    Empty or unparsable text gives NULL.
    """
    cleaned = F.substring(F.regexp_replace(text, "T", " "), 1, 16)
    pattern = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})$"
    parts = [F.regexp_extract(cleaned, pattern, i).cast("int") for i in range(1, 6)]
    # Built from its parts, so no session time zone is involved; impossible dates give NULL.
    return F.when(cleaned.rlike(pattern), F.try_make_timestamp_ntz(*parts, F.lit(0)))
