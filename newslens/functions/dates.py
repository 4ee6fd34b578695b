"""Date and time columns parsed from text exactly as written.

Both inputs carry their dates as strings. Reports group on the calendar date as
written (never shifted by a zone offset), while feed timing queries need the
instant a timestamp denotes. Every function here is a pure ``Column -> Column``
expression built from Spark built-ins, so it stays inside whole-stage codegen
and does not depend on ANSI mode or the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading yyyy-MM-dd that is followed by nothing, 'T' or a space.
LEADING_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ]|\z)"

# yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 9 digits, then Z or +HH:MM / -HH:MM.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_date(c: Column | str) -> Column:
    """The date written at the start of ``c``, or null.

    Only a real calendar date counts (``2021-02-30`` and ``2019-13-01`` are null),
    and only when the string ends there or goes on with 'T' or a space.
    """
    text = F.regexp_extract(_col(c), LEADING_DATE_PATTERN, 1)
    return F.when(text != "", text).try_cast("date")


def year_as_written(c: Column | str) -> Column:
    """Calendar year of :func:`leading_date`, as an int; null when there is no date."""
    return F.year(leading_date(c))


def month_as_written(c: Column | str) -> Column:
    """Calendar month 1-12 of :func:`leading_date`; null when there is no date."""
    return F.month(leading_date(c))


def parse_instant(c: Column | str) -> Column:
    """The instant an ISO-8601 timestamp with an explicit zone denotes, or null.

    The text must match :data:`INSTANT_PATTERN` exactly; fractions beyond
    microseconds are truncated. Impossible fields (hour 24, second 60, day 30 of
    February) give null.
    """
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day 0-23 of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
