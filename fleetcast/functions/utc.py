"""Extract UTC date and time fields from a timestamp column, regardless of the session time zone.

Fields are derived from epoch seconds, which also avoids a per-row time zone lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_hour(time: str = "timedate") -> Column:
    """Return the number of whole hours since the Unix epoch, a contiguous hourly index."""
    return F.expr(f"floor(unix_seconds(`{time}`) / 3600)")


def hour_start(time: str = "timedate") -> Column:
    return F.timestamp_seconds(epoch_hour(time) * 3600)


def hour(time: str = "timedate") -> Column:
    return F.pmod(epoch_hour(time), F.lit(24)).cast("int")


def date(time: str = "timedate") -> Column:
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds(`{time}`) / 86400)))")


def weekday(time: str = "timedate") -> Column:
    """Return the UTC day of the week (Monday = 0, Sunday = 6)."""
    return F.weekday(date(time))


def month(time: str = "timedate") -> Column:
    return F.month(date(time))


def year(time: str = "timedate") -> Column:
    return F.year(date(time))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no time zone. Return null if invalid."""
    with_time = F.regexp_replace(text, r"^[\d-]+\z", "$0 00:00:00")
    with_seconds = F.regexp_replace(with_time, r"^[\d-]+[ T]\d\d:\d\d(?!:)", "$0:00")
    return F.regexp_replace(with_seconds, r"^[\d-]+[ T][\d:.]+\z", "$0Z").try_cast(
        "timestamp"
    )
