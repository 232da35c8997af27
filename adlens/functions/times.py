"""Event times of the log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_seconds(text: str = "requestdate") -> Column:
    """Seconds since 1970 of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC; null for any other text or an impossible date."""
    valid = F.when(F.col(text).rlike(TIME_PATTERN), F.concat(F.col(text), F.lit("+00:00")))
    return F.unix_timestamp(F.try_to_timestamp(valid, F.lit("yyyy-MM-dd HH:mm:ssxxx")))


def event_day(text: str = "requestdate") -> Column:
    """The calendar day in UTC of a valid event time, else null."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(event_seconds(text) / 86400).cast("int"))
