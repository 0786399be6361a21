"""Strict parsing of zoneless event-time text.

Accepted: ``year-month-day hour:minute:second`` with a four-digit year, one-
or two-digit other fields, '-' and ':' separators and one space, forming a
real calendar date and time. Anything else gives null: blanks around the
text, a 'T', a zone suffix, missing seconds, 30 February, hour 24, epoch
digits or empty text. The wall-clock time is read in the given zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
ZONED_FORMAT = "yyyy-M-d H:m:s VV"


def parse_event_time(text: Column | str, time_zone: str = "UTC") -> Column:
    """TIMESTAMP instant of ``text`` read in ``time_zone``; null when the text is not valid.

    ``time_zone`` is a region id such as 'UTC' or 'Asia/Seoul'. It is appended
    to the text and parsed by Spark's own strict datetime parser, so the
    result does not depend on the session time zone and the expression stays
    small enough to fuse with the scan.
    """
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.concat(text, F.lit(" " + time_zone))
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(zoned, F.lit(ZONED_FORMAT)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Instant rounded down to a multiple of ``seconds`` counted from the Unix epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))
