"""Event-time parsing.

A valid ``event.timestamp`` is ``YYYY-MM-DDTHH:MM:SS``, optionally with a
fraction of a second, then ``Z`` or an offset ``+HH:MM``/``-HH:MM``, naming a
real calendar date and time.  The instant is kept in UTC to the microsecond,
while the date and hour are taken as written, so an offset moves neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])"
    r"(?:\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def event_time(raw: Column) -> dict[str, Column]:
    """Expressions ``valid``, ``timestamp``, ``date`` and ``hour`` for a raw timestamp string."""

    def number(start: int, length: int) -> Column:
        return F.substring(raw, start, length).cast("int")

    shaped = F.coalesce(raw.rlike(EVENT_TIME_PATTERN), F.lit(False))
    # All parts but the fraction have their places.
    utc = F.endswith(raw, F.lit("Z"))
    fraction = F.substring(F.regexp_extract(raw, r"^.{19}\.([0-9]+)", 1), 1, 6)
    seconds = F.concat(F.substring(raw, 18, 2), F.lit("."), F.rpad(fraction, 6, "0")).cast("decimal(8,6)")
    zone = F.when(utc, F.lit("UTC")).otherwise(F.right(raw, F.lit(6)))
    instant = F.try_make_timestamp(number(1, 4), number(6, 2), number(9, 2), number(12, 2), number(15, 2), seconds, zone)
    ts = F.when(shaped, instant)
    return {"timestamp": ts} | as_written(raw, ts)


def as_written(raw: Column, timestamp: Column) -> dict[str, Column]:
    """``valid``, ``date`` and ``hour`` of a raw timestamp string whose instant is known (NULL if it isn't valid)."""
    valid = timestamp.isNotNull()
    return {
        "valid": valid,
        "date": F.when(valid, F.to_date(F.substring(raw, 1, 10))),
        "hour": F.when(valid, F.substring(raw, 12, 2).cast("int")),
    }
