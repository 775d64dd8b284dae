"""Validation and typing of decoded events.

Every decoded event gets an ``event_kind`` and its first failing check, in a
fixed order: unknown kind, missing ``user.email``, missing ``session.id``,
unparseable ``event.timestamp``.  Rejected events keep their reason and are
kept apart from valid ones; nothing is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import BODY_PREFIX, EVENT_KIND_TABLES, NUMERIC_ATTRIBUTES
from usagelens.functions.coercion import lenient_double, lenient_long
from usagelens.functions.timestamps import as_written, event_time


def attr(name: str):
    return F.col("attributes").getItem(name)


def res(name: str):
    return F.col("resource").getItem(name)


def coerce_attributes(decoded: DataFrame) -> DataFrame:
    """One row per decoded event and numeric attribute present, typed by the lenient rule.

    Columns ``line_id, position, attribute, raw, as_double, as_long``.
    """
    names = F.array(*[F.lit(n) for n in NUMERIC_ATTRIBUTES])
    numeric = F.map_filter("attributes", lambda k, _v: F.array_contains(names, k))
    exploded = decoded.select("line_id", "position", F.explode(numeric).alias("attribute", "raw"))
    return exploded.select(
        "line_id",
        "position",
        "attribute",
        "raw",
        lenient_double(F.col("raw")).alias("as_double"),
        lenient_long(F.col("raw")).alias("as_long"),
    )


def derive_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``raw_timestamp, timestamp_valid, timestamp, date, hour`` from ``event.timestamp``."""
    raw = F.col("raw_timestamp")
    # In a projection of its own, the instant is computed once.
    timed = decoded.select("*", attr("event.timestamp").alias("raw_timestamp"))
    timed = timed.select("*", event_time(raw)["timestamp"].alias("timestamp"))
    parts = as_written(raw, F.col("timestamp"))
    return timed.select(
        *decoded.columns,
        "raw_timestamp",
        parts["valid"].alias("timestamp_valid"),
        "timestamp",
        parts["date"].alias("date"),
        parts["hour"].alias("hour"),
    )


def event_kind(prefix: str = BODY_PREFIX):
    """The kind named by ``body`` (exact, case-sensitive ``prefix + kind``), else NULL."""
    expr = None
    for kind in EVENT_KIND_TABLES:
        cond = F.col("body") == F.lit(prefix + kind)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def validate_events(decoded: DataFrame, prefix: str = BODY_PREFIX) -> DataFrame:
    """Decoded events with ``event_kind``, the time columns and ``rejection_reason``.

    A NULL reason means the event is valid.  Values count as written: an
    email of spaces is present.  The email comes from ``attributes`` only.
    """
    timed = derive_event_time(decoded).withColumn("event_kind", event_kind(prefix))
    email = attr("user.email")
    session = attr("session.id")
    reason = (
        F.when(F.col("event_kind").isNull(), F.concat(F.lit("Unknown event type: "), F.col("body")))
        .when(
            email.isNull() | (email == ""),
            F.concat(F.lit("Missing user.email in event "), F.col("event_id")),
        )
        .when(
            session.isNull() | (session == ""),
            F.concat(F.lit("Missing session.id in event "), F.col("event_id")),
        )
        .when(
            ~F.col("timestamp_valid"),
            F.concat(
                F.lit("Unparseable timestamp '"),
                F.coalesce(F.col("raw_timestamp"), F.lit("")),
                F.lit("' in event "),
                F.col("event_id"),
            ),
        )
    )
    return timed.withColumn("rejection_reason", reason)


def valid_events(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("rejection_reason").isNull())


def rejected_events(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("rejection_reason").isNotNull())


def route_events(validated: DataFrame) -> DataFrame:
    """Valid events with the fact table their kind is stored in (``target_table``)."""
    target = None
    for kind, table in EVENT_KIND_TABLES.items():
        cond = F.col("event_kind") == kind
        target = F.when(cond, F.lit(table)) if target is None else target.when(cond, F.lit(table))
    return valid_events(validated).withColumn("target_table", target)


__all__ = [
    "coerce_attributes",
    "derive_event_time",
    "validate_events",
    "valid_events",
    "rejected_events",
    "route_events",
    "lenient_double",
    "lenient_long",
]
