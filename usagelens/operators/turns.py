"""Sessions as turns: each prompt with the facts that it set off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.operators.star import Star

_FACTS = {"api_requests": "requests", "tool_events": "tool_events", "api_errors": "errors"}


def _rows(table: DataFrame, counted_as: str | None, cost: Column) -> DataFrame:
    """Prompts (``counted_as`` is None) or facts with one count column for each kind of fact."""
    return table.select(
        "session_id",
        "timestamp",
        F.date_trunc("hour", "timestamp").alias("hour"),
        F.lit(counted_as is not None).alias("is_fact"),
        "event_id",
        cost.cast("decimal(28,6)").alias("cost"),
        *(F.lit(int(name == counted_as)).alias(name) for name in _FACTS.values()),
    )


def prompt_turns(star: Star) -> DataFrame:
    """Requests, tool events, errors, cost and time of each turn.

    Prompts of a session are numbered from 1 by time, equal times by event id.
    A fact belongs to the last prompt at or before it; turn 0 holds the facts
    without one.

    Rows are numbered within an hour of a session, on top of the prompts of
    its earlier hours, so a session that never ends isn't one task's work.
    """
    rows = _rows(star.user_prompts, None, F.lit(0))
    for table, name in _FACTS.items():
        cost = F.col("cost_usd") if table == "api_requests" else F.lit(0)
        rows = rows.unionByName(_rows(star.table(table), name, cost))
    hours = rows.groupBy("session_id", "hour").agg(F.count_if(~F.col("is_fact")).alias("prompts"))
    earlier = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("session_id", "hour", F.coalesce(F.sum("prompts").over(earlier), F.lit(0)).alias("before"))
    so_far = (
        Window.partitionBy("session_id", "hour")
        .orderBy("timestamp", "is_fact", "event_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn = F.col("before") + F.count_if(~F.col("is_fact")).over(so_far)
    turns = rows.join(hours, ["session_id", "hour"]).withColumn("turn", turn).groupBy("session_id", "turn").agg(
        F.max(F.when(~F.col("is_fact"), F.col("event_id"))).alias("prompt_id"),
        F.max(F.when(~F.col("is_fact"), F.col("timestamp"))).alias("started_at"),
        *(F.sum(name).cast("bigint").alias(name) for name in _FACTS.values()),
        F.sum("cost").cast("double").alias("cost"),
        F.max(F.when(F.col("is_fact"), F.col("timestamp"))).alias("last_fact"),
    )
    seconds = (F.unix_micros(F.coalesce("last_fact", "started_at")) - F.unix_micros("started_at")) / 1e6
    return turns.withColumn("seconds", seconds).drop("last_fact")
