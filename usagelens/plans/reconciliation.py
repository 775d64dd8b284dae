"""What became of every received line and event, file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.jsontext import strip_ws
from usagelens.operators.facts import dedup_events
from usagelens.operators.validate import route_events
from usagelens.plans.ingestion import spread
from usagelens.sources.logs import parse_log_batches

_EVENT = ["line_id", "position"]


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def event_outcomes(batches: DataFrame, validated: DataFrame) -> DataFrame:
    """Each event of the parsed lines with its ``outcome`` and, where it was refused, the ``reason``."""
    events = batches.select("line_id", F.explode("positions").alias("position"))
    judged = validated.select(*_EVENT, F.lit(True).alias("decoded"), F.col("rejection_reason").alias("reason"))
    stored = dedup_events(route_events(validated)).select(*_EVENT, F.lit(True).alias("stored"))
    outcome = (
        F.when(F.col("decoded").isNull(), "bad_message")
        .when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("stored"), "stored")
        .otherwise("repeated")
    )
    reason = F.when(F.col("decoded").isNull(), "Message is not one JSON object").otherwise(F.col("reason"))
    found = events.join(judged, _EVENT, "left").join(stored, _EVENT, "left")
    return found.select(*_EVENT, outcome.alias("outcome"), reason.alias("reason"))


def reconcile(lines: DataFrame, validated: DataFrame, folder: str) -> DataFrame:
    """Counts of lines and events by outcome for each ``source_file``.

    What could not be loaded goes to the table ``quarantine`` in ``folder``, a
    new one: the file, line and position of each bad line, bad message and
    rejected event, with the reason.

    Events are decoded once: what became of each is stored there too, without its attributes.
    """
    places = F.filter(
        F.transform("events", lambda e, i: F.when(e.isNotNull(), i)), lambda i: i.isNotNull()
    )
    parsed = parse_log_batches(spread(lines)).select("line_id", F.coalesce(places, F.array().cast("array<int>")).alias("positions"))
    batches = _written(parsed, f"{folder}/batches")
    judged = _written(validated.select(*_EVENT, "arrived_at", "event_id", "event_kind", "rejection_reason"), f"{folder}/judged")
    events = _written(event_outcomes(batches, judged), f"{folder}/events")

    kind = F.when(F.col("is_batch"), "batch").when(strip_ws(F.col("text")) == "", "blank").otherwise("bad")
    placed = lines.join(batches.select("line_id", F.lit(True).alias("is_batch")), "line_id", "left")
    placed = placed.select("line_id", "source_file", "line_no", kind.alias("kind"))

    refused = events.where("reason is not null").select(*_EVENT, "reason")
    bad_lines = placed.where("kind = 'bad'").select(
        "source_file", "line_no", "line_id", F.lit(None).cast("int").alias("position"), F.lit("Line is not one JSON object").alias("reason")
    )
    bad_events = placed.join(refused, "line_id").select("source_file", "line_no", "line_id", "position", "reason")
    bad_lines.unionByName(bad_events).write.parquet(f"{folder}/quarantine")

    outcomes = {"bad_messages": "bad_message", "rejected_events": "rejected", "repeated_events": "repeated", "stored_events": "stored"}
    per_line = events.groupBy("line_id").agg(
        F.count("*").alias("events"), *(F.count_if(F.col("outcome") == o).alias(name) for name, o in outcomes.items())
    )
    return placed.join(per_line, "line_id", "left").groupBy("source_file").agg(
        F.count("*").alias("lines"),
        *(F.count_if(F.col("kind") == k).alias(name) for name, k in (("blank_lines", "blank"), ("bad_lines", "bad"), ("batches", "batch"))),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("events", *outcomes)),
    )
