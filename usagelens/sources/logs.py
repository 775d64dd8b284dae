"""Received telemetry log lines to decoded events.

Each line of a landed JSONL file is one log batch ``{..., "logEvents": [...]}``;
each event's ``message`` is a second JSON document inside a string.  Both
levels are decoded on the JVM, by ``from_json`` to VARIANT, in one narrow stage:
no shuffle happens until deduplication.

Arrival order is ``(arrived_at, line_id)`` for lines and
``(arrived_at, line_id, position)`` for events; ``position`` is the 0-based
index of the event in its batch, counting every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from usagelens.session import configured
from usagelens import schemas
from usagelens.functions.jsontext import (
    PARSER,
    exact_texts,
    has_repeated_keys,
    is_string,
    json_object_fields,
    parse_json_document,
    plain_message,
    strip_document,
    unmarked,
    variant_map,
    variant_string,
    variant_text,
)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """The received log lines (one row per JSONL line), read with an explicit schema."""
    return spark.read.schema(schemas.LOG_LINES).parquet(path)


def parse_log_batches(lines: DataFrame) -> DataFrame:
    """Lines that hold exactly one JSON object, with their ``logEvents`` elements.

    Columns: ``line_id, arrived_at, log_stream, events, elements`` where
    ``events`` is the array of elements, each ``struct<id: variant, message:
    variant>`` for a JSON object and NULL for any other element, or NULL when
    ``logEvents`` is absent, null or not an array.  ``elements`` has the
    elements' JSON texts if an id isn't a string, else NULL.
    """
    # The parse sits in its own projection and rows are dropped by exploding
    # a zero- or one-element array, so each line is parsed exactly once
    # (a filter would be pushed below the projection and parse again).
    # What is exploded is only a column, since Spark compiles no expression there.
    configured(lines.sparkSession)
    own = ("line_id", "arrived_at", "text")
    documents = lines.select(*own, parse_json_document(F.col("text")).alias("_doc"))
    batch = json_object_fields(F.col("_doc"), "logStream: variant, logEvents: array<struct<id: variant, message: variant>>")
    parsed = documents.select(*own, batch.alias("_batch")).select(*own, F.explode(F.array_compact(F.array("_batch"))).alias("_batch"))
    found = parsed.select(*own, variant_string(F.col("_batch.logStream")).alias("log_stream"), F.col("_batch.logEvents").alias("events"))
    rewritten = F.exists("events", lambda e: ~F.coalesce(is_string(e["id"]), F.lit(True)))
    texts = F.when(rewritten, exact_texts(strip_document(F.col("text")), "logEvents array<string>")["logEvents"])
    return found.select("line_id", "arrived_at", "log_stream", "events", texts.alias("elements"))


def read_log_batches(lines: DataFrame) -> DataFrame:
    """One row per line that is exactly one JSON object after white space at both ends.

    Blank, malformed, truncated, trailing-text and non-object lines give no
    row; a repeated line keeps its own row.  ``event_count`` counts the
    ``logEvents`` elements that are objects (0 when the array is missing).
    """
    batches = parse_log_batches(lines)
    count = F.coalesce(F.size(F.filter("events", lambda e: e.isNotNull())), F.lit(0))
    return batches.select("line_id", "arrived_at", "log_stream", count.cast("int").alias("event_count"))


def explode_log_events(batches: DataFrame) -> DataFrame:
    """One row per object element of ``logEvents``, keeping its position in the array.

    ``event_id`` is the element's string id, the JSON text of a non-string
    id, or ``""`` when absent or null.  ``message`` is the element's message
    when it is a JSON string, else NULL.  The epoch timestamp is not used.
    """
    exploded = batches.select(
        "line_id", "arrived_at", "elements", F.posexplode("events").alias("position", "_event")
    ).where(F.col("_event").isNotNull())
    as_written = unmarked(F.from_json(F.get("elements", F.col("position")), "id string", PARSER)["id"])
    own_id = F.when(is_string(F.col("_event.id")), variant_string(F.col("_event.id"))).otherwise(as_written)
    return exploded.select(
        "line_id",
        F.col("position").cast("int").alias("position"),
        "arrived_at",
        F.coalesce(own_id, F.lit("")).alias("event_id"),
        variant_string(F.col("_event.message")).alias("message"),
    )


def decode_event_messages(
    events: DataFrame, attributes: tuple[str, ...] | None = None, resource: tuple[str, ...] | None = None
) -> DataFrame:
    """Decode each event's message into ``body, attributes, resource, scope_version``.

    Only events whose message is exactly one JSON object are kept; their
    siblings are unaffected.  ``attributes`` and ``resource`` are string maps
    (non-string values as JSON text, null values left out, empty when absent);
    ``body`` and ``scope_version`` default to ``""``.  Nothing is trimmed.

    Where the keys of either are named, it is a struct of these alone, NULL
    where a key is absent.  That takes a fraction of the time and space of a map.
    """
    configured(events.sparkSession)
    own = ("line_id", "position", "arrived_at", "event_id")
    types = [_entries_type(keys) for keys in (attributes, resource)]
    # Each step has its own projection, so that it runs once per row.
    read = events.select(*own, "message", plain_message(F.col("message"), *types).alias("_plain"))
    faulty = F.col("_plain._fault").isNotNull()
    for name, keys in (("attributes", attributes), ("resource", resource)):
        if keys is None:  # of a struct's repeated key, the reader keeps the last value itself
            faulty = faulty | has_repeated_keys(F.col(f"_plain.{name}"))
    read = read.select(*own, "message", F.when(~faulty, F.col("_plain")).alias("_plain"))
    documents = read.select("*", F.when(F.col("_plain").isNull(), parse_json_document(F.col("message"))).alias("_doc"))
    message = json_object_fields(F.col("_doc"), "body: variant, attributes: variant, resource: variant, scope: variant")
    documents = documents.select(*own, "message", "_plain", message.alias("_m"))

    def result(body: Column, attributes: Column, resource: Column, scope_version: Column) -> Column:
        return F.struct(
            F.coalesce(body, F.lit("")).alias("body"),
            F.coalesce(attributes, _none(types[0])).alias("attributes"),
            F.coalesce(resource, _none(types[1])).alias("resource"),
            F.coalesce(scope_version, F.lit("")).alias("scope_version"),
        )

    texts = exact_texts(strip_document(F.col("message")), "attributes map<string,string>, resource map<string,string>")
    plain = result(*(F.col(f"_plain.{field}") for field in ("body", "attributes", "resource", "scope.version")))
    general = result(
        variant_text(F.col("_m.body")),
        _entries(variant_map(F.col("_m.attributes"), texts["attributes"]), attributes),
        _entries(variant_map(F.col("_m.resource"), texts["resource"]), resource),
        variant_text(F.try_variant_get(F.col("_m.scope"), "$.version", "variant")),
    )
    found = F.when(F.col("_plain").isNotNull(), plain).when(F.col("_m").isNotNull(), general)
    documents = documents.select(*own, found.alias("_found"))
    return documents.select(*own, F.explode(F.array_compact(F.array("_found"))).alias("_found")).select(*own, "_found.*")


_MAP = MapType(StringType(), StringType())


def _entries_type(keys: tuple[str, ...] | None) -> DataType:
    return _MAP if keys is None else StructType([StructField(key, StringType()) for key in keys])


def _entries(found: Column, keys: tuple[str, ...] | None) -> Column:
    """A map as it is, or as a struct of some keys; as an array's element it is only made once."""
    if keys is None:
        return found
    return F.transform(F.array(found), lambda entries: F.struct(*(entries[key].alias(key) for key in keys)))[0]


def _none(kind: DataType) -> Column:
    """No entries: an empty map, or a struct of NULLs."""
    if kind == _MAP:
        return F.create_map().cast(kind)
    return F.struct(*(F.lit(None).cast("string").alias(field.name) for field in kind))


def decoded_events(spark: SparkSession, log_lines_path: str) -> DataFrame:
    """Read and decode a log-lines table in one pass."""
    lines = read_log_lines(spark, log_lines_path)
    return decode_event_messages(explode_log_events(parse_log_batches(lines)))


__all__ = [
    "read_log_lines",
    "parse_log_batches",
    "read_log_batches",
    "explode_log_events",
    "decode_event_messages",
    "decoded_events",
]
