"""Column expressions used inside the jobs (all JVM-side, no Python UDFs)."""

from usagelens.functions.coercion import lenient_double, lenient_long, pround, ratio
from usagelens.functions.jsontext import (
    json_object_fields,
    parse_json_document,
    parse_json_object,
    strip_ws,
    variant_map,
    variant_string,
    variant_text,
)
from usagelens.functions.timestamps import event_time

__all__ = [
    "lenient_double",
    "lenient_long",
    "pround",
    "ratio",
    "strip_ws",
    "variant_map",
    "variant_string",
    "variant_text",
    "parse_json_object",
    "parse_json_document",
    "json_object_fields",
    "event_time",
]
