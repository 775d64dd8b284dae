"""String and JSON (Variant) expressions.

JSON is decoded with ``from_json`` into Spark's VARIANT type, which keeps each
value's JSON type, so a string can be told apart from a number or an object.
The options make it strict about syntax (truncation, single quotes, bare NaN)
and lift the parser's limits on long strings and numbers.  Values nested over a
thousand deep stay malformed, since they would exhaust a task's stack.

A VARIANT forgets how a number was written.  Where that matters, numbers are
first turned into marked strings in the JSON text, see :func:`exact_texts`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# White space stripped at both ends of a field: tab, line feed, vertical
# tab, form feed, carriage return, the information separators U+001C to
# U+001F, space, NEL, no-break space, ogham space mark, the spaces U+2000 to
# U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

PARSER = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# A number in JSON text, after anything but numbers since the last one; strings are skipped whole.
# All loops are possessive, so they need no stack however long the text is.
_NUMBER = r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][-+.0-9eE]*+)'
# The noncharacter U+FDD0, which texts that are exchanged never hold.
_MARK = "\ufdd0"

# An event message as nearly all are: body is a string, the other parts are objects of strings, and
# there is nothing else.  This is only the structure; the reader finds faults inside strings.
# Groups are repeated possessively, so they need no stack, and runs of characters are what Java matches fastest.
_WS = r"[ \t\n\r]*"
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'


def _object(member: str) -> str:
    return rf"\{{{_WS}(?:{member}{_WS}(?:,{_WS}{member}{_WS})*+)?+\}}"


_STRINGS = _object(rf'"[^"\\]*"{_WS}:{_WS}{_STRING}')
_PART = rf'"(?:body"{_WS}:{_WS}{_STRING}|(?:attributes|resource|scope)"{_WS}:{_WS}{_STRINGS})'
PLAIN_MESSAGE = rf"^{_WS}{_object(_PART)}{_WS}\z"

# Appended after a document so that trailing text is caught: the parser
# stops at the end of the first value, so ``[doc,"\u0000"]`` only yields a
# second element equal to the NUL sentinel when ``doc`` is exactly one value.
_SENTINEL_JSON = '"\\u0000"'
_SENTINEL = "\u0000"


def strip_ws(c: Column) -> Column:
    """Remove white space of any kind at both ends (tabs and no-break spaces too).

    ``btrim`` only looks at the ends of the string, unlike a regular expression.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def strip_document(text: Column) -> Column:
    """:func:`strip_ws` for long texts: trimming allocates eight times a text's size, so it is left out if both ends are visible.

    Finding the last character reads the whole text, so the braces of an object are looked for first.
    """
    ends = (F.contains(F.lit(WHITE_SPACE), end(text, F.lit(1))) for end in (F.left, F.right))
    an_object = F.startswith(text, F.lit("{")) & F.endswith(text, F.lit("}"))
    return F.when(an_object, text).when(next(ends) | next(ends), strip_ws(text)).otherwise(text)


def parse_json_document(text: Column) -> Column:
    """``text`` wrapped as ``[text,"\u0000"]`` and parsed (VARIANT), NULL when malformed."""
    return F.from_json(F.concat(F.lit("["), strip_document(text), F.lit("," + _SENTINEL_JSON + "]")), "variant", PARSER)


def exact_texts(text: Column, schema: str) -> Column:
    """A JSON object read as strings: those of the document as they are, all other values as their JSON text.

    ``schema`` is a DDL field list of strings, arrays of strings or maps to
    strings.  Numbers stand as marked strings in the values, so that ``1.50``
    and ``1e3`` stay as they were written; :func:`unmarked` removes the marks.
    """
    return F.from_json(F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"'), schema, PARSER)


def unmarked(value: Column) -> Column:
    """A value of :func:`exact_texts` as JSON text, with its numbers as they were written."""
    return F.regexp_replace(value, f'"{_MARK}([^"]*)"|^{_MARK}', "$1")


def plain_message(text: Column, attributes: DataType, resource: DataType) -> Column:
    """An event message that holds only strings, read in one step; NULL for any other text.

    Nearly all messages are such.  Without numbers, nulls and deeper values,
    Spark's typed reader gives what the general way by VARIANT does, for a fraction of the time.
    ``attributes`` and ``resource`` are read as the given types, maps or structs of strings.
    """
    schema = (
        StructType()
        .add("body", "string")
        .add("attributes", attributes)
        .add("resource", resource)
        .add("scope", StructType().add("version", "string"))
        .add("_fault", "string")
    )
    read = F.from_json(text, schema, PARSER | {"columnNameOfCorruptRecord": "_fault"})
    return F.when(text.rlike(PLAIN_MESSAGE), read)


def has_repeated_keys(entries: Column) -> Column:
    """Whether a map read by Spark's typed reader, which keeps all members, has a key twice."""
    return F.coalesce(F.size(F.array_distinct(F.map_keys(entries))) < F.size(entries), F.lit(False))


def json_object_fields(document: Column, fields: str) -> Column:
    """The object parsed by :func:`parse_json_document`, when the text was exactly one JSON object.

    Returns ``struct<...>`` with the requested ``fields`` (each a VARIANT), or
    NULL for blank, malformed, truncated, trailing-text and non-object input.
    ``fields`` is a DDL field list such as ``"id: variant, message: variant"``.
    Pass a column holding the parsed document (not the parse expression) so
    the document is parsed once per row.
    """
    complete = F.try_variant_get(document, "$[1]", "string") == F.lit(_SENTINEL)
    obj = F.try_variant_get(document, "$[0]", f"struct<{fields}>")
    return F.when(complete, obj)


def parse_json_object(text: Column, fields: str) -> Column:
    """Single-expression form of :func:`parse_json_document` and :func:`json_object_fields`."""
    return json_object_fields(parse_json_document(text), fields)


def _is_null(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def is_string(v: Column) -> Column:
    """Whether a VARIANT is a JSON string."""
    return F.schema_of_variant(v) == "STRING"


def variant_string(v: Column) -> Column:
    """The value of a JSON string, NULL for any other JSON type or absence."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def variant_text(v: Column) -> Column:
    """A JSON string as is, any other non-null value as its JSON text, NULL when null or absent."""
    return (
        F.when(_is_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def variant_map(v: Column, texts: Column) -> Column:
    """An object as ``map<string,string>``: strings as they are, other values as their JSON text, null values left out.

    Absent or non-object values give an empty map.  The texts of values that
    aren't strings come from ``texts``, the same object by :func:`exact_texts` as
    ``map<string,string>``.  It is only evaluated where there are such values.
    """
    as_map = F.coalesce(
        F.try_variant_get(v, "$", "map<string,variant>"),
        F.create_map().cast("map<string,variant>"),
    )
    kept = F.map_filter(as_map, lambda _k, x: ~_is_null(x))

    def with_texts(entries: Column) -> Column:
        def value(k: Column, x: Column) -> Column:
            last = F.try_element_at(F.filter(entries, lambda e: e["key"] == k), F.lit(-1))
            return F.when(is_string(x), variant_text(x)).otherwise(F.coalesce(unmarked(last["value"]), variant_text(x)))

        return F.transform_values(kept, value)

    only_strings = F.forall(F.map_values(kept), is_string)
    return F.when(only_strings, F.transform_values(kept, lambda _k, x: variant_text(x))).otherwise(
        F.transform(F.array(F.map_entries(texts)), with_texts)[0]
    )
