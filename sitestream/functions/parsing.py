"""Turning message bytes into the 21 schema fields.

All of it runs inside the JVM: ``make_valid_utf8`` replaces bad bytes with
U+FFFD and ``from_json`` parses with the fixed schema in PERMISSIVE mode, so a
bad record never fails the job. A body that is not one JSON object gives 21
nulls and sets the corrupt-record field; an object whose ``conversion_value``,
``duration`` or ``actions`` has the wrong JSON type keeps its other fields and
also sets it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitestream.schema import CORRUPT_COLUMN, PARSE_SCHEMA

# Reader options: single-quoted JSON is accepted, bad records become nulls.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
}


def decode_body(value: Column | str) -> Column:
    """Message body as text: binary read as UTF-8, invalid bytes become U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def is_one_value(text: Column | str) -> Column:
    """True when the text is one JSON value with nothing behind it; null when it is not JSON.

    The text is read as the first element of an array. Text that itself ends
    that array early gives the same length with and without another element
    behind it, so both are asked for; only text with a bracket can do that.
    """
    col = F.ltrim(F.col(text) if isinstance(text, str) else text, F.lit("\ufeff"))
    with_another = F.json_array_length(F.concat(F.lit("["), col, F.lit(",0]"))) == 2
    alone = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    return with_another & (~F.contains(col, F.lit("]")) | alone)


def parse_body(body: Column | str) -> Column:
    """Parse a text body into a struct of the 21 fields plus the corrupt-record field.

    The struct itself is null when the body is null, empty or only white space.
    ``from_json`` stops reading after the first object, so a body with more
    text behind it is told by its length as an array and counts as malformed.
    """
    col = F.col(body) if isinstance(body, str) else body
    return F.from_json(F.when(is_one_value(col) | (F.btrim(col, F.lit(" \t\r\n")) == ""), col).when(col.isNotNull(), F.lit("!")), PARSE_SCHEMA, JSON_OPTIONS)


def is_empty_body(parsed: Column) -> Column:
    """True when there was nothing to parse: a null, empty or blank body."""
    return parsed.isNull()


def is_malformed(parsed: Column) -> Column:
    """True when the body is not one JSON object, or a typed field had the wrong type."""
    return parsed.isNotNull() & parsed[CORRUPT_COLUMN].isNotNull()
