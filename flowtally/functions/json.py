"""Decoding and encoding JSON message bodies with exact typing rules.

A body is parsed once into a VARIANT.  The variant keeps each field's JSON type, so a
field declared as text accepts only JSON strings, and an integer field accepts a JSON
integer or a string of decimal digits, never a fraction or a boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^-?[0-9]+\z"
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of one to three digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"
ENCODE_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def body_text(value: Column) -> Column:
    """A binary body as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_body(value: Column) -> Column:
    """Parse a binary body into a VARIANT; NULL when it is not valid UTF-8 JSON.

    The parser stops after the first value.  So the body is parsed as the first element of
    an array whose second one is the body's hash: text behind the value breaks the array or
    moves the hash.
    """
    text = value.cast("string")
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = lambda p: F.when(F.is_valid_utf8(value) & (F.try_variant_get(p, "$[1]", "bigint") == mark), F.try_variant_get(p, "$[0]", "variant"))
    return F.get(F.transform(F.array(pair), whole), 0)  # bound to a variable, as it would be parsed for each mention


def json_kind(variant: Column) -> Column:
    """The JSON type of a parsed body: OBJECT, ARRAY, STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(variant)


def is_object(variant: Column) -> Column:
    return F.coalesce(json_kind(variant).startswith("OBJECT"), F.lit(False))


def error_reason(value: Column, variant: Column) -> Column:
    """Why a body cannot be decoded into an object: 'null', 'not_object' or 'malformed'.

    NULL for a body that is a JSON object.  ``variant`` is ``parse_body(value)``.
    """
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(variant.isNull(), F.lit("malformed"))
        .when(~is_object(variant), F.lit("not_object"))
    )


def fields_struct(variant: Column, names: list[str]) -> Column:
    """The named fields of a parsed body as a struct of VARIANTs, in one pass.

    NULL when the body is not a JSON object, so it doubles as the object test.
    """
    ddl = ", ".join(f"`{n}` variant" for n in names)
    return F.try_variant_get(variant, "$", f"struct<{ddl}>")


def int_field(value: Column) -> Column:
    """A JSON integer, or a JSON string of decimal digits, as BIGINT; else NULL.

    The parser stores a fraction such as 1.0 as a decimal that reads back as "1", so
    the JSON type decides, not the text: integers are BIGINT (beyond 64 bits they
    become decimals and give NULL), and strings must be an optional minus sign and
    digits.  ``value`` is one field of :func:`fields_struct`.
    """
    kind = F.schema_of_variant(value)
    text = value.cast("string")
    return F.when(kind == "BIGINT", text.try_cast("bigint")).when(
        (kind == "STRING") & text.rlike(INT_TEXT), text.try_cast("bigint")
    )


def string_field(value: Column) -> Column:
    """A JSON string exactly as sent; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def parse_utc_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.SSS]' read as UTC wall clock; NULL for any other form.

    The text is checked against the exact form first; the cast then reads it in the
    session time zone, which :func:`flowtally.session.prepare` sets to UTC.
    """
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp"))


def timestamp_field(value: Column) -> Column:
    """A JSON string 'yyyy-MM-dd HH:mm:ss[.SSS]' as a UTC timestamp.  No other JSON
    value, read as text, can match that form, so no type test is needed."""
    return parse_utc_timestamp(value.cast("string"))


_DECODERS = {"int": int_field, "string": string_field, "timestamp": timestamp_field}


def decode_fields(fields_col: Column, fields: dict[str, str]) -> list[Column]:
    """One typed column per declared field of a :func:`fields_struct` column."""
    return [_DECODERS[kind](fields_col[name]).alias(name) for name, kind in fields.items()]


def encode_object(columns: list[str], timestamp_columns: tuple[str, ...] = ()) -> Column:
    """One JSON object per row with exactly ``columns`` as keys, in order.

    NULL values are written as JSON null; timestamps as 'yyyy-MM-dd HH:mm:ss.SSS'.
    """
    parts = [
        (F.date_format(F.col(c), ENCODE_TIMESTAMP_PATTERN) if c in timestamp_columns else F.col(c)).alias(c)
        for c in columns
    ]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
