"""Parsing CSV message bodies: commas outside double quotes separate fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks a separating comma; in a body it is written as the escape sign and 1, that sign itself as it and 0.
_SEPARATOR, _ESCAPE = "\x1f", "\x1e"
# A field that is optional minus and decimal digits, or empty.
INT_OR_EMPTY = r"^(-?[0-9]+)?\z"


def split_fields(body: Column) -> Column:
    """The fields of a CSV line as an array, quotes removed from wholly quoted fields."""
    # Of the pieces between quotes every other one lies outside them, the first included.
    swap = lambda text, old, new: F.replace(text, F.lit(old), F.lit(new))
    pieces = F.split(swap(swap(body, _ESCAPE, _ESCAPE + "0"), _SEPARATOR, _ESCAPE + "1"), '"', -1)
    marked = F.transform(pieces, lambda piece, i: F.when(i % 2 == 0, swap(piece, ",", _SEPARATOR)).otherwise(piece))
    raw = F.transform(F.split(F.array_join(marked, '"'), _SEPARATOR, -1),
                      lambda field: swap(swap(field, _ESCAPE + "1", _SEPARATOR), _ESCAPE + "0", _ESCAPE))
    return F.transform(raw, unquote)


def unquote(field: Column) -> Column:
    """Strip the quotes of a field wholly enclosed in them; '""' inside stands for '"'."""
    inner = F.regexp_extract(field, r'(?s)^"(.*)"\z', 1)
    return F.when(field.rlike(r'(?s)^".*"\z'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
