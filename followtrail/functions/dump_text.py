"""Encode and decode the tab-separated fields of a database text dump."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dump format's escape sequences for nulls, backslashes, and field and line delimiters.
_NULL = r"\N"
_ESCAPED_BACKSLASH = r"\\"
_ESCAPES = {r"\t": "\t", r"\n": "\n", r"\r": "\r"}


def _unescape_piece(piece: Column) -> Column:
    for escape, character in _ESCAPES.items():
        piece = F.replace(piece, F.lit(escape), F.lit(character))
    return piece


def _decode_field(field: Column) -> Column:
    """Unescape a field, returning null for the null marker.

    Splitting on escaped backslashes first prevents the second backslash from starting an escape.
    """
    pieces = F.split(field, rf"\Q{_ESCAPED_BACKSLASH}\E")
    unescaped = F.array_join(F.transform(pieces, _unescape_piece), "\\")
    return F.when(~field.contains("\\"), field).when(field != _NULL, unescaped)


def _encode_field(name: str) -> Column:
    text = F.replace(F.col(name).cast("string"), F.lit("\\"), F.lit(_ESCAPED_BACKSLASH))
    for escape, character in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(_NULL))


def decode_line(line: Column | str) -> Column:
    """Decode a tab-separated line into an array of nullable strings."""
    return F.transform(F.split(line, "\t"), _decode_field)


def encode_line(*columns: str) -> Column:
    """Encode the columns as a tab-separated line."""
    return F.concat_ws("\t", *map(_encode_field, columns))
