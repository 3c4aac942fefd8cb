"""Strict parsing of CSV lines whose column order varies between files.

Spark's CSV reader applies a schema by position, does not expose a line's field count and parses
numbers and dates leniently, so input lines are split and cast with string expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKERS = ("", "NA", "NaN")

# Matches one field and its trailing comma. A quoted field is a sequence of quoted segments,
# because "" escapes ".
_FIELD = r'( *(?:"[^"]*+")++ *|[^,]*+),'
_QUOTED = r'(?s)\A *"(.*)" *\z'
_INTEGER = r"\A([+-]?[0-9]+)(?:\.0)?\z"
_VALUE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"\A([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\z",
    "date": r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z",
}


def nonempty_lines(content: Column) -> Column:
    """Split text into lines, dropping empty lines and any leading byte-order mark."""
    return F.array_remove(
        F.split(F.regexp_replace(content, r"\A\ufeff", ""), r"\r?\n"), ""
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, trimmed fields."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    unquoted = F.when(line.contains('"'), F.transform(raw, _unquote)).otherwise(
        F.split(line, ",")
    )
    return F.transform(unquoted, lambda text: F.trim(text))


def _unquote(text: Column) -> Column:
    unescaped = F.replace(F.regexp_extract(text, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(text.contains('"') & text.rlike(_QUOTED), unescaped).otherwise(text)


def missing_to_null(text: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    return F.regexp_extract(text, _VALUE_PATTERNS[data_type], 1).try_cast(data_type)
