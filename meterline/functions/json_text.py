"""JSON kept as text: strict validity, and values with their numbers as written.

Spark's own readers accept text after the closing brace, rewrite ``59.10`` as ``59.1``
(``from_json``) or refuse long documents (``try_parse_json``). These helpers put a strict
check and quoted numbers around ``from_json``, which reads documents of any length. Of a
repeated key a struct holds the last value, and looking it up in a map gives the first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number token that follows whole strings and other text. \G ties each match to the end of
# the one before, so that a match never starts inside a string.
_NUMBER_TOKEN = r'\G((?:[^"\d-]|"(?:[^"\\]|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


# Stands before a number inside the quotes put around it, so that the quotes can be taken off
# again. Unicode reserves this character for such internal use; it never stands for text.
_MARK = "\ufdd0"

# Only text with this could close one frame of :func:`is_json` and open another.
_NEXT_ARRAY = r"\]\s*,\s*\["


def is_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value; false for anything else and for NULL.

    The text is read as the only element of an inner array that another array follows. Text
    after the value, or a bracket too many, breaks that frame. Text made to close the frame
    itself breaks a second one of another shape."""
    frame = F.from_json(F.concat(F.lit("[["), text, F.lit("],[]]")), "array<array<string>>", STRICT)
    other = F.from_json(F.concat(F.lit('{"k":['), text, F.lit('],"z":[]}')), "struct<k: array<string>, z: array<string>>", STRICT)
    fits = F.transform(frame, F.size) == F.array(F.lit(1), F.lit(0))
    fits_other = (F.size(other["k"]) == 1) & (F.size(other["z"]) == 0)
    return F.coalesce(F.when(fits & text.rlike(_NEXT_ARRAY), fits_other).otherwise(fits), F.lit(False))


def read_marked(text: Column, schema: str) -> Column:
    """``text`` read by ``schema``, whose scalars should be strings. Numbers are marked, also in
    nested JSON text; :func:`members` and :func:`as_written` give them as written. NULL when
    the text is not valid JSON or has another shape."""
    quoted = F.regexp_replace(text, _NUMBER_TOKEN, f'$1"{_MARK}$2"')
    return F.when(is_json(text), F.from_json(quoted, schema, STRICT))


def as_written(text: Column) -> Column:
    """A value without the marks and the quotes that :func:`read_marked` put around numbers."""
    plain = F.regexp_replace(text, f'"{_MARK}([^"]*)"|{_MARK}', "$1")
    return F.when(text.contains(_MARK), plain).otherwise(text)


def read_json(text: Column, schema: str = "map<string,string>") -> Column:
    """The members of a JSON object as a map from key to text, numbers with their spelling. NULL
    when the text is not valid JSON or no object."""
    return F.transform_values(read_marked(text, schema), lambda _, value: as_written(value))


def members(text: Column) -> Column:
    """The members of a JSON object inside what :func:`read_marked` returned, as a map from key
    to text. A JSON null is an entry holding NULL; anything but an object gives NULL."""
    return F.transform_values(F.from_json(text, "map<string,string>", STRICT), lambda _, value: as_written(value))


def has_member(fields: Column, key: str) -> Column:
    """Whether a map of members holds ``key``, be it as a JSON null."""
    return F.coalesce(F.map_contains_key(fields, F.lit(key)), F.lit(False))


def as_double(text: Column) -> Column:
    """A number's text as a double; NULL for other text ('NaN' and '1d' included)."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def as_whole(text: Column) -> Column:
    """A number's text as a bigint, fractions rounded; NULL for other text."""
    return text.try_cast("decimal(38,0)").try_cast("bigint")
