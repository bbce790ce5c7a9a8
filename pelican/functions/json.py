"""JSON bodies as Spark VARIANT values, with typed field access.

A body counts as one JSON object only when the whole text is a single object (white space
around it allowed). Typed access returns null when the value at a path has another JSON type,
so a quoted number never reads as a number and a number never reads as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timestamps import _c

# JSON type names that ``schema_of_variant`` reports for a leaf, per requested Spark type.
_LEAF_TYPES = {
    "string": ["STRING"],
    "bigint": ["BIGINT"],
    "int": ["BIGINT"],
    "boolean": ["BOOLEAN"],
    "double": ["DOUBLE", "BIGINT", "FLOAT"],
}


def parse_value(text) -> Column:
    """The one JSON value that makes up the whole text, or null (also for trailing text).

    The parser stops after the first whole value, and text can close an array early. So the text is
    parsed once, in an array before a hash of itself: only one whole value leaves the hash as the
    second item. Repeated keys are allowed where the session allows them; the last one counts.
    """
    mark = F.xxhash64(_c(text))
    listed = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(","), mark.cast("string"), F.lit("]")))
    items = F.try_variant_get(listed, "$", "array<variant>")
    # One-element lists let the checks look at the parsed items without parsing again.
    single = F.filter(F.array(items), lambda a: (F.size(a) == 2) & F.equal_null(F.try_variant_get(F.get(a, F.lit(1)), "$", "bigint"), mark))
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def parse_object(text) -> Column:
    """The body as a VARIANT when it is exactly one JSON object, else null."""
    t = _c(text)
    return F.when(t.rlike(r"^[ \t\r\n]*\{"), parse_value(t))


def parse_array(text) -> Column:
    """The body as a VARIANT when it is exactly one JSON array, else null."""
    t = _c(text)
    return F.when(t.rlike(r"^[ \t\r\n]*\["), parse_value(t))


def field(value, path: str, kind: str = "string") -> Column:
    """The value at ``path`` as Spark type ``kind``; null when missing or of another JSON type."""
    leaf = F.try_variant_get(_c(value), path, "variant")
    leaf_type = F.schema_of_variant(leaf)
    allowed = _LEAF_TYPES.get(kind)
    if allowed is None:
        return F.try_variant_get(_c(value), path, kind)
    return F.when(leaf_type.isin(allowed), F.try_variant_get(_c(value), path, kind))


def array_items(value, path: str = "$") -> Column:
    """The JSON array at ``path`` as ``array<variant>``; null when missing or not an array."""
    return F.try_variant_get(_c(value), path, "array<variant>")


def array_length(value, path: str) -> Column:
    """Length of the JSON array at ``path``; 0 when missing or not an array."""
    items = array_items(value, path)
    return F.when(items.isNotNull(), F.size(items)).otherwise(F.lit(0)).cast("int")
