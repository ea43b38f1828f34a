"""JSON detail columns.

``try_parse_json`` (Spark's VARIANT parser) stops at the end of the first value.  The
text is therefore parsed as the first item of an array with a digest of the text behind
it, which is only found there when nothing but white space follows the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col_

INTEGER_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_object(c: Column | str) -> Column:
    """The parsed VARIANT when the text is one complete JSON object, else null.

    An object that repeats a key is not valid.
    """
    text = col_(c)
    digest = F.md5(text.cast("binary"))
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    first = F.try_variant_get(parsed, "$[0]", "variant")
    alone = F.try_variant_get(parsed, "$[1]", "string") == digest
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def is_json_object(c: Column | str) -> Column:
    """True for a complete JSON object; false for null, empty or anything else."""
    return F.coalesce(json_object(c).isNotNull(), F.lit(False))


def field_type(obj: Column, key: str) -> Column:
    """Variant type name of a top-level field (null when absent)."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{key}", "variant"))


def int_field(obj: Column, key: str) -> Column:
    """Top-level field as bigint when it is a JSON integer, else null."""
    return F.when(field_type(obj, key).isin(*INTEGER_VARIANT_TYPES),
                  F.try_variant_get(obj, f"$.{key}", "bigint"))


def string_field(obj: Column, key: str) -> Column:
    """Top-level field when it is a JSON string, else null."""
    return F.when(field_type(obj, key) == "STRING",
                  F.try_variant_get(obj, f"$.{key}", "string"))


def array_length(obj: Column, key: str) -> Column:
    """Element count of a top-level array field, 0 when it is absent or not an array."""
    arr = F.try_variant_get(obj, f"$.{key}", "array<variant>")
    return F.coalesce(F.size(arr), F.lit(0))


def sorted_keys(c: Column | str) -> Column:
    """Top-level keys of a JSON object, sorted by code point and joined by ','."""
    return F.array_join(F.array_sort(F.json_object_keys(col_(c))), ",")
