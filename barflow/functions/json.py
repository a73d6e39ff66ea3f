"""JSON expressions.

Validity and shape are judged on Spark's variant encoding (``try_parse_json``), which
reads one complete JSON value and ignores text after it; repeated object keys resolve
to their last occurrence (see ``barflow.session.apply_json_settings``).  Values are read
with ``from_json`` under a declared schema, which keeps number elements as their JSON
text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_variant(text: Column) -> Column:
    """The variant of a JSON text, NULL when it is not one JSON value."""
    return F.try_parse_json(text)


def json_kind(text: Column, v: Column) -> Column:
    """JSON type of a text holding one JSON value (``v`` is its variant, NULL when it is
    not valid): object, array, string, number, boolean or null, read from the first
    character of the value."""
    first = F.substring(F.regexp_replace(text, r"^[\t\n\r ]+", ""), 1, 1)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(first == "{", "object")
            .when(first == "[", "array")
            .when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean")
            .when(first == "n", "null")
            .otherwise("number"))


def field_variant(v: Column, field: str) -> Column:
    """The variant of one top-level field, NULL when absent.  Field names may hold
    spaces, dots or parentheses."""
    escaped = field.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def object_key_count(v: Column) -> Column:
    """Number of distinct keys of an object variant, else NULL."""
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    return F.size(F.map_keys(as_map))


def field_present(v: Column, field: str) -> Column:
    """True when a top-level field exists and is not JSON null."""
    f = field_variant(v, field)
    return F.coalesce(f.isNotNull() & ~F.is_variant_null(f), F.lit(False))


def text_is_object(text: Column) -> Column:
    """For text already known to hold one JSON value: is that value an object?"""
    return F.coalesce(text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))
