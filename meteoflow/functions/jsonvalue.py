"""Access to raw JSON values held as Spark VARIANT columns.

A raw value is a VARIANT column.  SQL NULL means the value is *missing*; a JSON ``null``
is a non-NULL variant for which ``is_variant_null`` is true.  Keeping the two apart is
what lets coercion and path extraction follow the loader's rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_path(steps: str | Sequence[str]) -> str:
    """A variant path in bracket notation, so keys may hold dots, spaces or quotes."""
    if isinstance(steps, str):
        steps = [s for s in steps.split(".") if s]
    parts = []
    for step in steps:
        escaped = step.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"['{escaped}']")
    return "$" + "".join(parts)


def get_path(value: Column, steps: str | Sequence[str]) -> Column:
    """The variant at a dotted path, or SQL NULL when a step is missing or not an object."""
    if isinstance(steps, str) and not steps:
        return value
    if not isinstance(steps, str) and not steps:
        return value
    return F.try_variant_get(value, json_path(steps), "variant")


def json_kind(value: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean or null; NULL if missing."""
    return kind_of_schema(F.schema_of_variant(value))


def kind_of_schema(schema: Column) -> Column:
    """JSON kind of a variant with this schema.  A column that holds the schema is found once, an expression for each kind tried."""
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def _members(value: Column) -> Column:
    """An object's own keys and values, else NULL.  Unlike its schema, this doesn't visit all that lies within."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column) -> Column:
    return _members(value).isNotNull()


def is_nonempty_object(value: Column) -> Column:
    return F.coalesce(F.size(_members(value)) > 0, F.lit(False))


def text_of(value: Column) -> Column:
    """The text of a JSON string; NULL for every other kind."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def literal_text(value: Column) -> Column:
    """Text for a string, JSON literal for a number or boolean, NULL for null, objects and arrays."""
    kind = json_kind(value)
    return (
        F.when(kind == "string", F.try_variant_get(value, "$", "string"))
        .when(kind.isin("number", "boolean"), F.to_json(value))
    )


def array_elements(value: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for non-arrays."""
    return F.try_variant_get(value, "$", "array<variant>")
