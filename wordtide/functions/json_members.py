"""Strictly typed field access for parsed JSON values.

``from_json`` and plain casts coerce between ``5`` and ``"5"``; these functions return null on a
type mismatch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _get_typed_field(variant: Column, path: str, type_name: str) -> Column:
    field = F.try_variant_get(variant, f"$.{path}", "variant")
    return F.when(F.schema_of_variant(field) == type_name, field.try_cast(type_name))


def get_string_field(variant: Column, path: str) -> Column:
    """Return the JSON string at a dotted path such as ``user.screen_name``, or null."""
    return _get_typed_field(variant, path, "STRING")


def get_integer_field(variant: Column, path: str) -> Column:
    """Return the 64-bit JSON integer at a dotted path, or null."""
    return _get_typed_field(variant, path, "BIGINT")


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
