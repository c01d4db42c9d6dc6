"""Small lookup tables implemented as column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at


def lookup_by_key(
    key: Column, mapping: Mapping[str | int, Column | str | int]
) -> Column:
    """Return the value mapped to ``key``, or null if absent. The key is evaluated only once."""
    keys_and_values = (lit(part) for entry in mapping.items() for part in entry)
    return try_element_at(create_map(*keys_and_values), key)
