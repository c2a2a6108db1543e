"""Schema evolution: promote undeclared JSON keys to columns.

The parser collects these keys in a single column because a stream's schema is fixed when it starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.quoting import column

# Array of a line's undeclared fields in source order, each with a lowercase ``key`` and a string ``value``.
UNDECLARED = "undeclared_members"

# A feed that exceeds this limit is encoding data in its keys and would produce an unusably wide table.
MAX_NEW_KEYS = 1000


def find_undeclared_keys(df: DataFrame) -> list[str]:
    """Return the distinct undeclared keys in sorted order, or an empty list if parsing did not capture them."""
    if UNDECLARED not in df.columns:
        return []
    key_rows = (
        df.select(F.explode(f"{UNDECLARED}.key"))
        .distinct()
        .orderBy(1)
        .take(MAX_NEW_KEYS + 1)
    )
    if len(key_rows) > MAX_NEW_KEYS:
        raise ValueError(f"the feed has more than {MAX_NEW_KEYS} undeclared keys")
    return [key for (key,) in key_rows]


def promote_keys_to_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a column for each key, typed as string so that values of any JSON type are preserved."""
    if UNDECLARED not in df.columns:
        return df

    def get_last_value(key: str) -> Column:
        matching_fields = F.filter(UNDECLARED, lambda field: field["key"] == key)
        return F.try_element_at(matching_fields, F.lit(-1))["value"].alias(key)

    return df.select(
        *map(column, df.drop(UNDECLARED).columns), *map(get_last_value, keys)
    )
