"""String expressions for keys and file paths."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII letters unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def parent_folder(path: Column | str) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has no slash."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)
