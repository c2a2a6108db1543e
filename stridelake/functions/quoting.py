"""SQL quoting for table definitions, stored views and column names derived from the data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(identifier(name))
