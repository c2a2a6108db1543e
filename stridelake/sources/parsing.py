"""Parse raw JSON lines into a feed's declared schema, in one pass and without a shuffle.

A line yields a row if it is exactly one JSON object. Keys match columns case-insensitively, duplicate
keys resolve to the last value, and undeclared keys are ignored. String columns accept any value. Numeric
columns accept only numbers that fit their type; anything else is a type mismatch (``MISFIT``), which
nulls the column but keeps the row. Blank lines are skipped, and all other lines are malformed (``BROKEN``).

Each line is first split into one string token per column, and the tokens are then cast. Both steps
are SQL expressions, so DataFrames and persistent views share the same parsing logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.feeds import Feed
from stridelake.functions import json_plain, json_text
from stridelake.sources.new_keys import UNDECLARED

BROKEN, MISFIT = "broken", "misfit"


def parse_rows(lines: DataFrame, feed: Feed, *keep: str) -> DataFrame:
    """Parse ``json_line`` into the feed's declared columns, followed by the passthrough columns in ``keep``."""
    return (
        lines.selectExpr(*keep, _tokens_sql(feed))
        .filter("tokens IS NOT NULL")
        .selectExpr(*_typed_columns_sql(feed), *keep)
    )


def parse_with_undeclared(lines: DataFrame, feed: Feed) -> DataFrame:
    """Apply :func:`parse_rows` and capture each line's undeclared fields; see :mod:`stridelake.sources.new_keys`."""
    undeclared_fields = F.expr(
        json_text.extract_undeclared_members("json_line", feed.columns)
    )
    return (
        parse_rows(lines, feed, "json_line")
        .withColumn(UNDECLARED, undeclared_fields)
        .drop("json_line")
    )


def parse_rows_sql(lines_table: str, feed: Feed) -> str:
    """Build the SQL equivalent of :func:`parse_rows` over a catalog table, for use in a persistent view."""
    columns = ", ".join(_typed_columns_sql(feed))
    return f"SELECT {columns} FROM (SELECT {_tokens_sql(feed)} FROM {lines_table}) WHERE tokens IS NOT NULL"


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add the declared columns parsed from ``json_line`` and a validation result to every row of ``lines``.

    ``is_row`` indicates whether the line parses to a row. ``reason`` is ``BROKEN``, ``MISFIT`` or null, and
    ``misfit_columns`` lists the columns with type mismatches in schema order.
    """
    mismatch_exprs = [
        f"IF({_has_value_sql(index)} AND `{name}` IS NULL, '{name}', NULL)"
        for index, name in enumerate(feed.columns)
    ]
    is_row = F.isnotnull("tokens")
    mismatches = F.col("misfits")
    reason = F.when(mismatches != "", MISFIT).when(
        ~is_row & F.col("json_line").rlike(r"(?U)\S"), BROKEN
    )
    return (
        lines.selectExpr("*", _tokens_sql(feed))
        .selectExpr("*", *_typed_columns_sql(feed))
        .withColumn("misfits", F.concat_ws(",", *map(F.expr, mismatch_exprs)))
        .withColumns(
            {
                "is_row": is_row,
                "reason": reason,
                "misfit_columns": F.when(mismatches != "", mismatches),
            }
        )
        .drop("tokens", "misfits")
    )


def unquote_numbers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Repair each ``json_line`` in which a numeric field is a string containing exactly one number of its type.

    The unquoted number is appended as a duplicate key, which overrides the string because the last value is used.
    """

    def build_override_sql(index: int, name: str, sql_type: str) -> str:
        number_sql = (
            rf"""regexp_extract(tokens[{index}], r'^"({json_plain.NUMBER})"\z')"""
        )
        return f"""IF(try_cast({number_sql} AS {sql_type}) IS NULL, '', ',"{name}":' || {number_sql})"""

    overrides_sql = ", ".join(
        build_override_sql(index, *field)
        for index, field in enumerate(feed.fields)
        if field[1] != "string"
    )
    repair_sql = r"IF(members = '', json_line, regexp_replace(json_line, r'\}\s*\z', members || '}'))"
    return (
        lines.selectExpr("*", _tokens_sql(feed))
        .withColumn("members", F.expr(f"concat({overrides_sql})"))
        .withColumn("json_line", F.expr(repair_sql))
        .drop("tokens", "members")
    )


def _tokens_sql(feed: Feed) -> str:
    """Build SQL for the ``tokens`` array: one token per declared column, or null unless the line is one object."""
    fallback_sql = f"IF({json_plain.is_plain('captured')}, captured, {json_text.extract_tokens('json_line', feed.columns)})"
    tokens_sql = json_text.let(
        "captured", json_plain.capture_fields("json_line", feed.columns), fallback_sql
    )
    # The generator blocks predicate pushdown; otherwise each pushed-down filter would parse the line again.
    return f"explode(array({tokens_sql})) AS tokens"


def _has_value_sql(index: int) -> str:
    return f"tokens[{index}] NOT IN ('', 'null')"


def _typed_columns_sql(feed: Feed) -> list[str]:
    def build_cast_sql(token: str, sql_type: str) -> str:
        if sql_type == "string":
            return f"""IF(startswith({token}, '"'), substring({token}, 2, length({token}) - 2), {token})"""
        return f"try_cast({token} AS {sql_type})"

    return [
        f"IF({_has_value_sql(index)}, {build_cast_sql(f'tokens[{index}]', sql_type)}, NULL) AS `{name}`"
        for index, (name, sql_type) in enumerate(feed.fields)
    ]
