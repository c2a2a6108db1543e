"""Strict parsing of arbitrary JSON lines, with case-insensitive key matching.

A typed JSON schema matches keys case-sensitively and returns null on a mismatch, so lines are parsed
as ``map<string, string>`` instead, which preserves all keys in order. Such a map cannot distinguish
``"7"`` from ``7`` and would round numbers. To avoid this, every string (keys included) is padded with
a leading space before parsing, and every number is converted to a string prefixed with ``#``.

The functions accept and return SQL strings, because the landing views store them in the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'maxStringLen', '2147483647', 'maxNumLen', '2147483647')"
)

# Matches a JSON string after its opening quote, through the closing quote or the end of a truncated line.
_STRING_REST = r'((?:[^"\\]++|\\.)*+"?)'

# Captures the text before the next unquoted number, and the number itself, unless it is in key position.
_UP_TO_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?![ \t\r\n]*+:)'


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_padded_members(line: str) -> str:
    """Parse a line into a map with space-padded keys and strings, or null unless it is exactly one object.

    Spark's parser stops after the first value and would accept ``{} junk``, so the line is parsed
    as the first element of an array that ends in a sentinel. The sentinel is the second element only
    if the line is a single value. Its key is unpadded, so it cannot collide with an input key.
    """
    padded = rf"""regexp_replace({line}, r'"{_STRING_REST}', '" $1')"""
    tagged = f"""regexp_replace({padded}, r'{_UP_TO_NUMBER}', '$1"#$2"')"""
    parsed = f"""from_json(concat('[', {tagged}, ',{{"end":null}}]'), 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})"""
    return let(
        "parsed",
        parsed,
        "IF(size(parsed) = 2 AND map_contains_key(parsed[1], 'end'), parsed[0], NULL)",
    )


def extract_tokens(line: str, columns: Sequence[str]) -> str:
    """Extract an array with one token per column, or null unless the line is exactly one object.

    A token is the JSON text of the last value whose key matches the column, except that string
    values are unescaped.
    """
    padded_keys = ", ".join(f"' {column.lower()}'" for column in columns)
    last_match = "try_element_at(filter(members, member -> lower(member.key) = wanted), -1).value"
    quoted = """concat('"', substring(found, 2), '"')"""
    token = let(
        "found",
        last_match,
        f"IF(startswith(found, ' '), {quoted}, {_unpadded_json('found')})",
    )
    tokens = (
        f"IF(members IS NULL, NULL, transform(array({padded_keys}), wanted -> {token}))"
    )
    return let("members", f"map_entries({parse_padded_members(line)})", tokens)


def extract_undeclared_members(line: str, columns: Sequence[str]) -> str:
    """Extract members that match no column, with lowercase keys, unquoted strings and other values as JSON text."""
    padded_keys = ", ".join(f"' {column.lower()}'" for column in columns)
    undeclared = f"filter(map_entries({parse_padded_members(line)}), member -> lower(member.key) NOT IN ({padded_keys}))"
    value = f"IF(startswith(member.value, ' '), substring(member.value, 2), {_unpadded_json('member.value')})"
    return f"transform({undeclared}, member -> named_struct('key', lower(substring(member.key, 2)), 'value', {value}))"


def json_type(padded_value: str) -> str:
    """Return the JSON type name of a :func:`parse_padded_members` value, distinguishing integers from decimals."""
    return f"""CASE
        WHEN {padded_value} IS NULL THEN 'null'
        WHEN startswith({padded_value}, ' ') THEN 'string'
        WHEN startswith({padded_value}, '{{') THEN 'object'
        WHEN startswith({padded_value}, '[') THEN 'array'
        WHEN {padded_value} IN ('true', 'false') THEN 'boolean'
        WHEN {padded_value} RLIKE '^#-?[0-9]+$' THEN 'integer'
        ELSE 'decimal' END"""


def normalize_json_values(line: str) -> str:
    """Replace most values with the placeholders "", 0 or 0.0, preserving the line's keys, types and validity.

    Values are located by the preceding quote and colon. This is unsafe if the line contains an escape
    or a string whose first non-space character is a colon, so such lines are returned unchanged.
    """
    int_pattern = r"-?(?:0|[1-9]\d*)"
    normalized = line
    for pattern, placeholder in (
        (r'"[^"\x00-\x1f]*"', '""'),
        (rf"{int_pattern}\.\d+", "0.0"),
        (int_pattern, "0"),
    ):
        normalized = f"""regexp_replace({normalized}, r'" *: *{pattern}(?= *[,}}])', '":{placeholder}')"""
    is_safe = rf"""NOT contains({line}, chr(92)) AND {line} RLIKE r'^(?:[^"]*"(?! *:)[^"]*")*+[^"]*$'"""
    return f"IF({is_safe}, {normalized}, {line})"


def _unpadded_json(value: str) -> str:
    """Restore the JSON text of a non-string value from :func:`parse_padded_members`."""
    nested = rf"""regexp_replace({value}, r'"#([^"]*)"|(") {_STRING_REST}', '$1$2$3')"""
    return f"IF(startswith({value}, '#'), substring({value}, 2), {nested})"
