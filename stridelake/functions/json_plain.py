"""Regex fast path for plain JSON lines, which make up nearly all feed input.

A line is plain if it is a single object with no escapes or arrays, and any nested objects are flat
and belong to undeclared keys. One regex matches such a line and captures its declared values, which
is cheaper than a full parse. All other lines fall back to :mod:`stridelake.functions.json_text`,
so the regex may reject valid lines but must never accept a malformed one.

The functions accept and return SQL strings, because the landing views store them in the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

_STRING = r'"[^"\\\x00-\x1f]*"'
NUMBER = r"-?+(?:0|[1-9]\d*)(?:\.\d+)?+(?:[eE][-+]?\d+)?+"
_SCALAR = f"{NUMBER}|{_STRING}|null|true|false"
_FLAT_OBJECT = rf'\{{ *(?:"\w*" *: *(?:{_SCALAR}) *(?:, *(?=")|(?=\}})))*+\}}'

# Matches the opening brace or comma, and the quote, that precede a key. Common forms are tried first.
_BEFORE_KEY = r'(?:,"|^\{"|(?:^\{| *,) *")'


def capture_fields(line: str, columns: Sequence[str]) -> str:
    """Capture each column's raw JSON value into an array, with an empty string for a missing key.

    The last element is a closing brace only if the line is plain. A repeated capture group retains
    its last match, so duplicate keys resolve to the last value.
    """
    declared = [f'(?i){name}"(?-i) *: *({_SCALAR})' for name in columns]
    undeclared = rf'(?!(?i:{"|".join(columns)})")\w*" *: *(?:{_SCALAR}|{_FLAT_OBJECT})'
    plain_pattern = rf"(?=\{{)(?:{_BEFORE_KEY}(?:{'|'.join([*declared, undeclared])}))++ *(\}})[ \r]*\z"
    group_refs = "\t".join(f"${i}" for i in range(1, len(columns) + 2))
    return f"split(regexp_replace({line}, r'^(?:{plain_pattern}|(?s:.*))', '{group_refs}'), '\t')"


def is_plain(captured: str) -> str:
    """Check whether :func:`capture_fields` matched the line."""
    return f"(element_at({captured}, -1) = '}}')"
