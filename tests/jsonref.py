"""A plain-Python reading of JSON lines with the scan's rules (single-quoted strings
allowed, trailing commas not), used as a brute-force check of the Spark jobs."""

from __future__ import annotations

import json
from decimal import Decimal

BLANK = " \t\r\n\f\v"


def _double_quoted(text: str) -> str:
    """Rewrite single-quoted strings as double-quoted ones; other text is unchanged."""
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c == '"':
            j = i + 1
            while j < n and text[j] != '"':
                j += 2 if text[j] == "\\" else 1
            out.append(text[i:j + 1])
            i = j + 1
        elif c == "'":
            j, buf = i + 1, []
            while j < n and text[j] != "'":
                if text[j] == "\\" and j + 1 < n:
                    buf.append("'" if text[j + 1] == "'" else text[j:j + 2])
                    j += 2
                else:
                    buf.append('\\"' if text[j] == '"' else text[j])
                    j += 1
            if j >= n:
                raise ValueError("unterminated string")
            out.append('"' + "".join(buf) + '"')
            i = j + 1
        else:
            out.append(c)
            i += 1
    return "".join(out)


def parse_object(line: str):
    """The parsed object (numbers as Decimal), or None when the line is not one JSON
    object."""
    try:
        value = json.loads(_double_quoted(line), parse_float=Decimal, parse_int=Decimal)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def is_blank(line: str) -> bool:
    return line.strip(BLANK) == ""


def kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, Decimal):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def canonical(value):
    """A hashable form in which equal parsed JSON values are equal (key order ignored,
    numbers compared by value)."""
    if isinstance(value, dict):
        return ("object", tuple(sorted((k, canonical(v)) for k, v in value.items())))
    if isinstance(value, list):
        return ("array", tuple(canonical(v) for v in value))
    if isinstance(value, bool):
        return ("boolean", value)
    if isinstance(value, Decimal):
        return ("number", value.normalize())
    return (kind(value), value)
