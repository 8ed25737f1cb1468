"""Checks and views of JSON text held in string columns.

A line is well formed when it is one JSON object. Single-quoted strings are accepted and
trailing commas are not, the same rules the JSON scan applies, so a line counted good here
is a line the scan fills columns from.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parse options shared with the JSON scan.
JSON_PARSE_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}


def json_object_map(line: Column | str) -> Column:
    """Top-level keys to their values as JSON-typed variants; null unless the text is one
    JSON object."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(is_json_object(c), F.from_json(c, "map<string,variant>", JSON_PARSE_OPTIONS))


def is_blank(line: Column | str) -> Column:
    """Empty or only white space."""
    c = F.col(line) if isinstance(line, str) else line
    return F.trim(c, F.lit(" \t\r\n\f\u000b")) == F.lit("")


def is_json_object(line: Column | str) -> Column:
    """True when the text is one JSON object and nothing else, else false (never null).

    The parser stops at the end of a value, so text behind the object would go unseen. The
    line must therefore also parse as the only element of an array and as a member of an
    object. Values are kept as raw text, so a nested object with a repeated key still counts.
    """
    c = F.col(line) if isinstance(line, str) else line
    alone = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>",
                        JSON_PARSE_OPTIONS)
    member = F.from_json(F.concat(F.lit('{"x":'), c, F.lit("}")), "map<string,map<string,string>>",
                         JSON_PARSE_OPTIONS)
    return F.coalesce((F.size(alone) == 1) & F.get(alone, F.lit(0)).isNotNull()
                      & (F.size(member) == 1) & F.element_at(member, "x").isNotNull(), F.lit(False))


def variant_kind(value: Column) -> Column:
    """The JSON kind of a variant: array, boolean, null, number, object or string."""
    t = F.upper(F.schema_of_variant(value))
    return (F.when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t == "VOID", F.lit("null"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "STRING", F.lit("string"))
            .otherwise(F.lit("number")))


def canonical_json(m: Column) -> Column:
    """Key-order independent JSON text of a map of variants: entries sorted by key and
    nested objects rendered with sorted keys."""
    entries = F.array_sort(
        F.map_entries(m),
        lambda left, right: F.when(left["key"] < right["key"], F.lit(-1))
        .when(left["key"] > right["key"], F.lit(1)).otherwise(F.lit(0)))
    return F.to_json(F.transform(entries, lambda e: F.struct(
        e["key"].alias("k"), F.to_json(e["value"]).alias("v"))))
