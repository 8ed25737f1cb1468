"""Small tables and files built by the tests themselves, with awkward rows on purpose."""

from __future__ import annotations

import datetime as dt
import decimal
import gzip
import os

TYPED_SCHEMA = (
    "k bigint, i int, d double, dec decimal(11,2), day date, ts timestamp_ntz, bin binary, "
    "arr array<string>, st struct<a:int,b:string>, m map<string,string>, s string")


def typed_rows():
    return [
        (1, 7, 1.5, decimal.Decimal("12.30"), dt.date(1901, 1, 1),
         dt.datetime(2026, 1, 2, 3, 4, 5, 123456), b"\x00\xffab", ["x", "", None],
         (1, None), {"k": "v", "e": ""}, "plain"),
        (2, -1, -0.0, decimal.Decimal("-0.01"), dt.date(2026, 6, 30),
         dt.datetime(2026, 6, 30, 23, 59, 59, 999999), b"", [], (None, "q\"uote"),
         {}, "  padded  "),
        (3, None, None, None, None, None, None, None, None, None, None),  # all-null row
        (4, 0, 1e-7, decimal.Decimal("999999999.99"), dt.date(2000, 2, 29),
         dt.datetime(2026, 3, 1, 0, 0, 0, 1), b"\n", ["a,b", "c|d"], (5, "multi\nline"),
         {"x": None}, "tab\there, comma, \"quote\" and \\N"),
    ]


def write_lines(path: str, lines: list[str], eol: str = "\n", final_eol: bool = True,
                compress: bool = False) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    body = eol.join(lines) + (eol if final_eol and lines else "")
    data = body.encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)
    return path
