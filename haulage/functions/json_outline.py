"""Outlines of JSON text that can be joined, so that no file has to be held as one string.

The outline of a piece of text keeps only what the text around it can still change: brackets
that open or close elsewhere, and one entry for all finished elements between them. Outlines
joined in the order of their pieces are an outline of the whole, whatever the cuts, as long as
no cut falls inside a string, number or word. Line ends never do: a JSON string can't hold one.

An outline is a list of marks separated by blanks:

``{ } [ ] , :``   brackets and signs that are not matched within the piece
``s v o``         a string, another plain value, an object
``a<n>``          an array with n elements that are objects
``e<n>``          finished array elements, n of them objects
``m``             finished members of an object
``!``             no JSON document goes on like this; the rest is left out

Accepted is what Spark's JSON reader accepts: single-quoted strings and the words for infinite
and missing numbers are fine, trailing commas are not.
"""

from __future__ import annotations

import re

# Spark's JSON reader refuses deeper documents.
MAX_DEPTH = 1000

_TOKEN = re.compile(
    r"""[ \t\r\n]+
    | (?P<s> "(?:[^"\\\x00-\x1f]++|\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4}))*+"
           | '(?:[^'\\\x00-\x1f]++|\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4}))*+' )
    | (?P<v> (?: -?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?
               | true | false | null | NaN | [+-]?INF | [+-]?Infinity ) (?![\w.+-]) )
    | (?P<sign> [{}\[\],:] )
    | (?P<bad> . )""", re.VERBOSE | re.DOTALL)

_VALUES = "svoa"
_OPENING = {"}": "{", "]": "["}


def _close_element(marks: list[str]) -> bool:
    """Turn the element before a comma or bracket into a finished one and merge it with the
    finished ones before it. False if it doesn't suit the brackets around it."""
    if len(marks) >= 4 and marks[-2] == ":" and marks[-4] in ",{":
        marks[-3:] = ["m"]
    elif len(marks) >= 2 and marks[-1][0] in _VALUES and marks[-2] in ",[":
        marks[-1] = "e1" if marks[-1] == "o" else "e0"
    if len(marks) >= 3 and marks[-2] == "," and marks[-1][0] in "em" and marks[-3][0] in "em":
        last, before = marks[-1], marks[-3]
        if last[0] != before[0]:
            return False
        marks[-3:] = ["m" if last == "m" else f"e{int(before[1:]) + int(last[1:])}"]
    if len(marks) >= 2 and marks[-2] in "{[":
        return marks[-1][0] == ("m" if marks[-2] == "{" else "e")
    return True


def _add(marks: list[str], mark: str) -> bool:
    """Add one mark to an outline; False if no document goes on like this."""
    last = marks[-1] if marks else None
    if mark == ":":
        fits = last is None or (last == "s" and (len(marks) == 1 or marks[-2] in ",{"))
    elif mark not in ",}]":
        fits = last in (None, ",", ":", "[") or (last == "{" and mark in "sm")
    elif mark != "," and last == _OPENING[mark]:
        marks.pop()
        mark, fits = "o" if mark == "}" else "a0", True
    else:
        fits = last is None or (last not in ",:{[" and _close_element(marks))
        if fits and marks and mark != ",":
            last = marks[-1]
            if last[0] == ("e" if mark == "}" else "m"):
                return False
            if len(marks) >= 2 and marks[-2] == _OPENING[mark]:
                del marks[-2:]
                mark = "o" if mark == "}" else f"a{last[1:]}"
    if fits:
        marks.append(mark)
    return fits


def _outline(marks_in) -> str:
    marks: list[str] = []
    depth = lowest = 0
    for mark in marks_in:
        depth += (mark in "{[") - (mark in "}]")
        lowest = min(lowest, depth)
        if mark == "!" or depth - lowest > MAX_DEPTH or lowest < -MAX_DEPTH or not _add(marks, mark):
            marks.append("!")
            break
    return " ".join(marks)


def outline_of_text(text: str) -> str:
    """The outline of a piece of JSON text."""
    return _outline("!" if m.lastgroup == "bad" else m.group() if m.lastgroup == "sign" else m.lastgroup
                    for m in _TOKEN.finditer(text) if m.lastgroup)


def joined_outline(outlines: str) -> str:
    """One outline for outlines that stand one after another, separated by blanks."""
    return _outline(outlines.split())


def objects_in_first_value(outline: str) -> int:
    """How many records the first value of a document gives: 1 for an object, the number of
    its objects for an array, 0 for anything else and for a value that never ends."""
    first = outline.split(" ", 1)[0]
    if first == "o":
        return 1
    return int(first[1:]) if first.startswith("a") else 0
