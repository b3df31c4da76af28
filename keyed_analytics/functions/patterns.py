"""Glob patterns over whole keys, translated to anchored Java regular expressions.

Syntax: ``*`` any run of characters, ``?`` one character, ``[...]`` a set or range (``[z-a]`` is
``[a-z]``),
``[!...]`` or ``[^...]`` its complement, and a backslash makes the next character literal.
Everything else is literal and case-sensitive, so ``.`` is a dot.

``glob_to_regex`` translates one pattern known in advance. ``glob_regex`` translates a column of
patterns, so that a whole table of them can be joined to keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escaped character, a set, or any other character; and what a set consists of: characters and ranges.
TOKEN = r"(?s)\\.|\[[!^]?+\]?+(?:\\.|[^\]\\])*+\]|."
SET_ITEM = r"(?s)(?:\\.|[^\\])(?:-(?:\\.|[^\\]))?+"
LITERAL_START = r"(?s)^(?:\\.|[^*?\[\\])*+"


def _literal(ch: str) -> str:
    if ch.isascii() and ch.isalnum():
        return ch
    return "\\x{%X}" % ord(ch)


def _char_class(body: str) -> str:
    out = []
    i, low = 0, None  # ``low`` can start a range; the end of a range can't start another
    while i < len(body):
        ch = body[i]
        if ch == "-" and low is not None and i + 1 < len(body):
            i += 2 if body[i + 1] == "\\" and i + 2 < len(body) else 1
            out[-1] = "-".join(map(_literal, sorted((low, body[i]))))
            low = None
        else:
            if ch == "\\" and i + 1 < len(body):
                i += 1
            low = body[i]
            out.append(_literal(low))
        i += 1
    return "".join(out)


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex matching exactly the keys the glob ``pattern`` selects."""
    out = ["(?s)\\A"]
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\":
            out.append(_literal(pattern[i + 1]) if i + 1 < n else _literal("\\"))
            i += 2
        elif ch == "*":
            out.append(".*")
            i += 1
        elif ch == "?":
            out.append(".")
            i += 1
        elif ch == "[":
            j = i + 1
            negate = j < n and pattern[j] in "!^"
            if negate:
                j += 1
            k = j + 1 if j < n and pattern[j] == "]" else j
            while k < n and pattern[k] != "]":
                k += 2 if pattern[k] == "\\" else 1
            if k >= n:
                out.append(_literal("["))
                i += 1
                continue
            out.append("[" + ("^" if negate else "") + _char_class(pattern[j:k]) + "]")
            i = k + 1
        else:
            out.append(_literal(ch))
            i += 1
    out.append("\\z")
    return "".join(out)


def glob_match(key: Column, pattern: str) -> Column:
    """Whether ``key`` matches the glob ``pattern`` as a whole (null keys never match)."""
    return key.rlike(glob_to_regex(pattern))


def _quoted(character: Column) -> Column:
    return F.regexp_replace(character, r"([\x00-\x7F&&[^A-Za-z0-9]])", r"\\$1")


def _set_regex(token: Column) -> Column:
    body = F.regexp_extract(token, r"(?s)^\[[!^]?+(.*)\]\z", 1)

    def spanned(item: Column) -> Column:
        first, last = F.regexp_extract(item, r"(?s)^\\?(.)", 1), F.regexp_extract(item, r"(?s)(.)\z", 1)
        return F.concat(_quoted(F.least(first, last)), F.lit("-"), _quoted(F.greatest(first, last)))

    items = F.transform(F.regexp_extract_all(body, F.lit(SET_ITEM), F.lit(0)), spanned)
    return F.concat(F.when(token.rlike(r"^\[[!^]"), "[^").otherwise("["), F.array_join(items, ""), F.lit("]"))


def glob_regex(pattern: Column) -> Column:
    """The anchored regular expression of each glob of a column; null for null."""
    def translated(token: Column) -> Column:
        return (F.when(token == "*", ".*").when(token == "?", ".")
                .when((F.length(token) > 1) & token.startswith("["), _set_regex(token))
                .otherwise(_quoted(F.regexp_extract(token, r"(?s)(.)\z", 1))))

    tokens = F.regexp_extract_all(pattern, F.lit(TOKEN), F.lit(0))
    return F.concat(F.lit(r"(?s)\A"), F.array_join(F.transform(tokens, translated), ""), F.lit(r"\z"))


def glob_prefix(pattern: Column) -> Column:
    """The literal text that every key matching the glob starts with; it can be empty."""
    return F.regexp_replace(F.regexp_extract(pattern, LITERAL_START, 0), r"(?s)\\(.)", "$1")
