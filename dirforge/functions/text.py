"""Column functions for whitespace, candidate arrays and patterns.

Every function maps Columns to a Column, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.split() treat as whitespace:
# Unicode White_Space plus the four separators U+001C..U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# A regex class of those characters, for Java patterns compiled with (?U).
WS = r"[\s\x1c-\x1f]"
# The same class without brackets, for use inside a larger character class.
WS_IN_CLASS = r"\s\x1c-\x1f"


# A word character as Python's regexes count it: a letter, a number or '_'.
# Java's Unicode mode also counts combining marks, so its \b differs next to
# them; patterns use these explicit boundaries instead.
WORD_CHAR = r"[\p{L}\p{N}_]"
# A word boundary: a word character on exactly one side.
WORD_BOUNDARY = (r"(?:(?<=" + WORD_CHAR + r")(?!" + WORD_CHAR + r")|(?<!" + WORD_CHAR
                 + r")(?=" + WORD_CHAR + r"))")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer whitespace as Python's str.strip() does; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(col_of(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def strip_candidates(arr: Column | str) -> Column:
    """Drop null candidates and strip the rest (an input processor)."""
    return F.transform(F.array_compact(col_of(arr)), strip)


def first_non_empty(arr: Column | str) -> Column:
    """First candidate that is neither null nor ''; null if there is none."""
    return F.get(F.filter(col_of(arr), lambda x: x.isNotNull() & (x != "")), 0)


def ordered_concat(arr: Column | str, sep: str) -> Column:
    """Join the non-empty candidates in order, keeping repeats; null if none."""
    kept = F.filter(col_of(arr), lambda x: x.isNotNull() & (x != ""))
    return F.nullif(F.array_join(kept, sep), F.lit(""))


def stripped_join(arr: Column | str, sep: str) -> Column:
    """Strip every node, drop blanks and join; null when nothing is left."""
    return ordered_concat(strip_candidates(arr), sep)
