"""Cleaning rules for provider and feed fields, as native Column expressions.

Patterns are Java regexes compiled with (?U), so \\d and \\s are Unicode
aware like Python's; the whitespace class adds U+001C..U+001F, which Python
also treats as whitespace. Word boundaries are spelled out (WORD_BOUNDARY), as
Java's \\b also counts combining marks as word characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dirforge.functions.text import WORD_BOUNDARY, WS, WS_IN_CLASS, col_of, strip

# Email (group 1): lower-case local part, '@', domain, dot, top-level label of 2+
# letters. Of each run of local-part characters only the first word boundary is
# tried, and the run is never given back, so long runs cost linear time.
EMAIL_PATTERN = (r"(?U)(?<![a-z0-9._%+-])(?>[a-z0-9._%+-]*?" + WORD_BOUNDARY
                 + r")([a-z0-9._%+-]++@[a-z0-9.-]+\.[a-z]{2,}" + WORD_BOUNDARY + ")")

# Address with commas: "street, city, ST 12345" (street may hold commas).
ADDRESS_WITH_COMMAS = (
    r"(?dU)^(.*?)," + WS + r"*([A-Za-z" + WS_IN_CLASS + r"]+)," + WS
    + r"*([A-Z]{2})" + WS + r"+(\d{5}(?:-\d{4})?)$"
)
# Address without commas: "street city ST 12345".
ADDRESS_NO_COMMAS = (
    r"(?dU)^(.*?)" + WS + r"+([A-Za-z" + WS_IN_CLASS + r"]+)" + WS
    + r"+([A-Z]{2})" + WS + r"+(\d{5}(?:-\d{4})?)$"
)
# What both address patterns end with: a state code and a ZIP at the very end.
# Testing it first spares long text that cannot match the backtracking of the
# full patterns.
STATE_ZIP_END = r"(?dU)[A-Z]{2}" + WS + r"+\d{5}(?:-\d{4})?$"
# The end of an address without commas, found from the end without
# backtracking: everything up to the whitespace before a state code (group 1),
# the code (group 2) and the ZIP (group 3).
NO_COMMA_END = r"(?sU)^(.*" + WS + r")([A-Z]{2})" + WS + r"+(\d{5}(?:-\d{4})?)$"
# A run of the letters and whitespace a city may hold.
CITY_CHARS = "[A-Za-z" + WS_IN_CLASS + "]"
# Trailing state and ZIP, with everything before it captured as group 1.
# The lazy prefix makes the match start at the leftmost position where the
# state and ZIP pattern matches, as a left-to-right search does.
STATE_ZIP_TAIL = (
    r"(?sU)^(.*?)" + WORD_BOUNDARY + r"([A-Z]{2})" + WS + r"+(\d{5}(?:-\d{4})?)" + WS + r"*$"
)
# Website prefix removed before deduplication.
URL_PREFIX = r"^(https?://)?(www\.)?"

NON_DIGIT = r"(?U)\D"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def phone_digits(phone: Column | str) -> Column:
    """Every non-digit removed (Unicode digits kept); null stays null."""
    return F.regexp_replace(col_of(phone), NON_DIGIT, "")


def format_phone(phone: Column | str) -> Column:
    """(AAA) BBB-CCCC from the last ten digits; fewer digits are returned bare.

    Null and '' are returned unchanged.
    """
    p = col_of(phone)
    digits = phone_digits(p)
    last10 = F.right(digits, F.lit(10))
    formatted = F.concat(
        F.lit("("), F.substring(last10, 1, 3), F.lit(") "),
        F.substring(last10, 4, 3), F.lit("-"), F.substring(last10, 7, 4),
    )
    return (F.when(_blank(p), p)
            .when(F.length(digits) >= 10, formatted)
            .otherwise(digits))


def first_email(text: Column) -> Column:
    """The first email address in lower-cased text, or null."""
    return F.nullif(F.regexp_extract(text, EMAIL_PATTERN, 1), F.lit(""))


def clean_email(email: Column | str) -> Column:
    """Stripped, lower-cased first email match; null when nothing matches.

    Null and '' are returned unchanged.
    """
    e = col_of(email)
    return F.when(_blank(e), e).otherwise(
        first_email(F.lower(strip(e))))


def canonical_tags(tags: Column | str, tags_type=None) -> Column:
    """Sorted, deduplicated tags joined by ', '.

    A list keeps each element whole; a string is split on commas. Elements are
    stripped and blanks dropped. Null stays null.
    """
    t = col_of(tags)
    items = t if isinstance(tags_type, ArrayType) or tags_type is None else F.split(t, ",")
    kept = F.filter(F.transform(F.array_compact(items), strip), lambda x: x != "")
    return F.when(t.isNotNull(), F.array_join(F.array_sort(F.array_distinct(kept)), ", "))


def ensure_url_scheme(website: Column | str) -> Column:
    """Keep http(s) links, prefix https:// to dotted values, else leave as is."""
    w = col_of(website)
    s = strip(w)
    return (F.when(_blank(w), w)
            .when(s.startswith("http://") | s.startswith("https://"), s)
            .when(s.contains("."), F.concat(F.lit("https://"), s))
            .otherwise(w))


def url_dedupe_key(website: Column | str) -> Column:
    """Lower-cased website without scheme, 'www.' and outer slashes.

    Null and '#' give null; whitespace, query and fragment stay.
    """
    w = col_of(website)
    return F.when(w.isNotNull() & (w != "#"),
                  F.btrim(F.regexp_replace(F.lower(w), URL_PREFIX, ""), F.lit("/")))


def _fallback_parts(s: Column) -> Column:
    """Split on a trailing state and ZIP; null struct when there is none."""
    p = strip(F.regexp_extract(s, STATE_ZIP_TAIL, 1))
    state = F.regexp_extract(s, STATE_ZIP_TAIL, 2)
    zipcode = F.regexp_extract(s, STATE_ZIP_TAIL, 3)
    words = F.split(p, "(?U)" + WS + "+")
    n = F.size(words)
    street = (F.when(p.contains(","), strip(F.regexp_extract(p, r"(?s)^(.*),", 1)))
              .when(n > 2, F.array_join(F.slice(words, F.lit(1), n - 2), " "))
              .otherwise(p))
    city = (F.when(p.contains(","), strip(F.substring_index(p, ",", -1)))
            .when(n > 2, F.array_join(F.slice(words, -2, 2), " "))
            .otherwise(F.lit("")))
    return F.when(s.rlike(STATE_ZIP_TAIL),
                  F.struct(street.alias("address"), city.alias("city"),
                           state.alias("state"), zipcode.alias("zipcode")))


def _pattern_parts(s: Column, pattern: str) -> Column:
    return F.when(s.rlike(pattern), F.struct(
        strip(F.regexp_extract(s, pattern, 1)).alias("address"),
        strip(F.regexp_extract(s, pattern, 2)).alias("city"),
        F.upper(strip(F.regexp_extract(s, pattern, 3))).alias("state"),
        strip(F.regexp_extract(s, pattern, 4)).alias("zipcode"),
    ))


def _no_comma_parts(s: Column) -> Column:
    """The split of ADDRESS_NO_COMMAS, computed in linear time.

    The pattern's lazy street and greedy city backtrack heavily on long text
    that ends in a state and ZIP yet does not match. The same split follows
    from the end instead: the state and ZIP are fixed by the text's end; the
    street and city part before them must end in whitespace, and the city part
    is the shortest suffix of it that holds only letters and whitespace,
    starts with whitespace and has at least three characters. The street is
    what comes before and, as the pattern's '.' does, holds no newline.
    """
    head = F.regexp_extract(s, NO_COMMA_END, 1)
    tail = F.reverse(F.regexp_extract(F.reverse(head), "(?U)^" + CITY_CHARS + "*", 0))
    letters = F.length(F.regexp_extract(tail, "^[A-Za-z]*", 0))
    street = F.left(head, F.length(head) - F.length(tail) + letters)
    middle = F.right(tail, F.length(tail) - letters)
    ok = s.rlike(NO_COMMA_END) & (F.length(tail) - letters >= 3) & ~street.contains("\n")
    # After the head come the two state letters, whitespace and the ZIP.
    rest = F.substring(s, F.length(head) + 1, F.length(s))
    return F.when(ok, F.struct(
        strip(street).alias("address"), strip(middle).alias("city"),
        F.left(rest, F.lit(2)).alias("state"),
        strip(F.substring(rest, F.lit(3), F.length(rest))).alias("zipcode"),
    ))


def _kept(address: Column, city: Column, state: Column, zipcode: Column) -> Column:
    return F.struct(address.alias("address"), city.alias("city"),
                    state.alias("state"), zipcode.alias("zipcode"))


def address_parts(address, city, state, zipcode, fallback_only: bool = False) -> Column:
    """Struct (address, city, state, zipcode) after splitting a free-form address.

    Runs only when there is an address and no city. The comma pattern, then the
    no-comma pattern, then the trailing state-and-ZIP fallback are tried; when
    none matches, all four fields keep their values.
    """
    a, c, st, z = (col_of(x) for x in (address, city, state, zipcode))
    s = strip(a)
    guard = a.isNotNull() & (a != "") & (c.isNull() | (c == ""))
    ends_in_zip = s.rlike(STATE_ZIP_END)
    candidates = [] if fallback_only else [
        F.when(ends_in_zip, _pattern_parts(s, ADDRESS_WITH_COMMAS)),
        F.when(ends_in_zip, _no_comma_parts(s))]
    parsed = F.coalesce(*candidates, _fallback_parts(s))
    kept = _kept(a, c, st, z)
    return F.when(guard, F.coalesce(parsed, kept)).otherwise(kept)


def collapse_text(nodes: Column | str) -> Column:
    """Join text nodes by spaces, collapse whitespace, drop empty comma slots.

    Nodes are joined with one space and stripped; whitespace runs become one
    space; each comma-whitespace-comma becomes one comma in a single left to
    right pass; last, commas and spaces are removed from both ends.
    """
    t = strip(F.array_join(col_of(nodes), " "))
    t = F.regexp_replace(t, "(?U)" + WS + "+", " ")
    t = F.regexp_replace(t, "(?U)," + WS + "*,", ",")
    return F.btrim(t, F.lit(", "))
