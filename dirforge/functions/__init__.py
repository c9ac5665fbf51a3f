"""Column -> Column functions: whitespace, cleaning rules and URL keys."""

from dirforge.functions.clean import (address_parts, canonical_tags, clean_email,
                                      collapse_text, ensure_url_scheme, format_phone,
                                      phone_digits, url_dedupe_key)
from dirforge.functions.text import (ascii_lower, first_non_empty, ordered_concat, strip,
                                     strip_candidates, stripped_join)
from dirforge.functions.urls import url_key

__all__ = [
    "address_parts", "ascii_lower", "canonical_tags", "clean_email",
    "ensure_url_scheme", "format_phone",
    "phone_digits", "strip", "stripped_join", "url_dedupe_key",
    "url_key",
]
