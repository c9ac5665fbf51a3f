"""URL keys used to deduplicate requests and to follow links by joining."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dirforge.functions.text import col_of


def url_key(url: Column | str) -> Column:
    """The crawler's request key: fragment dropped, query pieces sorted.

    Everything from the first '#' is removed. If a '?' remains, the part after
    the first '?' is split on '&', sorted in binary order and rejoined. Case,
    scheme, host, trailing '/' and percent-encoding are kept.
    """
    u = col_of(url)
    base = F.substring_index(u, "#", 1)
    path = F.substring_index(base, "?", 1)
    query = F.regexp_extract(base, r"(?s)^[^?]*\?(.*)$", 1)
    sorted_query = F.array_join(F.sort_array(F.split(query, "&", -1)), "&")
    return F.when(base.contains("?"), F.concat(path, F.lit("?"), sorted_query)).otherwise(base)
