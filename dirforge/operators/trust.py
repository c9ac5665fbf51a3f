"""Contact data chosen by how reliable the sources that claim it are.

Neither the right values nor the reliable sources are known. But a source that
often claims what others confirm is probably right elsewhere too. So values are
chosen by the weight of their sources, sources are weighted by how many of
their claims were chosen, and both steps repeat until they agree.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirforge.config import NAME_ALIASES, PHONE_ALIASES, WEBSITE_ALIASES
from dirforge.functions.clean import clean_email, format_phone, phone_digits, url_dedupe_key
from dirforge.functions.text import strip
from dirforge.operators.consolidate import first_alias
from dirforge.session import cut_lineage

#: The weight of a source all of whose claims are chosen, and of all at first.
FULL_WEIGHT = 1000
MOST_ROUNDS = 20

PROVIDER = ["name", "site"]


def _claims(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """Each value claimed for a provider's field, the sources that claim it and
    its earliest place in load order. Repeated rows are reduced on the way."""
    kinds = F.array(*(F.struct(F.lit(field).alias("field"), F.col(field).alias("value")) for field in ("phone", "email")))
    return (rows.select(*PROVIDER, "source", *order_cols, F.inline(kinds)).where(F.col("value") != "")
            .groupBy(*PROVIDER, "field", "value")
            .agg(F.collect_set("source").alias("sources"), F.min(F.struct(*order_cols)).alias("first")))


def _choose(claims: DataFrame, weights: dict[str, int]) -> DataFrame:
    """The heaviest value of each provider's field; the earliest of equal ones."""
    # Sources are the feeds themselves, so their weights fit in the expression.
    weight_of = F.from_json(F.lit(json.dumps(weights)), "map<string, bigint>")
    weight = F.aggregate("sources", F.lit(0).cast("bigint"), lambda total, s: total + F.coalesce(weight_of[s], F.lit(FULL_WEIGHT).cast("bigint")))
    best = F.min(F.struct((-weight).alias("lightness"), "first", "value", "sources")).alias("best")
    return claims.groupBy(*PROVIDER, "field").agg(best).select(*PROVIDER, "field", "best.value", "best.sources")


def _per_source(values: DataFrame) -> dict[str, int]:
    counts = values.select(F.explode("sources").alias("source")).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    return {row.source: row.n for row in counts.collect()}


def trusted_contacts(raw: DataFrame, order_cols: list[str], id_col: str = "row_pos") -> tuple[DataFrame, dict[str, int]]:
    """Each master-list provider's phone and email, and each source's weight.

    Every row with a provider's name and website speaks for it. Phones count
    with ten digits or more. A provider is named by the ``id_col`` of its first
    row; a field that nobody claims is null. Sources without claims have no
    weight.
    """
    phone = first_alias(raw, PHONE_ALIASES)
    named = raw.where(first_alias(raw, NAME_ALIASES).isNotNull())
    rows = named.select(
        strip(first_alias(raw, NAME_ALIASES)).alias("name"), url_dedupe_key(first_alias(raw, WEBSITE_ALIASES)).alias("site"),
        F.when(F.length(phone_digits(phone)) >= 10, format_phone(phone)).alias("phone"), clean_email("email").alias("email"),
        F.col("source").cast("string").alias("source"), *dict.fromkeys([*order_cols, id_col]))
    claims = cut_lineage(_claims(rows, order_cols), "claims")

    # Only fields with several values need choosing again; the others are
    # counted once.
    contested = claims.groupBy(*PROVIDER, "field").agg(F.count(F.lit(1)).alias("values"), F.first("sources").alias("sources"))
    contested = cut_lineage(contested, "claimed-fields")
    settled = _per_source(contested.where("values = 1"))
    same: Column = F.lit(True)
    for column in (*PROVIDER, "field"):
        same = same & claims[column].eqNullSafe(contested[column])
    open_claims = cut_lineage(claims.join(contested.where("values > 1"), same, "left_semi"), "contested-claims")

    totals = _per_source(claims)
    used, weights = {}, dict.fromkeys(totals, FULL_WEIGHT)
    for _ in range(MOST_ROUNDS):
        used, chosen = weights, _per_source(_choose(open_claims, weights))
        weights = {s: FULL_WEIGHT * (settled.get(s, 0) + chosen.get(s, 0)) // n for s, n in totals.items()}
        # Equal weights lead to the same choices again.
        if weights == used:
            break

    chosen = _choose(claims, used)
    value = lambda field: F.when(F.col("field") == field, F.col("value"))
    first = rows.select(*PROVIDER, F.struct(*order_cols, F.col(id_col).alias("id")).alias("first"),
                        *(F.lit(None).cast("string").alias(f) for f in ("phone", "email")))
    contacts = chosen.select(*PROVIDER, F.lit(None).cast(first.schema["first"].dataType).alias("first"),
                             value("phone").alias("phone"), value("email").alias("email"))
    providers = (first.unionByName(contacts).groupBy(*PROVIDER)
                 .agg(F.min("first").alias("first"), F.max("phone").alias("phone"), F.max("email").alias("email")))
    return providers.select(F.col("first.id").alias(id_col), "phone", "email"), weights
