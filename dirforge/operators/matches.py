"""Probable matches between providers that no exact key joins.

Two providers are compared field by field, and each field says how well the two
agree. How much that counts is learned from the compared pairs themselves: pairs
of one provider agree in most fields, pairs of different ones in few, and the
two kinds are told apart by repeated estimation, without labels. An email that
few others have then speaks louder than a town that many share.
"""

from __future__ import annotations

import math
import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirforge.config import ADDRESS_ALIASES, NAME_ALIASES, PHONE_ALIASES, WEBSITE_ALIASES
from dirforge.functions.clean import clean_email
from dirforge.operators.consolidate import feed_first_rows, first_alias
from dirforge.session import cut_lineage

#: Providers that may share a value before it is too common to compare them all.
CROWD = 200
#: Values that two providers must share at most to be compared.
MOST_SHARED = 3
FIELDS = ["phone", "email", "website", "address", "name"]
#: How a field of a pair compares.
DIFFERENT, SIMILAR, EQUAL = 0, 1, 2

_ACCENTED = [c for c in map(chr, range(0xC0, 0x180)) if unicodedata.decomposition(c)[:1].isalnum()]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def comparable_fields(raw: DataFrame) -> dict[str, Column]:
    """Each field as an array: the value to compare, then a coarser part of it.

    Null where the field says nothing, such as a website without a dot.
    """
    letters = F.translate(F.lower(first_alias(raw, NAME_ALIASES)), "".join(_ACCENTED), "".join(_PLAIN))
    name = F.btrim(F.regexp_replace(letters, r"[^\p{L}\p{N}]+", " "))
    called = F.regexp_replace(F.lower(first_alias(raw, PHONE_ALIASES)), r"\.0$|\s*(x|ext)\.?\s*\d*\s*$", "")
    digits = F.regexp_replace(F.regexp_replace(called, r"\D", ""), r"^1(?=\d{10}$)", "")
    site = F.regexp_replace(F.lower(first_alias(raw, WEBSITE_ALIASES)), r"^\s*(https?:)?(//)?(www\.)?|[?#].*$|\s", "")
    site = F.regexp_replace(site, r"(/home)?/*$", "")
    address = first_alias(raw, ADDRESS_ALIASES)
    zipcode = F.regexp_extract(address, r"(\d{5})(-\d{4})?\s*$", 1)
    house = F.regexp_extract(address, r"^\s*(\d+)\s", 1)
    email = clean_email("email")
    return {
        "phone": F.when(F.length(digits) >= 7, F.array(digits, F.right(digits, F.lit(7)))),
        "email": F.when(email != "", F.array(email, F.substring_index(email, "@", -1))),
        "website": F.when(site.contains("."), F.array(site, F.substring_index(site, "/", 1))),
        "address": F.when(zipcode != "", F.array(F.concat_ws(" ", F.nullif(house, F.lit("")), zipcode), zipcode)),
        "name": F.when(name != "", F.array(name, F.regexp_replace(name, " .*", ""))),
    }


def _agreement(field: str) -> Column:
    """How the field of a pair compares; null if either says nothing."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    return (F.when(a.isNull() | b.isNull(), None).when(a[0] == b[0], EQUAL)
            .when(a[1] == b[1], SIMILAR).otherwise(DIFFERENT)).cast("int").alias(field)


def candidate_pairs(providers: DataFrame) -> DataFrame:
    """``id_a``, ``id_b`` and how each field compares, for pairs worth comparing.

    A pair shares a value that few have. Under a value that many share, such as
    a chain's name, a second shared value is asked for, and then a third. So a
    common value never brings all its providers together.
    """
    values = F.array(*(F.col(f"fields.{f}")[0] for f in FIELDS))
    # A key is the numbers and values of the fields that it is made of.
    one = F.filter(F.transform(values, lambda v, i: F.struct(F.array(i).alias("on"), F.array(v).alias("values"))), lambda k: k["values"][0].isNotNull())
    rows, blocks = providers.select("id", "fields", F.explode(one).alias("key")), []
    for shared in range(1, MOST_SHARED + 1):
        rows = cut_lineage(rows, "match-keys")
        sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        few = F.lit(True) if shared == MOST_SHARED else F.col("size") <= CROWD
        blocks.append(rows.join(sizes.where(few).select("key"), "key", "left_semi"))
        later = F.filter(F.transform(values, lambda v, i: F.struct(
            F.concat("key.on", F.array(i)).alias("on"), F.concat("key.values", F.array(v)).alias("values"))),
            lambda k: (F.element_at(k["on"], -1) > F.element_at("key.on", -1)) & F.element_at(k["values"], -1).isNotNull())
        rows = rows.join(sizes.where(~few).select("key"), "key", "left_semi").select("id", "fields", F.explode(later).alias("key"))
    side = lambda block, name: block.select("key", F.col("id").alias(f"id_{name}"), F.col("fields").alias(name))
    pairs = [side(block, "a").join(side(block, "b"), "key").where("id_a < id_b")
             .select("id_a", "id_b", *map(_agreement, FIELDS)) for block in blocks]
    return reduce(DataFrame.unionByName, pairs).distinct()


def learn_weights(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 500) -> tuple[float, list[list[float]]]:
    """Log-odds of a match before any evidence, and of each field's agreement.

    ``patterns`` are the different ways in which pairs compare, with their
    numbers. Starting from a guess that pairs with several equal fields match,
    the shares of matches and of agreements in both kinds of pairs are estimated
    in turn until they settle.
    """
    total = sum(n for _, n in patterns)
    chances = [0.95 if sum(x == EQUAL for x in p) >= 2 + (DIFFERENT in p) else 0.05 for p, _ in patterns]
    prior, weights = 0.0, []
    for _ in range(rounds):
        matches = sum(c * n for c, (_, n) in zip(chances, patterns))
        before = prior
        prior = math.log((matches + 1) / (total - matches + 1))
        weights = []
        for field in range(len(FIELDS)):
            # One added pair of each kind keeps every share above zero.
            yes, no = [1.0] * 3, [1.0] * 3
            for c, (p, n) in zip(chances, patterns):
                if p[field] is not None:
                    yes[p[field]] += c * n
                    no[p[field]] += (1 - c) * n
            different, similar, equal = (math.log(y / sum(yes)) - math.log(x / sum(no)) for y, x in zip(yes, no))
            # Compared pairs share something, so among them a difference can
            # look like a good sign. It never is one, nor is agreement a bad one.
            different, equal = min(different, 0.0), max(equal, 0.0)
            weights.append([different, min(max(similar, different), equal), equal])
        odds = [prior + sum(w[x] for w, x in zip(weights, p) if x is not None) for p, _ in patterns]
        chances = [1 / (1 + math.exp(-max(-500.0, o))) for o in odds]
        if abs(prior - before) < 1e-9:
            break
    return prior, weights


def provider_matches(raw: DataFrame, order_cols: list[str], id_col: str = "row_pos") -> DataFrame:
    """Pairs of master-list providers that are more likely one than two.

    Gives both ids, the smaller first, and the ``probability``. Missing fields
    speak neither for nor against a match.
    """
    first = feed_first_rows(raw, order_cols)
    fields = F.struct(*(c.alias(f) for f, c in comparable_fields(first).items())).alias("fields")
    pairs = cut_lineage(candidate_pairs(first.select(F.col(id_col).alias("id"), fields)), "compared-pairs")
    # There are at most 4 ways to compare in each of the fields.
    counts = sorted(((tuple(r[f] for f in FIELDS), r.n) for r in pairs.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).collect()), key=str)
    prior, weights = learn_weights(counts)
    odds = reduce(Column.__add__, [F.coalesce(F.get(F.array(*map(F.lit, w)), F.col(f)), F.lit(0.0)) for f, w in zip(FIELDS, weights)], F.lit(prior))
    return (pairs.select(F.col("id_a").alias(f"{id_col}_a"), F.col("id_b").alias(f"{id_col}_b"),
                         (1 / (1 + F.exp(-odds))).alias("probability")).where("probability > 0.5"))
