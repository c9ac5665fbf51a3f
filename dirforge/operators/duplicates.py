"""Providers that a master list holds more than once.

The master list merges rows only if name and website agree exactly. The same
provider under another spelling or website stays; its phone, email or website
gives it away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirforge.functions.clean import clean_email
from dirforge.operators.consolidate import feed_first_rows, standardize_feed
from dirforge.operators.groups import linked_groups


def master_duplicates(raw: DataFrame, order_cols: list[str], id_col: str = "row_pos") -> DataFrame:
    """Providers of the master list that are probably one, in groups for review.

    Two are linked if their names agree in lower case and they share a phone's
    last ten digits, an email or a website; links carry on. ``group_id`` is the
    smallest ``id_col`` in the group. Providers without a link give no row.
    """
    providers = standardize_feed(feed_first_rows(raw, order_cols)).select(
        id_col, F.col("std_name").alias("name"), F.col("std_phone").alias("phone"), "email",
        F.col("std_website").alias("website"), "normalized_website")
    contacts = {"phone": F.when(F.length("phone") >= 10, F.right("phone", F.lit(10))),
                "email": clean_email("email"), "website": F.col("normalized_website")}
    keys = F.array(*(F.struct(F.lit(kind).alias("kind"), F.nullif(value, F.lit("")).alias("value"))
                     for kind, value in contacts.items()))
    members = (providers.select(F.col(id_col).alias("id"), F.lower("name").alias("name"), F.explode(keys).alias("contact"))
               .where(F.col("contact.value").isNotNull())
               .select("id", F.struct("name", "contact").alias("key")))
    groups = linked_groups(members).select(F.col("id").alias(id_col), F.col("group").alias("group_id"))
    return providers.join(groups, id_col).select("group_id", id_col, "name", "phone", "email", "website")
