"""The clean flow and the export layout, as projections only (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dirforge.config import EXPORT_FIELDS
from dirforge.functions.clean import (address_parts, canonical_tags, clean_email,
                                      ensure_url_scheme, format_phone)


def split_address(df: DataFrame, fallback_only: bool = False) -> DataFrame:
    """Replace address, city, state, zipcode by their split when there is no city.

    The parsed struct is computed once in its own projection and then expanded.
    """
    parts = address_parts("address", "city", "state", "zipcode", fallback_only)
    staged = df.withColumn("_addr", parts)
    return (staged.withColumns({c: F.col(f"_addr.{c}")
                                for c in ("address", "city", "state", "zipcode")})
            .drop("_addr"))


def clean_providers(providers: DataFrame) -> DataFrame:
    """Standard phone, split address, email, canonical tags and URL scheme.

    Every row is kept and the other columns are unchanged.
    """
    tags_type = providers.schema["tags"].dataType if "tags" in providers.columns else None
    out = split_address(providers)
    changes = {"phone": format_phone("phone"), "email": clean_email("email"),
               "website_link": ensure_url_scheme("website_link")}
    if tags_type is not None:
        changes["tags"] = canonical_tags("tags", tags_type)
    return out.withColumns(changes)


def export_projection(providers: DataFrame, include_city: bool = False) -> DataFrame:
    """The fixed spreadsheet column order; a tag list is joined with ','."""
    fields = list(EXPORT_FIELDS)
    if include_city:
        fields.insert(fields.index("address") + 1, "city")
    tags = F.col("tags")
    if isinstance(providers.schema["tags"].dataType, ArrayType):
        tags = F.array_join(tags, ",")
    return providers.select(*[tags.alias("tags") if f == "tags" else F.col(f) for f in fields])
