"""Deterministic surrogate keys derived from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

# Placeholder for nulls in a surrogate key. Persisted trip IDs depend on this exact string.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column) -> Column:
    """Return the lowercase MD5 hex digest of the columns cast to strings and joined by '-', with a placeholder for nulls."""
    return md5(
        concat_ws(
            "-",
            *(
                coalesce(column.cast("string"), lit(NULL_KEY_PLACEHOLDER))
                for column in columns
            ),
        )
    )
