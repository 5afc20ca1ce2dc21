"""Quoting and normalization of identifiers and SQL literals."""

from __future__ import annotations

import re


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark reads it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape `text` as a SQL string literal, for DDL clauses that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_snake_case(name: str) -> str:
    """Convert a name to snake_case, e.g. 'Trip_Pickup_DateTime' to 'trip_pickup_date_time'."""
    underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    return re.sub(r"\W+", "_", underscored).lower()


def table_name(name: str) -> str:
    """Sanitize a data-derived name for catalogs and paths by lowercasing it and hex-encoding unsafe characters."""
    return re.sub(r"[^a-z0-9_]", lambda match: f"_x{ord(match[0]):x}_", name.lower())
