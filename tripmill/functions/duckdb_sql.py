"""DuckDB equivalents of the strict string and JSON parsers, used in the reference SQL that tests compare jobs against."""

_JSON_TYPES = {
    "INT": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "VARCHAR": "'VARCHAR'",
}


def json_document_sql(text: str, json_type: str) -> str:
    """Build SQL that parses `text` as one JSON value of `json_type` ('OBJECT' or 'ARRAY'), or yields null."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = '{json_type}' THEN TRY_CAST({text} AS JSON) END"


def json_field_sql(document: str, path: str, sql_type: str) -> str:
    """Build SQL that extracts the value at `path` as `sql_type`, or yields null on a JSON type mismatch."""
    value = f"TRY_CAST(json_extract_string({document}, '{path}') AS {sql_type})"
    return f"CASE WHEN json_type({document}, '{path}') IN ({_JSON_TYPES[sql_type]}) THEN {value} END"


def parse_timestamp_sql(text: str) -> str:
    """Build SQL that parses a 'yyyy-MM-dd HH:mm:ss' string as a timestamp, or yields null if it is invalid."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def parse_integer_sql(text: str) -> str:
    """Build SQL that parses an integer string with an optional '.0' suffix as a BIGINT, or yields null if it is invalid."""
    integer_part = f"TRY_CAST(split_part({text}, '.', 1) AS BIGINT)"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+([.]0)?') THEN {integer_part} END"


def number(text: str) -> str:
    """Build SQL that parses a plain decimal string as a DOUBLE, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({text} AS DOUBLE) END"
