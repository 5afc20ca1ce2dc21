"""What the load jobs return, stated independently in DuckDB SQL. The tests compare the two."""

from tripmill.functions.duckdb_sql import (
    json_document_sql,
    json_field_sql,
    number,
    parse_timestamp_sql,
    parse_integer_sql,
)
from tripmill.ingestion.aliases import TRIP_ALIASES

# A common table expression: the landed lines that fit their header, with `field` by lower-case column name.
CSV_ROWS_CTE = """
csv_rows AS (
    SELECT line_id, file_name,
           map(string_split(lower(header_line), ','),
               [nullif(trim(text, '"'), '') FOR text IN string_split(data_line, ',')]) AS field
    FROM trip_csv_lines
    WHERE data_line <> '' AND len(string_split(data_line, ',')) = len(string_split(header_line, ','))
)"""

_CANONICAL_FIELDS = ", ".join(
    "CASE "
    + " ".join(
        f"WHEN map_contains(field, '{alias}') THEN field['{alias}']"
        for alias in aliases
    )
    + f" END AS {name}"
    for name, aliases in TRIP_ALIASES.items()
)

CANONICAL_LINES = f"""
WITH {CSV_ROWS_CTE}
SELECT line_id, {_CANONICAL_FIELDS}, field['airport_fee'] AS airport_fee,
       CASE WHEN map_contains(field, 'total_amount') THEN field['total_amounts'] END AS total_amounts
FROM csv_rows
"""

CSV_COLUMN_TYPES = f"""
WITH {CSV_ROWS_CTE},
columns AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM (SELECT DISTINCT file_name, string_split(header_line, ',') AS names FROM trip_csv_lines)
),
cells AS (SELECT columns.*, field[lower(column_name)] AS text FROM columns LEFT JOIN csv_rows USING (file_name))
SELECT file_name, column_no, column_name,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count({parse_integer_sql("text")}) FILTER (text NOT LIKE '%.%') THEN 'bigint'
           WHEN count({number("text")}) THEN 'double'
           WHEN count({parse_timestamp_sql("text")}) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       count(text) AS filled_values
FROM cells
GROUP BY 1, 2, 3
"""

CAST_FAILURES = f"""
WITH {CSV_ROWS_CTE},
cells AS (
    SELECT line_id, file_name, unnest(map_keys(field)) AS column_name, unnest(map_values(field)) AS raw_text
    FROM csv_rows WHERE starts_with(file_name, 'yellow_')
)
SELECT line_id, column_name, file_name,
       CASE WHEN column_name IN ('vendorid', 'passenger_count', 'ratecodeid', 'pulocationid', 'dolocationid',
                                 'payment_type') THEN 'bigint'
            WHEN column_name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime') THEN 'timestamp'
            WHEN column_name IN ('trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                                 'improvement_surcharge', 'total_amount', 'congestion_surcharge') THEN 'double'
       END AS wanted_type,
       raw_text
FROM cells
WHERE raw_text IS NOT NULL
  AND CASE wanted_type WHEN 'bigint' THEN {parse_integer_sql("raw_text")} IS NULL
                       WHEN 'double' THEN {number("raw_text")} IS NULL
                       WHEN 'timestamp' THEN {parse_timestamp_sql("raw_text")} IS NULL END
"""

# Common table expressions: `answers` has the latest good answer to each page, `pages` those that are loaded.
API_PAGES_CTE = f"""
answers AS (
    SELECT feed_id, page_no, arg_max(page, response_id) AS page
    FROM (SELECT *, {json_document_sql("body", "ARRAY")} AS page FROM trip_api_pages)
    WHERE page IS NOT NULL AND page_no >= 1
    GROUP BY 1, 2
),
pages AS (
    SELECT feed_id, page_no, json_extract(page, '$[*]') AS records
    FROM answers WHERE json_array_length(page) > 0
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY page_no) = page_no
)"""

API_TRIPS = f"""
WITH {API_PAGES_CTE},
records AS (
    SELECT feed_id, page_no, generate_subscripts(records, 1)::INT - 1 AS record_no, unnest(records) AS record FROM pages
)
SELECT feed_id, page_no, record_no,
       {json_field_sql("record", "$.vendor_name", "VARCHAR")} AS vendor_name,
       {parse_timestamp_sql(json_field_sql("record", "$.Trip_Pickup_DateTime", "VARCHAR"))} AS trip_pickup_date_time,
       {parse_timestamp_sql(json_field_sql("record", "$.Trip_Dropoff_DateTime", "VARCHAR"))} AS trip_dropoff_date_time,
       {json_field_sql("record", "$.Passenger_Count", "BIGINT")} AS passenger_count,
       {json_field_sql("record", "$.Trip_Distance", "DOUBLE")} AS trip_distance,
       {json_field_sql("record", "$.Payment_Type", "VARCHAR")} AS payment_type,
       {json_field_sql("record", "$.Fare_Amt", "DOUBLE")} AS fare_amt,
       {json_field_sql("record", "$.Tip_Amt", "DOUBLE")} AS tip_amt,
       {json_field_sql("record", "$.Total_Amt", "DOUBLE")} AS total_amt
FROM records
"""

_BOOK_RECORDS_CTE = f"""
answered AS (
    SELECT * FROM (
        SELECT request_id, unnest(json_keys(answer)) AS bibkey, unnest(json_extract(answer, '$.*')) AS record
        FROM (SELECT request_id, {json_document_sql("body", "OBJECT")} AS answer FROM book_responses)
    )
    WHERE json_type(record) = 'OBJECT'
),
asked AS (SELECT request_id, unnest(string_split(bibkeys, ',')) AS bibkey FROM book_responses),
latest AS (
    SELECT bibkey, max(request_id) AS request_id, arg_max(record, request_id) AS record
    FROM asked JOIN answered USING (request_id, bibkey)
    GROUP BY bibkey
)"""

BOOKS = f"""
WITH {_BOOK_RECORDS_CTE}
SELECT bibkey, request_id,
       {json_field_sql("record", "$.title", "VARCHAR")} AS title,
       {json_field_sql("record", "$.number_of_pages", "BIGINT")} AS number_of_pages,
       {json_field_sql("record", "$.publish_date", "VARCHAR")} AS publish_date,
       {json_field_sql("record", "$.notes", "VARCHAR")} AS notes,
       {json_field_sql("record", "$.cover.small", "VARCHAR")} AS cover__small,
       {json_field_sql("record", "$.cover.large", "VARCHAR")} AS cover__large
FROM (SELECT DISTINCT bibkey FROM asked WHERE bibkey <> '') LEFT JOIN latest USING (bibkey)
"""

_BOOK_LISTS = " UNION ALL ".join(
    f"SELECT 'books__{path.replace('.', '__')}', bibkey, json_extract(record, '$.{path}[*]') FROM latest"
    for path in ("authors", "publishers", "subjects", "identifiers.isbn_13")
)

BOOK_CHILD_ROWS = f"""
WITH {_BOOK_RECORDS_CTE},
lists (child_table, bibkey, items) AS ({_BOOK_LISTS}),
items AS (
    SELECT child_table, bibkey, generate_subscripts(items, 1)::INT - 1 AS list_index, unnest(items) AS item FROM lists
)
SELECT child_table, bibkey, list_index, {json_field_sql("item", "$.name", "VARCHAR")} AS name,
       {json_field_sql("item", "$.url", "VARCHAR")} AS url, {json_field_sql("item", "$", "VARCHAR")} AS text_value
FROM items
"""

JSON_TABLE_COLUMNS = f"""
WITH RECURSIVE {_BOOK_RECORDS_CTE},
nodes (table_name, path, node) AS (
    SELECT 'books', NULL::VARCHAR, record FROM answered
    UNION ALL (
        SELECT table_name, concat_ws('__', path, lower(unnest(json_keys(node)))), unnest(json_extract(node, '$.*'))
        FROM nodes WHERE json_type(node) = 'OBJECT'
        UNION ALL
        SELECT table_name || '__' || coalesce(path, 'value'), NULL, unnest(json_extract(node, '$[*]'))
        FROM nodes WHERE json_type(node) = 'ARRAY'
    )
)
SELECT table_name, coalesce(path, 'value') AS column_name,
       CASE WHEN bool_and(json_type(node) IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(json_type(node) = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(*) AS filled_values
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY 1, 2
"""

# For trips whose fields are all scalars with names that differ.
FLAT_API_TRIP_FIELDS = f"""
WITH {API_PAGES_CTE},
records AS (
    SELECT feed_id, page_no, generate_subscripts(records, 1)::INT - 1 AS record_no, unnest(records) AS record FROM pages
),
cells AS (
    SELECT feed_id, page_no, record_no, lower(regexp_replace(name, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')) AS column_name,
           json_type(record, name) AS kind, record ->> name AS text
    FROM (SELECT *, unnest(json_keys(record)) AS name FROM records)
    WHERE kind <> 'NULL'
),
types AS (
    SELECT column_name,
           CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and({parse_timestamp_sql("text")} IS NOT NULL) THEN 'timestamp' ELSE 'string' END AS column_type
    FROM cells GROUP BY 1
)
SELECT feed_id, page_no, record_no, column_name, column_type,
       CASE WHEN column_type IN ('bigint', 'double') THEN text::DOUBLE END AS number_value,
       CASE WHEN column_type = 'timestamp' THEN text::TIMESTAMP END AS time_value,
       CASE WHEN column_type IN ('boolean', 'string') THEN text END AS text_value
FROM cells JOIN types USING (column_name)
"""
