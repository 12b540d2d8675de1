"""DuckDB reference queries for the upload jobs, run against the raw table."""

from martwright.functions.duckdb_sql import parse_date

# The Unicode code point of each Windows-1257 byte; unassigned bytes map to 65533 (the replacement character).
_BALTIC_CODE_POINTS = [
    ord(char) for char in bytes(range(256)).decode("windows-1257", errors="replace")
]

_LINES_CTES = rf"""
baltic AS (
    SELECT upload_id, string_agg(chr({_BALTIC_CODE_POINTS}[('0x' || byte)::INT + 1]), '' ORDER BY place) AS text
    FROM (SELECT upload_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place
          FROM (SELECT upload_id, regexp_extract_all(hex(content), '..') AS bytes
                FROM order_uploads WHERE charset = 'windows-1257'))
    GROUP BY upload_id HAVING NOT contains(text, chr(65533))),
files AS (
    SELECT upload_id, CASE WHEN field_sep = ';' THEN ';' ELSE ',' END AS sep,
           regexp_split_to_array(regexp_replace(
               CASE WHEN charset = 'windows-1257' THEN text ELSE try(decode(content)) END,
               '\r?\n$', ''), '\r?\n') AS lines
    FROM order_uploads LEFT JOIN baltic USING (upload_id) WHERE octet_length(content) > 0),
lines AS (
    SELECT upload_id, record_no, list_transform(
               regexp_extract_all(line || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)' || sep, 1),
               lambda field: CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
                                  THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM (SELECT upload_id, sep, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS record_no
          FROM files))"""


def _parse_number_sql(position: int, pattern: str, data_type: str) -> str:
    field_sql = f"trim(fields[{position}], ' ')"
    return f"CASE WHEN regexp_full_match({field_sql}, '{pattern}') THEN try_cast({field_sql} AS {data_type}) END"


_WHOLE = r"[+-]?\d+"
_PRICE = r"[+-]?(\d+\.?\d*|\.\d+)"

CSV_ORDERS_LOAD = f"""
WITH {_LINES_CTES},
records AS (
    SELECT upload_id, record_no, {_parse_number_sql(1, _WHOLE, "BIGINT")} AS order_id,
           {parse_date("trim(fields[2], ' ')")} AS order_date, nullif(fields[3], '') AS customer_email,
           nullif(fields[4], '') AS country, nullif(fields[5], '') AS product_sku,
           nullif(fields[6], '') AS product_name, nullif(fields[7], '') AS category,
           {_parse_number_sql(8, _WHOLE, "INT")} AS quantity, {_parse_number_sql(9, _PRICE, "DECIMAL(10,2)")} AS unit_price_eur,
           nullif(fields[10], '') AS status, fields
    FROM lines WHERE record_no > 0)
SELECT * EXCLUDE (fields) FROM records
QUALIFY bool_and(len(fields) = 10 AND (fields[1] = '' OR order_id NOTNULL) AND (fields[2] = '' OR order_date NOTNULL)
                 AND (fields[8] = '' OR quantity NOTNULL) AND (fields[9] = '' OR unit_price_eur NOTNULL))
        OVER (PARTITION BY upload_id)"""

CSV_SCHEMA_INFERENCE = rf"""
WITH {_LINES_CTES},
headers AS (
    SELECT upload_id, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS column_name
    FROM lines WHERE record_no = 0),
cells AS (
    SELECT upload_id, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           trim(unnest(fields), ' ') AS value
    FROM lines WHERE record_no > 0)
SELECT upload_id, column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and({parse_date("value")} NOTNULL) THEN 'date' ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM headers LEFT JOIN (FROM cells WHERE value <> '') USING (upload_id, width, column_no)
GROUP BY upload_id, column_no, column_name"""
