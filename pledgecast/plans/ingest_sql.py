"""DuckDB reference SQL for the ingestion queries."""

from pledgecast.plans.cleaning_sql import build_audit_query
from pledgecast.plans.common_sql import (
    CLEAN_SELECT_LIST,
    CSV_RECORDS,
    NAMED_FIELDS,
    SPLIT_LINES,
    unpivot,
    clean_rows,
)
from pledgecast.schema import EXPORT_COLUMNS

_IS_INTEGER = "regexp_full_match(column_value, '[+-]?[0-9]+')"
_DOUBLE_PATTERN = r"' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *'"
_DATA_TYPE = f"""CASE count(column_value)
    WHEN 0 THEN 'string'
    WHEN count(try_cast(column_value AS INT)) FILTER ({_IS_INTEGER}) THEN 'int'
    WHEN count(try_cast(column_value AS BIGINT)) FILTER ({_IS_INTEGER}) THEN 'bigint'
    WHEN count(*) FILTER (regexp_full_match(column_value, {_DOUBLE_PATTERN})) THEN 'double'
    WHEN count(*) FILTER (lower(column_value) IN ('true', 'false')) THEN 'boolean'
    ELSE 'string' END"""

LINE_RECORDS = f"SELECT * EXCLUDE (file_id) FROM {CSV_RECORDS}"

STANDARD_RECORDS = rf"""
WITH files AS (
    SELECT string_agg(line || chr(10), '' ORDER BY line_no) AS content
    FROM campaign_csv_lines WHERE line_no <> 1 GROUP BY file_id),
records AS (
    SELECT unnest(regexp_extract_all(content, '((?:"[^"]*"|[^"\n])*)\n', 1)) AS record FROM files)
SELECT {NAMED_FIELDS} FROM (
    SELECT list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS unquoted
    FROM records WHERE record <> '')"""

DIALECT_AUDIT = f"""
SELECT measure, by_line.n_rows AS line_dialect, standard.n_rows AS standard_dialect
FROM ({build_audit_query(CSV_RECORDS)}) AS by_line
JOIN ({build_audit_query(f"({STANDARD_RECORDS})")}) AS standard USING (measure)"""

MALFORMED_LINES = f"""
SELECT file_id, line_no, line, len(fields)::INT AS n_fields,
       CASE WHEN len(fields) < 15 THEN 'short' ELSE 'long' END AS problem
FROM {SPLIT_LINES} WHERE len(fields) <> 15"""

TABLE_PROFILE = f"""
WITH records AS MATERIALIZED {CSV_RECORDS}
SELECT column_name, list_position({list(EXPORT_COLUMNS)}, column_name) AS column_no,
       {_DATA_TYPE} AS data_type, count(*) AS n_rows, 15 AS n_columns
FROM {unpivot("records", EXPORT_COLUMNS)} GROUP BY column_name"""

FILE_SCHEMAS = f"""
WITH records AS MATERIALIZED {CSV_RECORDS}
SELECT file_id, column_name, {_DATA_TYPE} AS data_type, count(*) AS n_rows,
       count(column_value) AS n_filled
FROM {unpivot("records", EXPORT_COLUMNS)} GROUP BY file_id, column_name"""

CLEAN_RECORDS = (
    f"SELECT project_id, creator_id, {CLEAN_SELECT_LIST} FROM {clean_rows(CSV_RECORDS)}"
)

TEXT_LINES = "SELECT line FROM text_lines"

RAW_CAMPAIGNS = "SELECT * FROM campaigns"
