"""Shared DuckDB SQL fragments. Functions return expressions or subqueries."""

from pledgecast.functions.text import ENGLISH_STOP_WORDS
from pledgecast.schema import EXPORT_COLUMNS

PLAIN_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]*) *'"
CLEAN_SELECT_LIST = (
    "name, description, goal, keywords, final_status, country2, currency2, days_campaign, "
    "hours_prepa, text"
)
_STOP_WORDS = ", ".join(f"'{word}'" for word in ENGLISH_STOP_WORDS)


def try_cast_int(column: str) -> str:
    """Cast a string to a 32-bit integer, truncating decimals. Invalid values become NULL."""
    integer_part = (
        f"regexp_replace(split_part(trim({column}, ' '), '.', 1), '^[+-]?$', '0')"
    )
    is_number = f"regexp_full_match({column}, {PLAIN_NUMBER_PATTERN})"
    return f"(CASE WHEN {is_number} THEN try_cast({integer_part} AS INT) END)"


def utc_time(epoch: str) -> str:
    """Convert epoch seconds to a UTC timestamp."""
    return f"make_timestamp({epoch}::BIGINT * 1000000)"


def unpivot(
    table: str, columns: tuple[str, ...], expression: str = "{}::VARCHAR"
) -> str:
    """Unpivot ``columns`` into (column_name, column_value) rows, keeping all original columns."""
    selects = [
        f"SELECT *, '{name}' AS column_name, {expression.replace('{}', name)} AS column_value "
        f"FROM {table}"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


_LAUNCH_DATE = f"{utc_time(try_cast_int('launched_at'))}::DATE"
DAYS = (
    f"date_diff('day', {_LAUNCH_DATE}, {utc_time(try_cast_int('deadline'))}::DATE)::INT"
)
_SECONDS = f"({try_cast_int('launched_at')}::BIGINT - {try_cast_int('created_at')})"
HOURS = f"(sign({_SECONDS}) * ((abs({_SECONDS}) * 10 + 18) // 36) / 1000)"
LAUNCH_MONTH = f"date_trunc('month', {_LAUNCH_DATE})::DATE"
COUNTRY = "(CASE WHEN country = 'False' THEN currency ELSE country END)"
CURRENCY = "(CASE WHEN length(currency) = 3 THEN currency END)"
TEXT = "lower(name || ' ' || description || ' ' || keywords)"


def prepare_rows(raw_table: str) -> str:
    """Select all raw rows, normalizing the text and goal columns and adding derived columns."""
    return f"""(
    SELECT * REPLACE (lower(name) AS name, lower(description) AS description,
                      lower(keywords) AS keywords, coalesce({try_cast_int("goal")}, -1) AS goal),
           coalesce({COUNTRY}, 'unknown') AS country2, coalesce({CURRENCY}, 'unknown') AS currency2,
           coalesce({DAYS}, -1) AS days_campaign, coalesce({HOURS}, -1) AS hours_prepa,
           coalesce({TEXT}, 'unknown') AS text
    FROM {raw_table})"""


def clean_rows(raw_table: str) -> str:
    """Filter the output of ``prepare_rows`` to rows with a valid label."""
    labelled = f"SELECT * REPLACE ({try_cast_int('final_status')} AS final_status) FROM {prepare_rows(raw_table)}"
    return f"(SELECT * FROM ({labelled}) WHERE final_status IN (0, 1))"


def latest_snapshots(snapshots: str) -> str:
    """Deduplicate snapshots, keeping the latest for each campaign."""
    return f"""(
    SELECT * FROM {snapshots} QUALIFY row_number() OVER (
        PARTITION BY project_id ORDER BY observed_at DESC NULLS LAST, snapshot_id DESC) = 1)"""


def _hash_bucket(seed: int) -> str:
    return f"('0x' || substr(md5('{seed}:' || project_id), 1, 8))::BIGINT % 100"


def terms(documents: str) -> str:
    """Tokenize documents into one row per token with its ``token_no``, removing stop words."""
    return f"""(
    SELECT * FROM (
        SELECT doc, project_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS token_no
        FROM (SELECT *, regexp_extract_all(text, '[a-z0-9_]+') AS tokens FROM {documents}))
    WHERE term NOT IN ({_STOP_WORDS}))"""


def term_counts(documents: str) -> str:
    """Count the occurrences of each term in each document."""
    return f"(SELECT doc, project_id, term, count(*) AS n FROM {terms(documents)} GROUP BY ALL)"


def term_weights(documents: str) -> str:
    """Compute each term's total count, document frequency and inverse document frequency."""
    return f"""(
    SELECT term, sum(n)::BIGINT AS occurrences, count(*) AS n_docs,
           ln(((SELECT count(*) FROM {documents}) + 1) / (count(*) + 1)) AS idf
    FROM {term_counts(documents)} GROUP BY term)"""


def vocabulary(documents: str, min_df: int = 1) -> str:
    """Select the vocabulary terms with their ``term_weights``, indexed by frequency."""
    return f"""(
    SELECT *, (row_number() OVER (ORDER BY occurrences DESC, term) - 1)::INT AS term_index
    FROM {term_weights(documents)} WHERE n_docs >= {min_df} QUALIFY term_index < 262144)"""


def category_index(table: str) -> str:
    """Index countries and currencies by descending frequency."""
    return f"""(
    SELECT column_name, column_value AS category,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) - 1
           )::INT AS category_index, count(*) AS n_rows
    FROM {unpivot(table, ("country2", "currency2"))} GROUP BY column_name, column_value)"""


# CTEs for the cleaned tables. ``doc`` distinguishes rows with the same project id.
WITH_CLEAN = f"""
WITH clean AS MATERIALIZED (
    SELECT *, row_number() OVER () AS doc,
           CASE WHEN {_hash_bucket(42)} < 90 THEN 'train' ELSE 'test' END AS subset,
           CASE WHEN {_hash_bucket(42)} >= 90 THEN NULL
                WHEN {_hash_bucket(43)} < 70 THEN 'fit' ELSE 'validation' END AS fold
    FROM {clean_rows("campaigns")}),
training AS (SELECT * FROM clean WHERE subset = 'train'),
test AS (SELECT * FROM clean WHERE subset = 'test'),
live AS (SELECT *, project_id AS doc FROM {prepare_rows("live_campaigns")})"""

# Archived CSV lines, excluding headers and blanks, split into fields using the line dialect.
SPLIT_LINES = r"""(
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"?[^,]*|[^,]*),', 1) AS fields
    FROM campaign_csv_lines WHERE line_no <> 1 AND trim(line, ' ') <> '')"""

NAMED_FIELDS = ", ".join(
    f"nullif(unquoted[{position}], '') AS {name}"
    for position, name in enumerate(EXPORT_COLUMNS, 1)
)

CSV_RECORDS = rf"""(
    SELECT file_id, {NAMED_FIELDS} FROM (
        SELECT file_id, list_transform(fields, lambda f: CASE
            WHEN regexp_full_match(f, '"(?:[^"\\]|\\.)*"?')
            THEN regexp_replace(regexp_extract(f, '^"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g')
            ELSE f END) AS unquoted
        FROM {SPLIT_LINES} WHERE regexp_matches(line, '[^\x00-\x20]')))"""
