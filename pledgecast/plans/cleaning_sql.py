"""DuckDB reference SQL for the cleaning queries."""

from pledgecast.plans import common_sql as sql
from pledgecast.plans.common_sql import CLEAN_SELECT_LIST, WITH_CLEAN, try_cast_int
from pledgecast.schema import INTEGER_COLUMNS


def _to_new_york_time(column: str) -> str:
    return f"timezone('America/New_York', to_timestamp({try_cast_int(column)}))"


def build_audit_query(raw_table: str) -> str:
    """Build the cleaning audit query for a raw table."""
    return f"""
UNPIVOT (
    SELECT count(*) AS read, count(*) FILTER (NOT valid) AS label_dropped,
           count(*) FILTER (valid) AS kept,
           count(*) FILTER (valid AND country = 'False') AS country_repaired,
           count(*) FILTER (valid AND length(currency) <> 3) AS currency_rejected,
           count(*) FILTER (valid AND {try_cast_int("goal")} IS NULL) AS goal_filled,
           count(*) FILTER (valid AND {sql.DAYS} IS NULL) AS days_filled,
           count(*) FILTER (valid AND {sql.HOURS} IS NULL) AS hours_filled,
           count(*) FILTER (valid AND {sql.COUNTRY} IS NULL) AS country_filled,
           count(*) FILTER (valid AND {sql.CURRENCY} IS NULL) AS currency_filled,
           count(*) FILTER (valid AND {sql.TEXT} IS NULL) AS text_filled
    FROM (SELECT *, coalesce({try_cast_int("final_status")} IN (0, 1), false) AS valid FROM {raw_table})
) ON COLUMNS(*) INTO NAME measure VALUE n_rows"""


CLEAN_CAMPAIGNS = (
    f"{WITH_CLEAN} SELECT project_id, creator_id, {CLEAN_SELECT_LIST} FROM clean"
)

CLEAN_LIVE_CAMPAIGNS = f"""{WITH_CLEAN}
SELECT project_id, creator_id, name, description, goal, keywords, country2, currency2,
       days_campaign, hours_prepa, text
FROM live"""

INTEGERS = f"""
SELECT project_id, {", ".join(f"{try_cast_int(name)} AS {name}" for name in INTEGER_COLUMNS)}
FROM campaigns"""

CAST_LOSSES = rf"""
SELECT column_name, count(*) FILTER (column_value IS NULL) AS n_null,
       count(number) FILTER (NOT fractional) AS n_exact, count(number) FILTER (fractional) AS n_cut,
       count(*) FILTER (numeric AND number IS NULL) AS n_overflow,
       count(*) FILTER (NOT numeric) AS n_junk
FROM (SELECT *, {try_cast_int("column_value")} AS number,
             regexp_full_match(column_value, {sql.PLAIN_NUMBER_PATTERN}) AS numeric,
             regexp_matches(column_value, '\..*[1-9]') AS fractional
      FROM {sql.unpivot("campaigns", INTEGER_COLUMNS)})
GROUP BY column_name"""

CODE_REPAIRS = f"""
SELECT project_id, country, currency, {sql.COUNTRY} AS country2, {sql.CURRENCY} AS currency2
FROM campaigns WHERE country2 IS DISTINCT FROM country OR currency2 IS DISTINCT FROM currency"""

DURATIONS = f"""
SELECT project_id, strftime({_to_new_york_time("launched_at")}, '%Y-%m-%d %H:%M:%S') AS launched_local,
       strftime({_to_new_york_time("deadline")}, '%Y-%m-%d %H:%M:%S') AS deadline_local,
       (deadline_local::DATE - launched_local::DATE)::INT AS days_local,
       {sql.DAYS} AS days_utc, {sql.HOURS} AS hours_prepa
FROM campaigns"""

INVALID_LABELS = f"""
SELECT project_id, final_status AS raw_status,
       CASE WHEN final_status IS NULL THEN 'missing' WHEN label IS NULL THEN 'unreadable'
            ELSE 'other_number' END AS reason,
       country IS NOT DISTINCT FROM 'False' AS shifted
FROM (SELECT *, {try_cast_int("final_status")} AS label FROM campaigns)
WHERE label IS NULL OR label NOT IN (0, 1)"""

CLEANING_AUDIT = build_audit_query("campaigns")

MERGED_CAMPAIGNS = f"""{WITH_CLEAN}, winners AS {sql.latest_snapshots(sql.clean_rows("campaign_feed"))}
SELECT project_id, creator_id, {CLEAN_SELECT_LIST}, snapshot_id FROM winners
UNION ALL
SELECT project_id, creator_id, {CLEAN_SELECT_LIST}, NULL
FROM clean ANTI JOIN winners USING (project_id)"""
