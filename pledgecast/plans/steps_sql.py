"""DuckDB SQL equivalents of the individual cleaning steps."""

from pledgecast.plans.common_sql import (
    COUNTRY,
    CURRENCY,
    DAYS,
    HOURS,
    TEXT,
    clean_rows,
    try_cast_int,
    prepare_rows,
    utc_time,
)

_FORMATTED_TIMES = ", ".join(
    f"strftime({utc_time(try_cast_int(name))}, '%Y-%m-%d %H:%M:%S') AS {name}"
    for name in ("created_at", "launched_at", "deadline", "state_changed_at")
)

RAW_NUMBERS = "SELECT project_id, goal, backers_count, final_status FROM campaigns"

USABLE_COLUMNS = """
SELECT * EXCLUDE (disable_communication, backers_count, state_changed_at) FROM campaigns"""

DERIVED_COLUMNS = f"""
SELECT project_id, {DAYS} AS days_campaign, {HOURS} AS hours_prepa, {try_cast_int("goal")} AS goal,
       {COUNTRY} AS country2, {CURRENCY} AS currency2, {TEXT} AS text
FROM campaigns"""

SHIFTED_ROWS = "SELECT * FROM campaigns WHERE country = 'False'"

VALID_LABELS = f"SELECT project_id, final_status FROM {clean_rows('campaigns')}"

FILLED_NUMBERS = f"SELECT project_id, days_campaign, hours_prepa, goal FROM {prepare_rows('campaigns')}"

FILLED_TEXTS = (
    f"SELECT project_id, country2, currency2, text FROM {prepare_rows('campaigns')}"
)

LOWER_CASE_TEXTS = (
    f"SELECT project_id, name, description, keywords FROM {prepare_rows('campaigns')}"
)

JOINED_TEXTS = f"SELECT project_id, {TEXT} AS text FROM campaigns"

UTC_TIMES = f"SELECT project_id, {_FORMATTED_TIMES} FROM campaigns"

CAMPAIGN_DAYS = f"""
SELECT project_id, {try_cast_int("launched_at")} AS launched_at, {try_cast_int("deadline")} AS deadline,
       {DAYS} AS days_campaign
FROM campaigns"""

PREPARATION_HOURS = f"""
SELECT project_id, {try_cast_int("created_at")} AS created_at, {try_cast_int("launched_at")} AS launched_at,
       {HOURS} AS hours_prepa
FROM campaigns"""

REPAIRED_COUNTRIES = (
    f"SELECT project_id, country, currency, {COUNTRY} AS country2 FROM campaigns"
)

REPAIRED_CURRENCIES = (
    f"SELECT project_id, currency, {CURRENCY} AS currency2 FROM campaigns"
)
