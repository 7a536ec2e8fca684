"""DuckDB SQL equivalents of the streaming tables after all input has been processed."""

from pledgecast.plans import common_sql as sql
from pledgecast.plans.words_sql import LOWERCASE_WORD_COUNTS

WORD_COUNTS = f"SELECT word, occurrences FROM ({LOWERCASE_WORD_COUNTS})"

TERM_WEIGHTS = f"{sql.WITH_CLEAN} SELECT * FROM {sql.term_weights('clean')}"

LATEST_CAMPAIGNS = f"""
SELECT project_id, snapshot_id, creator_id, {sql.CLEAN_SELECT_LIST}
FROM (SELECT * REPLACE (CASE WHEN label IN (0, 1) THEN label END AS final_status)
      FROM (SELECT *, {sql.try_cast_int("final_status")} AS label
            FROM {sql.prepare_rows(sql.latest_snapshots("campaign_feed"))}))"""

OUTCOMES_BY_COUNTRY = f"""
SELECT country2, final_status, count(*) AS n_campaigns
FROM {sql.latest_snapshots(sql.clean_rows("campaign_feed"))} GROUP BY ALL"""

DAILY_DEFECTS = f"""
SELECT make_timestamp(epoch_us(observed_at))::DATE AS observed_day, count(*) AS n_snapshots,
       count(*) FILTER (epoch_us(received_at) - epoch_us(observed_at) > 3600000000) AS n_late,
       count(*) FILTER (country = 'False') AS n_shifted,
       count(*) - count({sql.CURRENCY}) AS n_bad_currency,
       count(*) - count({sql.try_cast_int("goal")}) AS n_bad_goal,
       count(*) - count({sql.TEXT}) AS n_no_text
FROM (SELECT DISTINCT * FROM campaign_feed) GROUP BY ALL"""
