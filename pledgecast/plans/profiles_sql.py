"""DuckDB SQL equivalents of the profiling and outcome queries."""

from pledgecast.plans.common_sql import LAUNCH_MONTH, WITH_CLEAN, unpivot, try_cast_int
from pledgecast.schema import NUMERIC_FEATURES, RAW_COLUMNS

_STATISTICS = """
count(column_value) AS n_values, avg(column_value) AS mean_value,
stddev_samp(column_value) AS stddev_value, min(column_value) AS min_value,
max(column_value) AS max_value"""
_SUCCESSES = (
    "sum(final_status)::BIGINT AS n_succeeded, avg(final_status) AS success_rate"
)

NUMERIC_SUMMARY = f"""
SELECT column_name, {_STATISTICS}
FROM {unpivot("campaigns", ("goal", "backers_count", "final_status"), try_cast_int("{}"))}
GROUP BY column_name"""

COUNTRY_COUNTS = "SELECT country, count(*) AS n_rows FROM campaigns GROUP BY country"

TOP_VALUES = f"""
SELECT column_name, row_number() OVER (
           PARTITION BY column_name ORDER BY count(*) DESC, column_value NULLS LAST)::INT AS place,
       column_value, count(*) AS n_rows
FROM (FROM {unpivot("campaigns", ("disable_communication", "country", "currency"))} UNION ALL
      FROM {unpivot("campaigns", ("state_changed_at", "backers_count"), try_cast_int("{}") + "::VARCHAR")})
GROUP BY column_name, column_value QUALIFY place <= 100"""

CLASS_BALANCE = f"""
SELECT final_status, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share,
       coalesce(final_status IN (0, 1), false) AS is_valid
FROM (SELECT {try_cast_int("final_status")} AS final_status FROM campaigns) GROUP BY final_status"""

CODE_PAIRS = """
SELECT row_number() OVER (
           ORDER BY count(*) DESC, country NULLS LAST, currency NULLS LAST)::INT AS place,
       country, currency, count(*) AS n_rows
FROM campaigns GROUP BY country, currency QUALIFY place <= 50"""

SHIFTED_CURRENCY_COUNTS = """
SELECT currency, count(*) AS n_rows FROM campaigns WHERE country = 'False' GROUP BY currency"""

SHIFTED_CURRENCIES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, currency NULLS LAST)::INT AS place,
       currency, count(*) AS n_rows
FROM campaigns WHERE country = 'False' GROUP BY currency QUALIFY place <= 50"""

CLEAN_CODE_PAIRS = f"{WITH_CLEAN} SELECT DISTINCT country2, currency2 FROM clean"

DISTINCT_DEADLINES = (
    f"SELECT DISTINCT {try_cast_int('deadline')} AS deadline FROM campaigns"
)

COMPLETENESS = f"""
SELECT column_name, count(*) AS n_rows, count(*) - count(column_value) AS n_null,
       count(*) FILTER (trim(column_value, ' ') = '') AS n_blank,
       count(DISTINCT column_value) AS n_distinct, max(length(column_value))::INT AS max_length
FROM {unpivot("campaigns", RAW_COLUMNS)} GROUP BY column_name"""

PREVIEW = f"""
SELECT row_number() OVER (
           ORDER BY project_id, goal NULLS LAST, final_status NULLS LAST)::INT AS place, *
FROM (SELECT project_id, {try_cast_int("goal")} AS goal, {try_cast_int("final_status")} AS final_status
      FROM campaigns)
QUALIFY place <= 30"""

OUTCOMES_BY_COUNTRY = f"""{WITH_CLEAN}
SELECT country2, final_status, count(*) AS n_rows FROM clean GROUP BY ALL"""

OUTCOMES_BY_CREATOR = f"""{WITH_CLEAN}
SELECT creator_id, count(*) AS n_rows, count(DISTINCT project_id) AS n_projects,
       count(DISTINCT country2) AS n_countries, {_SUCCESSES}
FROM clean GROUP BY creator_id"""

OUTCOMES_BY_LAUNCH_MONTH = f"""{WITH_CLEAN}
SELECT {LAUNCH_MONTH} AS launch_month, count(*) AS n_rows, {_SUCCESSES} FROM clean GROUP BY ALL"""

FEATURES_BY_OUTCOME = f"""{WITH_CLEAN}
SELECT currency2, final_status, column_name AS feature,
       count(*) - count(column_value) AS n_missing, {_STATISTICS}
FROM {unpivot("clean", NUMERIC_FEATURES, "nullif({}, -1)::DOUBLE")} GROUP BY ALL"""
