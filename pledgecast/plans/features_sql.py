"""DuckDB reference SQL for the feature queries."""

from pledgecast.plans.common_sql import (
    WITH_CLEAN,
    category_index,
    unpivot,
    try_cast_int,
    term_counts,
    vocabulary,
)
from pledgecast.schema import (
    CATEGORY_FEATURES,
    INTEGER_COLUMNS,
    LABEL,
    NUMERIC_FEATURES,
)


def _feature_entry_ctes(fit_table: str, transform_table: str) -> str:
    """Build the CTEs for the feature vectors' ``layout`` and non-zero ``entries``."""
    return f"""{WITH_CLEAN},
layout AS MATERIALIZED (
    SELECT feature, scale, (row_number() OVER (ORDER BY part, number) - 1)::INT AS feature_index,
           count(*) OVER ()::INT AS n_features
    FROM (SELECT 'term:' || term AS feature, idf AS scale, 1 AS part, term_index AS number
          FROM {vocabulary(fit_table)}
          UNION ALL VALUES ('days_campaign', 1, 2, 0), ('hours_prepa', 1, 2, 1), ('goal', 1, 2, 2)
          UNION ALL SELECT rtrim(column_name, '2') || ':' || category, 1,
                           CASE column_name WHEN 'country2' THEN 3 ELSE 4 END, category_index
          FROM {category_index(fit_table)})),
entries AS (
    SELECT project_id, feature_index, feature, amount * scale AS feature_value, n_features
    FROM (SELECT project_id, 'term:' || term AS feature, n::DOUBLE AS amount
          FROM {term_counts(transform_table)}
          UNION ALL SELECT project_id, column_name, column_value
          FROM {unpivot(transform_table, NUMERIC_FEATURES, "{}::DOUBLE")}
          UNION ALL SELECT project_id, 'country:' || country2, 1 FROM {transform_table}
          UNION ALL SELECT project_id, 'currency:' || currency2, 1 FROM {transform_table})
    JOIN layout USING (feature) WHERE amount * scale <> 0)"""


def _one_hot_query(prefix: str) -> str:
    return f"""(
    SELECT project_id,
           coalesce(list_position(codes, {prefix}2) - 1, len(codes))::INT AS {prefix}_indexed,
           array_to_string(list_transform(codes, lambda code: (code = {prefix}2)::INT), '')
               AS {prefix}_onehot
    FROM (SELECT *, (SELECT list(category ORDER BY category_index) FROM known
                     WHERE column_name = '{prefix}2') AS codes
          FROM live))"""


CATEGORY_INDEX = f"{WITH_CLEAN} SELECT * FROM {category_index('clean')}"

ONE_HOT = f"""{WITH_CLEAN}, known AS {category_index("clean")}
SELECT * FROM {_one_hot_query("country")} JOIN {_one_hot_query("currency")} USING (project_id)"""

FEATURE_ENTRIES = f"{_feature_entry_ctes('clean', 'clean')} SELECT * FROM entries"

SPLIT = f"{WITH_CLEAN} SELECT project_id, final_status, subset, fold FROM clean"

TEST_FEATURE_ENTRIES = (
    f"{_feature_entry_ctes('training', 'test')} SELECT * FROM entries"
)

FEATURE_STATISTICS = f"""{_feature_entry_ctes("training", "training")},
spread AS (
    SELECT feature, feature_index, feature_value, (SELECT count(*) FROM training) AS n,
           coalesce(sum(feature_value) OVER (PARTITION BY feature), 0)
               / (SELECT count(*) FROM training) AS mean
    FROM layout LEFT JOIN entries USING (feature, feature_index))
SELECT feature, feature_index, count(feature_value) AS n_nonzero, any_value(mean) AS mean_value,
       sqrt((coalesce(sum((feature_value - mean) ** 2), 0) + (n - n_nonzero) * mean_value ** 2)
            / greatest(n - 1, 1)) AS stddev_value,
       least(min(feature_value), CASE WHEN n_nonzero < n THEN 0 END) AS min_value,
       greatest(max(feature_value), CASE WHEN n_nonzero < n THEN 0 END) AS max_value
FROM spread GROUP BY feature, feature_index, n"""

UNSEEN_VALUES = f"""{WITH_CLEAN}
SELECT 'term' AS kind, term AS unseen_value, count(*) AS n_rows
FROM {term_counts("live")} ANTI JOIN {vocabulary("clean")} USING (term) GROUP BY term
UNION ALL
SELECT column_name, category, n_rows
FROM {category_index("live")} ANTI JOIN {category_index("clean")} USING (column_name, category)"""

_LOG2_BUCKET = "(sign(trunc({})) * length(bin(abs(trunc({}))::BIGINT)))::VARCHAR"

FEATURE_DRIFT = f"""{WITH_CLEAN},
compared AS (
    SELECT true AS past, days_campaign, hours_prepa, goal, country2, currency2 FROM training
    UNION ALL SELECT false, days_campaign, hours_prepa, goal, country2, currency2 FROM live),
bands AS (
    SELECT column_name AS feature, count(*) FILTER (past) AS earlier,
           count(*) FILTER (NOT past) AS later
    FROM (FROM {unpivot("compared", NUMERIC_FEATURES, _LOG2_BUCKET)}
          UNION ALL FROM {unpivot("compared", CATEGORY_FEATURES)})
    GROUP BY column_name, column_value)
SELECT feature, sum(earlier)::BIGINT AS n_past, sum(later)::BIGINT AS n_present,
       coalesce(sum(later) FILTER (earlier = 0), 0)::BIGINT AS n_unprecedented,
       1 - sum(least(earlier / (SELECT count(*) FROM training),
                     later / (SELECT count(*) FROM live))) AS drift
FROM bands GROUP BY feature"""

TRACK_RECORDS = f"""{WITH_CLEAN},
history AS MATERIALIZED (
    SELECT creator_id AS creator, project_id AS other, final_status,
           {try_cast_int("state_changed_at")} AS changed_at FROM clean),
launches AS MATERIALIZED (
    SELECT origin, doc, project_id, creator_id, {try_cast_int("launched_at")} AS launched_at
    FROM (SELECT 'past' AS origin, * FROM clean
          UNION ALL BY NAME SELECT 'live' AS origin, * FROM live)),
counted AS (
    SELECT origin, doc, project_id, creator_id, launched_at,
           creator_id IS NOT NULL AND launched_at IS NOT NULL AS known,
           count(DISTINCT other) AS n, count(DISTINCT other) FILTER (final_status = 1) AS wins
    FROM launches LEFT JOIN history
        ON creator = creator_id AND other <> project_id AND changed_at < launched_at
    GROUP BY ALL)
SELECT origin, project_id, creator_id, launched_at, CASE WHEN known THEN n END AS n_earlier,
       CASE WHEN known THEN wins END AS n_succeeded, wins / nullif(n, 0) AS success_rate
FROM counted"""

_LEAKAGE_CHECK_COLUMNS = tuple(name for name in INTEGER_COLUMNS if name != LABEL)

LEAKAGE = f"""
WITH stacked AS MATERIALIZED (
    SELECT * FROM (SELECT column_name, {try_cast_int("column_value")} AS x, {try_cast_int(LABEL)} AS y
                   FROM {unpivot("campaigns", _LEAKAGE_CHECK_COLUMNS)})
    WHERE y IN (0, 1) AND x IS NOT NULL),
ranked AS (
    SELECT *, (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
           abs(sum(y) OVER up_to * sum(1 - y) OVER whole
               - sum(1 - y) OVER up_to * sum(y) OVER whole) AS gap
    FROM stacked
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x))
SELECT column_name, count(x) AS n_values, count(x) FILTER (y = 1) AS n_positive,
       (sum(mid_rank * y) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * (n_values - n_positive), 0) AS auc,
       max(gap) / nullif(n_positive * (n_values - n_positive), 0) AS max_gap,
       CASE WHEN auc IS NOT NULL THEN first(x ORDER BY gap DESC, x) END AS best_cut
FROM (SELECT unnest({list(_LEAKAGE_CHECK_COLUMNS)}) AS column_name) LEFT JOIN ranked USING (column_name)
GROUP BY column_name"""
