"""DuckDB reference SQL for the baseline queries."""

from pledgecast.plans.common_sql import WITH_CLEAN

_WITH_PREDICTIONS = f"""{WITH_CLEAN},
predictions AS (
    SELECT 'majority' AS baseline, subset, final_status,
           (SELECT coalesce(2 * sum(final_status) > count(*), false) FROM training)::INT
               AS prediction
    FROM clean
    UNION ALL
    SELECT 'country_rate', subset, final_status, (country2 IN (
        SELECT country2 FROM training GROUP BY country2
        HAVING 10 * sum(final_status) > 3 * count(*)))::INT
    FROM clean)"""

BASELINE_CONFUSION = f"""{_WITH_PREDICTIONS}
SELECT baseline, final_status, prediction, count(*) AS n_rows
FROM predictions WHERE subset = 'test' GROUP BY ALL"""

BASELINE_ACCURACY = f"""{_WITH_PREDICTIONS}
SELECT baseline, subset, count(*) AS n_rows,
       count(*) FILTER (prediction = final_status) AS n_correct,
       n_correct / n_rows AS accuracy, 1 - accuracy AS error_rate
FROM predictions GROUP BY baseline, subset"""
