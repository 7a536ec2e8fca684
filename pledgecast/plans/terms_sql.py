"""DuckDB SQL equivalents of the term queries."""

from pledgecast.plans.common_sql import WITH_CLEAN, term_counts, terms, vocabulary

_TFIDF_SCORES = f"""(
    SELECT doc, project_id, term, n * idf AS tfidf
    FROM {term_counts("clean")} JOIN {vocabulary("clean")} USING (term) WHERE idf > 0)"""


def _coverage_query(min_df: int) -> str:
    return f"""(
    WITH known AS MATERIALIZED {vocabulary("training", min_df)}
    SELECT {min_df} AS min_df, (SELECT count(*)::INT FROM known) AS n_terms,
           count(*) AS n_occurrences, count(term_index) AS n_known,
           (SELECT count(*) FROM test) - count(DISTINCT doc) FILTER (term_index IS NOT NULL)
               AS n_rows_uncovered,
           n_known / nullif(n_occurrences, 0) AS coverage
    FROM {terms("test")} LEFT JOIN known USING (term))"""


TOKENS = f"""{WITH_CLEAN}
SELECT project_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token
FROM (SELECT project_id, regexp_extract_all(text, '[a-z0-9_]+') AS tokens FROM clean)"""

TERMS = f"""{WITH_CLEAN}
SELECT project_id, (row_number() OVER (PARTITION BY doc ORDER BY token_no) - 1)::INT AS term_no,
       term
FROM {terms("clean")}"""

VOCABULARY = f"{WITH_CLEAN} SELECT term, term_index, occurrences, n_docs FROM {vocabulary('clean')}"

LIVE_TERM_COUNTS = f"""{WITH_CLEAN}
SELECT project_id, term, term_index, n AS occurrences
FROM {term_counts("live")} JOIN {vocabulary("clean")} USING (term)"""

IDF = f"{WITH_CLEAN} SELECT term, n_docs, idf FROM {vocabulary('clean')}"

TFIDF = f"{WITH_CLEAN} SELECT project_id, term, tfidf FROM {_TFIDF_SCORES}"

TOP_TERMS_PER_CAMPAIGN = f"""{WITH_CLEAN}
SELECT project_id,
       row_number() OVER (PARTITION BY doc ORDER BY round(tfidf, 9) DESC, term)::INT AS place,
       term, tfidf
FROM {_TFIDF_SCORES} QUALIFY place <= 5"""

TOP_TERMS_PER_CREATOR = f"""{WITH_CLEAN}
SELECT creator_id,
       row_number() OVER (PARTITION BY creator_id ORDER BY sum(n) DESC, term)::INT AS place,
       term, sum(n)::BIGINT AS occurrences, count(*) AS n_rows
FROM {term_counts("clean")} JOIN clean USING (doc) GROUP BY creator_id, term QUALIFY place <= 5"""

TERM_SUCCESS_RATES = f"""{WITH_CLEAN}
SELECT term, count(*) AS n_rows, sum(final_status)::BIGINT AS n_succeeded,
       avg(final_status) AS success_rate,
       avg(final_status) / (SELECT nullif(avg(final_status), 0) FROM clean) AS lift
FROM {term_counts("clean")} JOIN clean USING (doc) GROUP BY term HAVING count(*) >= 55"""

VOCABULARY_BY_LANGUAGE = r"""
SELECT lang, term,
       (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
       count(*) AS occurrences, count(DISTINCT doc_id) AS n_docs
FROM (SELECT lang, doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}_]+')) AS term
      FROM documents)
GROUP BY lang, term QUALIFY term_index < 262144"""

VOCABULARY_COVERAGE = (
    f"{WITH_CLEAN} {' UNION ALL '.join(map(_coverage_query, (1, 55, 75, 95)))}"
)
