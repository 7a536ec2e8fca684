"""Test every query that has a SQL equivalent against its reference SQL in DuckDB."""

from itertools import product

import pytest

from pledgecast.plans import (
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    profiles,
    profiles_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    terms,
    terms_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql, working_ahead

STATEMENTS = {
    ingest.csv_scan: ingest_sql.LINE_RECORDS,
    ingest.csv_scan_standard: ingest_sql.STANDARD_RECORDS,
    ingest.csv_dialect_audit: ingest_sql.DIALECT_AUDIT,
    ingest.csv_malformed_lines: ingest_sql.MALFORMED_LINES,
    ingest.table_profile: ingest_sql.TABLE_PROFILE,
    ingest.csv_file_schemas: ingest_sql.FILE_SCHEMAS,
    ingest.preprocess_job: ingest_sql.CLEAN_RECORDS,
    ingest.text_scan: ingest_sql.TEXT_LINES,
    ingest.parquet_scan: ingest_sql.RAW_CAMPAIGNS,
    ingest.parquet_sink: ingest_sql.LINE_RECORDS,
    cleaning.clean_campaigns: cleaning_sql.CLEAN_CAMPAIGNS,
    cleaning.clean_live_campaigns: cleaning_sql.CLEAN_LIVE_CAMPAIGNS,
    cleaning.cast_integers: cleaning_sql.INTEGERS,
    cleaning.cast_loss_report: cleaning_sql.CAST_LOSSES,
    cleaning.repair_country_currency: cleaning_sql.CODE_REPAIRS,
    cleaning.campaign_durations: cleaning_sql.DURATIONS,
    cleaning.invalid_label_quarantine: cleaning_sql.INVALID_LABELS,
    cleaning.cleaning_audit: cleaning_sql.CLEANING_AUDIT,
    cleaning.merge_campaign_updates: cleaning_sql.MERGED_CAMPAIGNS,
    steps.select_columns: steps_sql.RAW_NUMBERS,
    steps.drop_columns: steps_sql.USABLE_COLUMNS,
    steps.derive_columns: steps_sql.DERIVED_COLUMNS,
    steps.filter_equals: steps_sql.SHIFTED_ROWS,
    steps.filter_valid_labels: steps_sql.VALID_LABELS,
    steps.fill_numeric: steps_sql.FILLED_NUMBERS,
    steps.fill_strings: steps_sql.FILLED_TEXTS,
    steps.lowercase_text: steps_sql.LOWER_CASE_TEXTS,
    steps.concat_text: steps_sql.JOINED_TEXTS,
    steps.epoch_to_datetime: steps_sql.UTC_TIMES,
    steps.campaign_days: steps_sql.CAMPAIGN_DAYS,
    steps.preparation_hours: steps_sql.PREPARATION_HOURS,
    steps.repair_country: steps_sql.REPAIRED_COUNTRIES,
    steps.repair_currency: steps_sql.REPAIRED_CURRENCIES,
    profiles.describe_numeric: profiles_sql.NUMERIC_SUMMARY,
    profiles.value_counts: profiles_sql.COUNTRY_COUNTS,
    profiles.top_values: profiles_sql.TOP_VALUES,
    profiles.class_balance: profiles_sql.CLASS_BALANCE,
    profiles.pair_counts: profiles_sql.CODE_PAIRS,
    profiles.filtered_counts: profiles_sql.SHIFTED_CURRENCY_COUNTS,
    profiles.shifted_row_counts: profiles_sql.SHIFTED_CURRENCIES,
    profiles.distinct_values: profiles_sql.CLEAN_CODE_PAIRS,
    profiles.distinct_deadlines: profiles_sql.DISTINCT_DEADLINES,
    profiles.column_completeness: profiles_sql.COMPLETENESS,
    profiles.preview_rows: profiles_sql.PREVIEW,
    profiles.outcomes_by_country: profiles_sql.OUTCOMES_BY_COUNTRY,
    profiles.outcomes_by_creator: profiles_sql.OUTCOMES_BY_CREATOR,
    profiles.outcomes_by_launch_month: profiles_sql.OUTCOMES_BY_LAUNCH_MONTH,
    profiles.describe_by_outcome: profiles_sql.FEATURES_BY_OUTCOME,
    words.split_words: words_sql.WORDS_PER_LINE,
    words.explode_words: words_sql.WORD_POSITIONS,
    words.word_count: words_sql.WORD_COUNTS,
    words.word_count_trimmed: words_sql.TRIMMED_WORD_COUNTS,
    words.word_count_casefold: words_sql.LOWERCASE_WORD_COUNTS,
    words.top_words: words_sql.TOP_WORDS,
    words.top_words_per_file: words_sql.TOP_WORDS_PER_FILE,
    words.word_count_job: words_sql.WORD_REPORT,
    terms.tokenize: terms_sql.TOKENS,
    terms.remove_stop_words: terms_sql.TERMS,
    terms.fit_vocabulary: terms_sql.VOCABULARY,
    terms.term_counts: terms_sql.LIVE_TERM_COUNTS,
    terms.fit_idf: terms_sql.IDF,
    terms.tfidf: terms_sql.TFIDF,
    terms.top_terms_per_campaign: terms_sql.TOP_TERMS_PER_CAMPAIGN,
    terms.top_terms_per_creator: terms_sql.TOP_TERMS_PER_CREATOR,
    terms.term_success_rates: terms_sql.TERM_SUCCESS_RATES,
    terms.vocabulary_by_language: terms_sql.VOCABULARY_BY_LANGUAGE,
    terms.vocabulary_coverage: terms_sql.VOCABULARY_COVERAGE,
    features.index_categories: features_sql.CATEGORY_INDEX,
    features.one_hot: features_sql.ONE_HOT,
    features.assemble_features: features_sql.FEATURE_ENTRIES,
    features.train_test_split: features_sql.SPLIT,
    features.replay_features: features_sql.TEST_FEATURE_ENTRIES,
    features.feature_statistics: features_sql.FEATURE_STATISTICS,
    features.unseen_values: features_sql.UNSEEN_VALUES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.creator_track_record: features_sql.TRACK_RECORDS,
    features.leakage_screen: features_sql.LEAKAGE,
    evaluation.baseline_confusion_matrix: evaluation_sql.BASELINE_CONFUSION,
    evaluation.baseline_accuracy: evaluation_sql.BASELINE_ACCURACY,
    streams.stream_preprocess_csv: ingest_sql.CLEAN_RECORDS,
    streams.stream_word_count: streams_sql.WORD_COUNTS,
    streams.stream_term_weights: streams_sql.TERM_WEIGHTS,
    streams.stream_latest_campaigns: streams_sql.LATEST_CAMPAIGNS,
    streams.stream_outcomes_by_country: streams_sql.OUTCOMES_BY_COUNTRY,
    streams.stream_daily_defects: streams_sql.DAILY_DEFECTS,
}


@pytest.fixture(scope="module")
def compare(spark, data_dir, odd_dir):
    data_dirs = {"site tables": data_dir, "odd rows": odd_dir}

    def check_query(dataset, query) -> None:
        assert_matches_sql(
            query(spark, data_dirs[dataset]), data_dirs[dataset], STATEMENTS[query]
        )

    with working_ahead(check_query, product(data_dirs, STATEMENTS)) as get_result:
        yield get_result


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["site tables", "odd rows"])
def test_query_matches_reference_sql(compare, tables, query):
    compare(tables, query)
