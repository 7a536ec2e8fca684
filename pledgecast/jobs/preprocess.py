"""Preprocess raw campaign CSV files into profile reports and the clean table used for training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pledgecast.execution import run_in_parallel, staged
from pledgecast.operators import export_reports
from pledgecast.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_campaigns
from pledgecast.operators.profiling import table_profile
from pledgecast.sources.clean_tables import write_rules
from pledgecast.sources.commits import files_fingerprint, fingerprint
from pledgecast.sources.csv_records import LINE_DIALECT, Dialect
from pledgecast.sources.files import read_csv, read_parquet
from pledgecast.sources.filesystem import FileSystem, require_absent, write_atomically

REPORTS = {
    "table_profile": table_profile,
    "numeric_summary": export_reports.numeric_summary,
    "frequent_values": export_reports.frequent_values,
    "code_pairs": export_reports.code_pairs,
    "distinct_deadlines": export_reports.distinct_deadlines,
    "shifted_currencies": export_reports.shifted_currencies,
    "class_balance": export_reports.class_balance,
}


def preprocess(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    report_path: str | None = None,
    *,
    schema: str | None = None,
    dialect: Dialect = LINE_DIALECT,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the files under ``csv_path``, write the table to ``output_path`` and return it.

    If ``report_path`` is set, each of ``REPORTS`` is written under it as Parquet. The files are
    still parsed only once, into a Parquet staging table from which each report reads its columns.

    Every output is written atomically, with the clean table last. Rerunning a completed job
    therefore fails before doing any work, and an interrupted job can resume with the same paths.
    """
    require_absent(spark, output_path)
    raw_df = read_csv(spark, csv_path, schema, dialect=dialect)
    if report_path is None:
        return _write_clean(raw_df, rules, output_path)

    run_id = fingerprint(
        files_fingerprint(spark, csv_path), schema, dialect, output_path
    )
    missing = _get_missing_reports(spark, report_path, run_id)
    with staged(raw_df) as parsed_df:

        def write_report(name: str) -> None:
            write_atomically(
                spark, f"{report_path}/{name}", REPORTS[name](parsed_df).write.parquet
            )

        run_in_parallel(
            spark, [partial(write_report, name) for name in missing], len(REPORTS)
        )
        return _write_clean(parsed_df, rules, output_path)


def _get_missing_reports(
    spark: SparkSession, report_path: str, run_id: str
) -> list[str]:
    """List unwritten reports, reserving the directory with a marker on the run's first attempt."""
    fs = FileSystem(spark, report_path)
    marker_path = f"{report_path}/_run-{run_id}"
    if not fs.exists(marker_path):
        require_absent(spark, report_path)
        fs.write_text(marker_path, "")
    return [name for name in REPORTS if not fs.exists(f"{report_path}/{name}")]


def _write_clean(
    raw_df: DataFrame, rules: CleaningRules, output_path: str
) -> DataFrame:
    spark = raw_df.sparkSession
    clean_df = clean_campaigns(raw_df, rules)

    def write(path: str) -> None:
        clean_df.write.parquet(path)
        write_rules(spark, path, rules)

    write_atomically(spark, output_path, write)
    return read_parquet(spark, output_path, clean_df.schema)
