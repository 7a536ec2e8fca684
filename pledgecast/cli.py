"""Clean crowdfunding exports, profile them and forecast campaign success, on Spark."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pledgecast.jobs.forecast import csv_to_scores, score_campaigns
from pledgecast.jobs.merge import CampaignTable
from pledgecast.jobs.preprocess import preprocess
from pledgecast.jobs.retrain import retrain_and_promote
from pledgecast.jobs.train import train
from pledgecast.jobs.word_count import word_count
from pledgecast.ml.export import save_exported_model, save_exported_search
from pledgecast.ml.store import (
    has_saved_search,
    load_model,
    load_tuned_model,
    save_tuned_model,
)
from pledgecast.ml.tuning import search_logistic
from pledgecast.operators.cleaning import DEFAULT_RULES, CleaningRules
from pledgecast.operators.splitting import TEST_SPLIT, VALIDATION_SPLIT
from pledgecast.plans.catalog import named_queries
from pledgecast.schema import CAMPAIGNS_SCHEMA, FEED_SCHEMA
from pledgecast.session import build_session
from pledgecast.sources.clean_tables import read_rules
from pledgecast.sources.csv_records import DIALECTS
from pledgecast.sources.files import read_parquet, write_parquet
from pledgecast.streaming import arrivals, campaigns, scoring, text
from pledgecast.streaming.tables import StreamedTable

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_STREAMED_TABLES = {
    "clean-exports": campaigns.CleanExports,
    "latest-campaigns": campaigns.LatestCampaigns,
    "outcomes-by-country": campaigns.OutcomesByCountry,
    "daily-defects": campaigns.DailyDefects,
    "word-counts": text.WordCounts,
    "term-weights": text.TermWeights,
    "scores": scoring.SnapshotScores,
    "weekly-accuracy": scoring.WeeklyAccuracy,
}
_STREAM_REQUIRED_ARGS = {"scores": ("model",), "weekly-accuracy": ("model", "history")}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name:28}{query.__doc__}")
        return
    if args.command == "stream":
        for option in _STREAM_REQUIRED_ARGS.get(args.kind, ()):
            if getattr(args, option) is None:
                parser.error(f"stream {args.kind} needs --{option}")
    spark = SparkSession.getActiveSession() or build_session(
        f"pledgecast {args.command}"
    )
    try:
        result_df = args.run(spark, args)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_df is not None:
        result_df.show(args.show, truncate=40)


def _preprocess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn campaign CSV files into the clean Parquet table, with optional profile reports."""
    dialect = DIALECTS[args.dialect]
    rules = _build_cleaning_rules(args)
    return preprocess(
        spark, args.csv, args.output, args.reports, dialect=dialect, rules=rules
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, tune, evaluate and save the models."""
    split = replace(TEST_SPLIT, seed=args.seed)
    folds = replace(VALIDATION_SPLIT, seed=args.seed + 1)
    return train(spark, args.clean, args.models, split=split, folds=folds)


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the logistic grid search, storing each point as it finishes."""
    train_df, _ = TEST_SPLIT.split(read_parquet(spark, args.clean))
    return search_logistic(train_df, journal_path=args.journal, budget=args.budget)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score running campaigns with a saved model."""
    return score_campaigns(spark, args.model, args.live, args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write a saved model, with its search if it has one, in a form that any Spark job can load."""
    if has_saved_search(spark, args.model):
        print(
            save_exported_search(
                spark, load_tuned_model(spark, args.model), args.output
            )
        )
    else:
        print(save_exported_model(spark, load_model(spark, args.model), args.output))


def _refit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a saved search again on another clean table, and save the result."""
    search = load_tuned_model(spark, args.model).search
    search.featurizer.set(
        search.featurizer.cleaningRules, read_rules(spark, args.clean).to_json()
    )
    tuned_model = search.fit(read_parquet(spark, args.clean).where(TEST_SPLIT.learns()))
    save_tuned_model(spark, tuned_model, args.output)
    return tuned_model.results


def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a feed, retrain, serve the new model if it is more accurate, and forecast."""
    _open_campaign_table(spark, args)
    return retrain_and_promote(
        spark, args.table, args.feed, args.live, args.serving, args.work
    )


def _csv_to_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean, train and score in one run, which resumes if it was stopped."""
    return csv_to_scores(
        spark, args.csv, args.live, args.work, rules=_build_cleaning_rules(args)
    )


def _word_count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the most frequent words of text files."""
    return _write_if_requested(word_count(spark, args.text, args.top), args.output)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a feed of campaign snapshots into the stored clean table."""
    table = _open_campaign_table(spark, args)
    table.merge(read_parquet(spark, args.feed))
    return table.read()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current from the files that land in a folder. A model brings its own rules."""
    table = _build_streamed_table(spark, args)
    table.start(
        _read_landing_stream(spark, args.kind, args.landing), args.every
    ).awaitTermination()
    return table.read()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a folder of the site's Parquet tables."""
    return _write_if_requested(
        named_queries()[args.name](spark, args.data), args.output
    )


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    return CleaningRules(tuple(args.text_columns), args.time_zone)


def _write_if_requested(df: DataFrame, output_path: str | None) -> DataFrame:
    return write_parquet(df, output_path) if output_path else df


def _open_campaign_table(spark: SparkSession, args: Namespace) -> CampaignTable:
    table = CampaignTable(spark, args.table)
    if args.initial and not table.exists():
        table.store(read_parquet(spark, args.initial), read_rules(spark, args.initial))
    return table


def _build_streamed_table(spark: SparkSession, args: Namespace) -> StreamedTable:
    loaders = {"model": load_model, "history": read_parquet}
    required_args = _STREAM_REQUIRED_ARGS.get(args.kind, ())
    kwargs = {
        option: loaders[option](spark, getattr(args, option))
        for option in required_args
    }
    return _STREAMED_TABLES[args.kind](
        spark, args.table, **kwargs or {"rules": _build_cleaning_rules(args)}
    )


def _read_landing_stream(
    spark: SparkSession, kind: str, landing_path: str
) -> DataFrame:
    if kind == "clean-exports":
        return arrivals.csv_arrivals(spark, landing_path)
    if kind == "word-counts":
        return arrivals.read_text_stream(spark, landing_path)
    schema = CAMPAIGNS_SCHEMA if kind == "term-weights" else FEED_SCHEMA
    return arrivals.parquet_arrivals(spark, landing_path, schema)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pledgecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, func: Command, *paths: str, cleaning: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for path in paths:
            subparser.add_argument(path, metavar=f"{path.upper()}_PATH")
        subparser.add_argument(
            "--show", type=int, default=50, help="how many result rows to print"
        )
        if cleaning:
            subparser.add_argument(
                "--text-columns",
                nargs="+",
                default=DEFAULT_RULES.text_columns,
                help="the columns that make up a campaign's text",
            )
            subparser.add_argument(
                "--time-zone",
                default=DEFAULT_RULES.time_zone,
                help="where days are counted",
            )
        return subparser

    subparser = add_command("preprocess", _preprocess, "csv", "output", cleaning=True)
    subparser.add_argument("--reports", help="where to write the profile reports")
    subparser.add_argument(
        "--dialect", choices=DIALECTS, default="line", help="how fields are quoted"
    )

    subparser = add_command("train", _train, "clean", "models")
    subparser.add_argument(
        "--seed", type=int, default=TEST_SPLIT.seed, help="picks the test rows"
    )

    subparser = add_command("search", _search, "clean", "journal")
    subparser.add_argument(
        "--budget", type=int, help="stop after fitting this many points"
    )

    add_command("score", _score, "model", "live", "output")
    add_command("export", _export, "model", "output")
    add_command("refit", _refit, "model", "clean", "output")
    add_command("csv-to-scores", _csv_to_scores, "csv", "live", "work", cleaning=True)

    subparser = add_command("word-count", _word_count, "text")
    subparser.add_argument("--top", type=int, help="words in each list")
    subparser.add_argument("--output", help="where to write the report as Parquet")

    for subparser in (
        add_command("merge", _merge, "table", "feed"),
        add_command("retrain", _retrain, "table", "feed", "live", "serving", "work"),
    ):
        subparser.add_argument(
            "--initial", help="a clean table to start from if none is stored yet"
        )

    subparser = add_command("stream", _stream, cleaning=True)
    subparser.add_argument("kind", choices=_STREAMED_TABLES)
    subparser.add_argument("landing", metavar="LANDING_PATH")
    subparser.add_argument("table", metavar="TABLE_PATH")
    subparser.add_argument(
        "--every", help='keep running, with a batch every so often, e.g. "5 minutes"'
    )
    subparser.add_argument(
        "--model", help="a saved model, for scores and weekly-accuracy"
    )
    subparser.add_argument(
        "--history", help="the campaigns the model learned from, for weekly-accuracy"
    )

    subparser = add_command("query", _query)
    subparser.add_argument("name", choices=named_queries(), metavar="NAME")
    subparser.add_argument("data", metavar="DATA_PATH")
    subparser.add_argument("--output", help="where to write the result as Parquet")

    subparsers.add_parser("queries", help="List the named queries.")
    return parser
