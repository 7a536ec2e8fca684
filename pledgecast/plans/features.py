"""Queries for inspecting categorical encodings, data splits and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.ml import inspection
from pledgecast.ml.features import Featurizer
from pledgecast.operators import categories, drift, leakage, terms
from pledgecast.operators.cleaning import cast_integers, keep_valid_labels
from pledgecast.operators.splitting import TEST_SPLIT, with_fold, with_subset
from pledgecast.operators.track_record import with_track_record
from pledgecast.plans import inputs
from pledgecast.schema import (
    CATEGORY_FEATURES,
    FEATURE_PREFIXES,
    INTEGER_COLUMNS,
    KEY,
    LABEL,
)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index countries and currencies by descending frequency."""
    return categories.index_categories(inputs.clean(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode live campaigns' categories, fitting on ended campaigns."""
    prefixes = {column: FEATURE_PREFIXES[column] for column in CATEGORY_FEATURES}
    category_index = index_categories(spark, data_dir)
    encoded = categories.encode_categories(
        inputs.live(spark, data_dir), category_index, prefixes
    )
    return encoded.select(
        KEY, "country_indexed", "country_onehot", "currency_indexed", "currency_onehot"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each cleaned campaign's feature vector."""
    corpus = inputs.corpus(spark, data_dir)
    return inspection.feature_entries(Featurizer().fit(corpus), corpus, [KEY])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cleaned rows to the 90/10 train/test split and the 70/30 fit/validation split."""
    assigned = with_fold(with_subset(inputs.clean(spark, data_dir)))
    return assigned.select(KEY, LABEL, "subset", "fold")


def replay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set's feature entries, fitting the featurizer on the training set only."""
    training, test = inputs.training_and_test(spark, data_dir)
    return inspection.feature_entries(Featurizer().fit(training), test, [KEY])


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training set statistics to identify constant, rare or poorly scaled features."""
    training = inputs.training(spark, data_dir)
    return inspection.feature_statistics(Featurizer().fit(training), training)


def unseen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live terms and categories unseen in ended campaigns, which the featurizer ignores."""
    clean = inputs.clean(spark, data_dir)
    live = inputs.live_corpus(spark, data_dir)
    unseen_terms = terms.find_unseen_terms(
        live, terms.fit_vocabulary(inputs.corpus(spark, data_dir))
    )
    unseen_categories = categories.find_unseen_categories(
        live, categories.category_counts(clean)
    )
    unseen = unseen_categories.union(
        unseen_terms.select(F.lit("term"), "term", "n_rows")
    )
    return unseen.toDF("kind", "unseen_value", "n_rows")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric and categorical feature drift from the training set to live campaigns."""
    training = inputs.clean(spark, data_dir).where(TEST_SPLIT.learns())
    return drift.feature_drift(training, inputs.live(spark, data_dir))


def creator_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ended and live campaign with its creator's track record as of launch."""
    history = _load_labelled_campaigns(spark, data_dir)
    live = inputs.table(spark, data_dir, "live_campaigns")
    past_launches, live_launches = (
        df.select(F.lit(origin).alias("origin"), KEY, "creator_id", "launched_at")
        for origin, df in (("past", history), ("live", cast_integers(live)))
    )
    return with_track_record(past_launches.union(live_launches), history)


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for target leakage by measuring how well each numeric column predicts the label."""
    columns = [name for name in INTEGER_COLUMNS if name != LABEL]
    return leakage.screen_for_leakage(
        _load_labelled_campaigns(spark, data_dir), columns
    )


def _load_labelled_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_valid_labels(cast_integers(inputs.table(spark, data_dir, "campaigns")))
