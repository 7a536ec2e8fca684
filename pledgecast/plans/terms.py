"""Term queries over campaign text: tokenization, vocabulary, TF-IDF and term statistics."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.execution import repartition_for_cores
from pledgecast.functions.text import MULTILINGUAL_TERMS
from pledgecast.ml.features import Featurizer
from pledgecast.ml.logistic import STANDARD_MIN_DF
from pledgecast.ml.tagging import top_terms_per_document
from pledgecast.ml.tuning import LOGISTIC_GRID
from pledgecast.operators import coverage, terms
from pledgecast.plans import inputs
from pledgecast.schema import KEY


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each clean campaign's text into tokens with their positions."""
    return terms.explode_tokens(inputs.corpus(spark, data_dir), [KEY])


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words and number the remaining tokens in text order."""
    return terms.explode_terms(inputs.corpus(spark, data_dir), [KEY])


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary on the campaign text, indexed by descending term frequency."""
    return terms.fit_vocabulary(inputs.corpus(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms per live campaign, using the vocabulary fitted on completed campaigns."""
    vocabulary = fit_vocabulary(spark, data_dir)
    counts = terms.count_terms(inputs.live_corpus(spark, data_dir), vocabulary, [KEY])
    return counts.select(KEY, "term", "term_index", "occurrences")


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each vocabulary term."""
    return terms.fit_idf(inputs.corpus(spark, data_dir)).select("term", "n_docs", "idf")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero TF-IDF scores for each clean campaign."""
    corpus = inputs.corpus(spark, data_dir)
    return terms.tfidf(corpus, terms.fit_idf(corpus), [KEY])


def top_terms_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top five terms by TF-IDF, for use as tags."""
    corpus = inputs.corpus(spark, data_dir)
    tfidf_model = Featurizer(numericCols=[], categoryCols=[]).fit(corpus)
    return top_terms_per_document(corpus, tfidf_model, [KEY])


def top_terms_per_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent terms for each creator."""
    top_terms = terms.top_terms_per_group(
        inputs.corpus(spark, data_dir), ["creator_id"]
    )
    return top_terms.withColumnRenamed("n_docs", "n_rows")


def term_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate and lift of each term that meets the minimum document frequency."""
    return terms.term_success_rates(inputs.corpus(spark, data_dir), STANDARD_MIN_DF)


def vocabulary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one vocabulary per language on the documents table, with Unicode-aware tokenization."""
    documents = repartition_for_cores(inputs.table(spark, data_dir, "documents"))
    return terms.fit_vocabulary(documents, MULTILINGUAL_TERMS, by=["lang"])


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each ``min_df`` in the logistic grid affects test set vocabulary coverage."""
    training, test = inputs.training_and_test(spark, data_dir)
    return coverage.vocabulary_coverage(training, test, (1, *LOGISTIC_GRID.min_dfs))
