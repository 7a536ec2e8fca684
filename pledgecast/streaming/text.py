"""Word and term statistics updated incrementally, without reprocessing earlier documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.operators.cleaning import clean_campaigns
from pledgecast.operators.terms import term_statistics, with_idf
from pledgecast.operators.words import count_lowercase_words
from pledgecast.schema import TEXT
from pledgecast.streaming.tables import CountTable


class WordCounts(CountTable):
    """Occurrences of every lower-cased word in a stream of lines."""

    schema = "word string, occurrences bigint"
    keys = ("word",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("line")

    def summarise(self, batch: DataFrame) -> DataFrame:
        return count_lowercase_words(batch)


class TermWeights(CountTable):
    """Counts and inverse document frequency of every term in a stream of raw campaigns.

    Each new document changes every IDF weight, so only counts are stored and weights are computed
    on read. The total document count is stored in a null-term row, committed with the term counts.
    """

    schema = "term string, occurrences bigint, n_docs bigint"
    keys = ("term",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_campaigns(stream).select(TEXT)

    def summarise(self, batch: DataFrame) -> DataFrame:
        n_documents = batch.agg(F.count("*").alias("n_docs"))
        return term_statistics(batch).unionByName(n_documents, allowMissingColumns=True)

    def read(self) -> DataFrame:
        counts = super().read()
        n_documents = counts.where("term is null").agg(F.sum("n_docs")).scalar()
        return with_idf(counts.where("term is not null"), n_documents)
