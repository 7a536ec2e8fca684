"""Find the most frequent words in a collection of text files."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.operators.words import REPORT_SIZES, word_report
from pledgecast.sources.files import read_text


def word_count(
    spark: SparkSession, text_path: str, top: int | None = None
) -> DataFrame:
    """Return the top words under ``text_path``, with and without case folding and trimming.

    ``top`` overrides the length of all four lists.
    """
    sizes = REPORT_SIZES if top is None else dict.fromkeys(REPORT_SIZES, top)
    return word_report(read_text(spark, text_path), sizes=sizes)
