"""Word frequency queries over the text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.execution import repartition_for_cores
from pledgecast.functions import text
from pledgecast.jobs import word_count as job
from pledgecast.operators import words
from pledgecast.plans import inputs


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each line, with and without trailing empty tokens."""
    line = F.col("line")
    return _load_lines(spark, data_dir).select(
        "file_id",
        "line_no",
        F.size(text.split_words(line)).alias("n_words"),
        F.size(text.split_words_trimmed(line)).alias("n_words_trimmed"),
    )


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional index with the file, line and position of each word."""
    exploded_words = F.posexplode(text.split_words(F.col("line"))).alias(
        "word_no", "word"
    )
    return _load_lines(spark, data_dir).select("file_id", "line_no", exploded_words)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case-sensitive word occurrences, including empty tokens."""
    return words.count_words(_load_lines(spark, data_dir))


def word_count_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences, excluding each line's trailing empty tokens."""
    return words.count_words(_load_lines(spark, data_dir), trimmed=True)


def word_count_casefold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences and case variants of each lowercased word."""
    return words.merge_case_variants(word_count(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words."""
    return words.top_words(word_count(spark, data_dir))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent lowercased words in each file."""
    counts = words.count_lowercase_words(_load_lines(spark, data_dir), by=["file_id"])
    return words.top_words(counts, by=["file_id"])


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words in the text files for all four word count variants."""
    return job.word_count(spark, inputs.text_files(spark, data_dir))


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_cores(inputs.table(spark, data_dir, "text_lines"))
