"""Store a clean table's cleaning rules in a sidecar file so its models can apply the same rules."""

from pyspark.sql import SparkSession

from pledgecast.operators.cleaning import DEFAULT_RULES, CleaningRules
from pledgecast.sources.filesystem import FileSystem

# Spark's readers ignore files whose names begin with an underscore.
_RULES_FILE = "_cleaning_rules.json"


def write_rules(spark: SparkSession, table_dir: str, rules: CleaningRules) -> None:
    """Write the table's cleaning rules to a sidecar file in ``table_dir``."""
    FileSystem(spark, table_dir).write_text(
        f"{table_dir}/{_RULES_FILE}", rules.to_json()
    )


def read_rules(spark: SparkSession, table_dir: str) -> CleaningRules:
    """Read the cleaning rules from ``table_dir``, or return the defaults if the file is missing."""
    fs = FileSystem(spark, table_dir)
    path = f"{table_dir}/{_RULES_FILE}"
    return (
        CleaningRules.from_json(fs.read_text(path))
        if fs.exists(path)
        else DEFAULT_RULES
    )
