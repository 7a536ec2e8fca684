"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import run_sql, table

_SYLLABLES = (
    "ba che dor é fin gu hal ki lum mo nü pra ros sil tan ve wix yo zen".split()
)

# Column names that the operators use internally.
_CLASHING_COLUMNS = "row id hash kept score text_hash fingerprint content ids length parts redacted _salt"


def generate_text(seed: Hashable, n_words: int = 60) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text("twice")),
    (4, generate_text("twice")),
    (5, generate_text("one id")),
    (5, generate_text("two texts")),
    (6, generate_text("one id")),
    (None, generate_text("twice")),
    (None, generate_text("no id")),
    (-7, "森 🚀 e\u0301 İ\0 ſ"),
    (2**62, generate_text("long", 40_000)),
]


def make_documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples, plus extra columns with clashing names."""
    return with_clashing_columns(table(spark, "doc_id long, text string", records))


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add string columns with clashing names, which operators must neither read nor fail on."""
    return df.withColumns(
        {name: F.lit(name) for name in (*_CLASHING_COLUMNS.split(), "a.b", *extra_cols)}
    )


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a SQL query against the tables in ``data_dir`` and return the rows as tuples."""
    return list(zip(*run_sql(data_dir, query).to_pydict().values()))


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
