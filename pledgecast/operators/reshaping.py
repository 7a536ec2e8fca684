"""Long-format reports with one row per column or metric, computed in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_named_rows(
    name_column: str, rows: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per entry of ``rows``, labelled by its key."""
    structs = [
        F.struct(
            F.lit(name).alias(name_column),
            *[value.alias(field) for field, value in row.items()]
        )
        for name, row in rows.items()
    ]
    return F.inline(F.array(*structs))


def aggregate_to_rows(
    table: DataFrame,
    name_column: str,
    rows: Mapping[object, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute all aggregates in ``rows`` in one pass, then unpivot them to one row per entry."""
    return table.groupBy(*by).agg(explode_named_rows(name_column, rows))
