"""Access ML vectors in SQL expressions without converting sparse vectors to dense."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_size(vector: Column | str) -> Column:
    """Return the number of dimensions of a vector."""
    vector_struct = F.unwrap_udt(vector)
    return F.coalesce(vector_struct["size"], F.size(vector_struct["values"]))


def vector_entries(vector: Column | str) -> Column:
    """Return the stored entries of a vector as an array of (feature_index, feature_value)."""
    vector_struct = F.unwrap_udt(vector)
    values = vector_struct["values"]
    indices = F.coalesce(
        vector_struct["indices"], F.sequence(F.lit(0), F.size(values) - 1)
    )
    entries = F.arrays_zip(indices, values)
    return entries.cast("array<struct<feature_index: int, feature_value: double>>")


def dense_element(vector: Column | str, index: int) -> Column:
    """Return the element of a dense vector at ``index``, such as a class probability."""
    return F.unwrap_udt(vector)["values"][index]
