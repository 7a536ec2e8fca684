"""Filter rows before a shuffle with the Bloom filter that Spark uses internally for joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BITS_SETTING = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"
_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 4


def might_contain(value: Column, keys: DataFrame) -> Column:
    """Test whether ``value`` is in the single column of ``keys``, allowing a few false positives.

    The filter size is capped by ``MAX_BITS_SETTING``, 8 MB by default. If there are too many keys
    for that size to be effective, no filter is built and every value passes. ``keys`` must have the
    same type as ``value`` and is read more than once, so it should be materialised.
    """
    spark, n_keys = keys.sparkSession, keys.count()
    if n_keys == 0:
        return F.lit(False)
    if n_keys * _MIN_BITS_PER_KEY > int(spark.conf.get(MAX_BITS_SETTING)):
        return F.lit(True)
    sizes = [F.lit(n).cast("long") for n in (n_keys, n_keys * _BITS_PER_KEY)]
    bloom = _call_internal_function(
        spark, "aggregate.BloomFilterAggregate", F.xxhash64(keys[0]), *sizes
    )
    return _call_internal_function(
        spark, "BloomFilterMightContain", keys.agg(bloom).scalar(), F.xxhash64(value)
    )


def _call_internal_function(spark: SparkSession, name: str, *args: Column) -> Column:
    """Build a column from a Catalyst expression that PySpark does not expose."""
    constructor = getattr(
        spark._jvm, f"org.apache.spark.sql.catalyst.expressions.{name}"
    )
    expression = constructor(
        *[spark._jsparkSession.expression(column._jc) for column in args]
    )
    return Column(
        spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(expression)
    )
