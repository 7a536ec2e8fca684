"""Support for saving and loading this package's fitted stages as part of a ``PipelineModel``."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)

from pledgecast.execution import run_in_parallel

_ROW_NO = "row_no"


class TableBackedModel(MLReadable, MLWritable):
    """A pipeline stage whose fitted state is an ordered Arrow ``table``, persisted as Parquet."""

    table: pa.Table

    def write(self) -> DefaultParamsWriter:
        """Return a writer for the stage's parameters and table."""
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for stages saved with ``write``."""
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        table = self.instance.table
        indexed_table = table.append_column(_ROW_NO, [np.arange(len(table))])
        write_table = partial(
            spark.createDataFrame(indexed_table).write.parquet, f"{path}/data"
        )
        run_in_parallel(spark, [partial(super().saveImpl, path), write_table])


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableBackedModel:
        model = super().load(path)
        indexed_table = self.sparkSession.read.parquet(f"{path}/data").toArrow()
        model.table = indexed_table.sort_by(_ROW_NO).drop_columns(_ROW_NO)
        return model
