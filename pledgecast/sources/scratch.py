"""Scratch directories on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from pledgecast.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{Path(tempfile.gettempdir()).as_posix()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    parent = shared_folder(spark)
    path, _ = FileSystem(spark, parent).make_temporary_folder(parent)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty directory in shared storage that is deleted when the context exits."""
    parent = shared_folder(spark)
    path, cleanup = FileSystem(spark, parent).make_temporary_folder(parent)
    try:
        yield path
    finally:
        cleanup()
