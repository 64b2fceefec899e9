"""Intermediate tables, stored in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from nightledger.storage.folders import Folder, TemporaryFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "short_lived_folder", default=None
)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_path = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_path)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            Folder(spark, shared_path), "nightledger"
        )
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, cleaned up when the application or scratch scope exits."""
    folder = _scoped_folder.get() or _application_folder(spark)
    return f"{folder.uri}/{label}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so that they don't accumulate in long-running jobs."""
    folder = TemporaryFolder(_application_folder(spark), "step")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that omits the `_SUCCESS` marker, for output only exposed once it is complete."""
    return rows.write.format("parquet").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def materialize(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to scratch storage and read them back, using the `reader` session if given.

    This truncates the lineage and freezes non-deterministic values. Unlike `checkpoint()`, it also gives the
    optimizer accurate size statistics and allows column pruning.
    """
    spark = reader or rows.sparkSession
    path = scratch_path(spark, label)
    parquet_writer(rows).save(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_counted(
    rows: DataFrame, label: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching a SQL condition, for use in loop termination checks."""
    materialized_df = materialize(rows, label)
    return materialized_df, materialized_df.where(condition).count()
