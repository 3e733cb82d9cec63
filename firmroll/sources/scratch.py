"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
planner accurate size statistics.
"""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from firmroll.errors import ConfigurationError
from firmroll.session import SHUFFLE_CLEANUP
from firmroll.sources.files import HadoopFileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
WAREHOUSE_DIR = "spark.sql.warehouse.dir"
LOCAL_SCRATCH = "FIRMROLL_LOCAL_SCRATCH"


def resolve_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse if all executors can access it.

    In local mode, the ``FIRMROLL_LOCAL_SCRATCH`` environment variable overrides the warehouse.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get(WAREHOUSE_DIR)
    if spark.sparkContext.master.partition("[")[0] == "local":
        return os.environ.get(LOCAL_SCRATCH, warehouse_dir)
    if warehouse_dir.startswith("file:"):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR} to a folder that all executors share"
        )
    return warehouse_dir


class Scratch:
    """A new scratch folder, deleted when its ``with`` block exits or on application shutdown."""

    def __init__(self, spark: SparkSession):
        parent = resolve_scratch_root(spark)
        self._spark = spark
        self._folder = HadoopFileSystem(spark, parent).temporary_folder(parent)
        self.path = self._folder.path

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame that reads them back."""
        path = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()


_scope: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scratch]:
    """On exit, delete all tables materialized within the block, including by nested calls."""
    with Scratch(spark) as scratch:
        token = _scope.set(scratch)
        try:
            yield scratch
        finally:
            _scope.reset(token)


def get_current_scratch(spark: SparkSession) -> Scratch:
    """Return the active scope's scratch folder, or create one if no scope is active."""
    return _scope.get() or Scratch(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the lifetime of the scratch scope, or of the application if none."""
    return get_current_scratch(rows.sparkSession).materialize(rows)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they remain until garbage collection, so a multi-step job needs disk space for all of
    its shuffles. This is a no-op in sessions from ``build_session``, which enables cleanup
    permanently. In other sessions it also affects concurrent queries, as the setting is session-wide.
    """
    if spark.conf.get(SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, "false")


def resolve_output_path(spark: SparkSession, output_path: str | None) -> str:
    """Return ``output_path``, defaulting to a new scratch folder."""
    return output_path or Scratch(spark).path
