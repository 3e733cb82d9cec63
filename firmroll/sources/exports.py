"""Plain partitioned Parquet exports, written to a fixed path for downstream tools."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from firmroll.sources.files import HadoopFileSystem


def overwrite_export(
    df: DataFrame, output_dir: str, name: str, partition_column: str
) -> DataFrame:
    """Overwrite ``<output_dir>/<name>`` with ``df`` and return the data read back from that path.

    The data is written to a staging folder first, so a failed write leaves the previous export
    intact. The replaced export is archived in ``<output_dir>/_earlier``, which Parquet readers skip.
    """
    fs = HadoopFileSystem(df.sparkSession, output_dir)
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
    path = f"{output_dir}/{name}"
    staging_path = f"{output_dir}/_{name}-{run_id}"
    df.hint("rebalance", partition_column).write.partitionBy(partition_column).parquet(
        staging_path
    )
    if fs.exists(path):
        fs.move(path, f"{output_dir}/_earlier/{name}-until-{run_id}")
    fs.move(staging_path, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
