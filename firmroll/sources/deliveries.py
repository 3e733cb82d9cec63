"""Audit a multi-file register delivery for problems that would fail a refresh."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.concurrency import run_concurrently
from firmroll.operators.keyed import union_all
from firmroll.sources.footers import MISSING_COLUMN, OK, UNREADABLE, WRONG_TYPE
from firmroll.sources.tables import audit_table

_STATUSES_BY_SEVERITY = (UNREADABLE, MISSING_COLUMN, WRONG_TYPE, OK)


def audit_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return one audit result per file of the six tables, with its ``table_name`` and ``part``.

    ``part`` is the partition path within the table, such as ``year=2020``, or '' if there is none.
    """

    def audit_files(name: str) -> DataFrame:
        partition_path = F.regexp_extract(
            "path", rf".*/{name}\.parquet/(.*)/", 1
        ).alias("part")
        return audit_table(spark, folder, name).select(
            F.lit(name).alias("table_name"), partition_path, "*"
        )

    return union_all(
        run_concurrently(
            spark, *(partial(audit_files, name) for name in schemas.REGISTER_SCHEMAS)
        )
    )


def audit_parts(audit_df: DataFrame) -> DataFrame:
    """Aggregate file-level audit results by partition.

    Returns the most severe ``status``, all ``bad_columns`` with that status, ``n_rows`` and
    ``n_files``. ``n_rows`` is null if the partition contains an unreadable file.
    """
    by_status = audit_df.groupBy("table_name", "part", "status").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("bad_columns")))).alias(
            "columns"
        ),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_files"),
    )
    severity_rank = F.array_position(
        F.array(*map(F.lit, _STATUSES_BY_SEVERITY)), F.col("status")
    )
    return by_status.groupBy("table_name", "part").agg(
        F.min_by("status", severity_rank).alias("status"),
        F.min_by("columns", severity_rank).alias("bad_columns"),
        F.when(F.every(F.col("status") != UNREADABLE), F.sum("n_rows")).alias("n_rows"),
        F.sum("n_files").alias("n_files"),
    )
