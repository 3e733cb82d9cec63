"""Ingestion of the register's CSV exports into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators.audits import profile_columns
from firmroll.plans.common import open_output_store
from firmroll.sources.csv_export import export_register, import_register
from firmroll.sources.scratch import Scratch
from firmroll.sources.tables import scan_registry


def register_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Round-trip the register through CSV and profile every imported column."""
    with Scratch(spark) as export_dir:
        export_register(scan_registry(spark, folder), export_dir.path)
        imported = import_register(export_dir.path, open_output_store(spark, output))
    return profile_columns(imported.tables())
