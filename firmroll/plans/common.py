"""Defaults and I/O helpers shared across plans."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmroll.concurrency import run_concurrently
from firmroll.operators.loading import stored_companies
from firmroll.operators.profiles import build_current_companies
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.operators.tagging import build_search_text, tag_rows
from firmroll.publishing.file_target import FileTarget
from firmroll.publishing.refresh import open_target
from firmroll.publishing.target import CACHE_TABLE, SLOT_TABLES
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.jdbc import Database
from firmroll.sources.scratch import resolve_output_path
from firmroll.sources.store import TableStore
from firmroll.sources.tables import read_table, scan_registry

# Plans never read the system clock, so reruns are deterministic. By default they assume an export
# taken at the end of EXPORT_DATE and timestamp their output with the following midnight.
EXPORT_DATE = date(2025, 6, 30)
RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)

# Publish destination for a refresh: a folder or a database.
Location = str | Database | None


def read_histories(
    spark: SparkSession, folder: str, *kinds: str
) -> dict[str, DataFrame]:
    """Read history tables, keyed by kind: 'identifier', 'name', 'address' or 'activity'."""
    return {kind: read_table(spark, folder, f"{kind}_entries") for kind in kinds}


class Stored:
    """Reader for the stored companies and cache used as report inputs.

    Reads the active slot of ``target`` and the cache published with it. The target defaults to
    ``folder`` if a refresh has published there; otherwise the reader falls back to the folder's
    exported slot A and cache tables.
    """

    def __init__(self, spark: SparkSession, folder: str, target: Location = None):
        self._export = partial(read_table, spark, folder)
        if not target and FileTarget(spark, folder).meta_rows():
            target = folder
        self._live = (
            open_target(spark, target).read_active_snapshot() if target else None
        )

    def companies(self) -> DataFrame:
        slot = self._live.companies if self._live else self._export(SLOT_TABLES["A"])
        return stored_companies(slot)

    def cache(self) -> DataFrame:
        return self._live.cache if self._live else self._export(CACHE_TABLE)

    def search_texts(self) -> DataFrame:
        """Return ``ico``, ``search_text`` and ``n_fields`` for each company."""
        return build_search_text(ensure_min_parallelism(self.companies())).select(
            "ico", "search_text", "n_fields"
        )


def tag_current_companies(spark: SparkSession, folder: str, country: str) -> DataFrame:
    """Return the registry's current companies tagged with ``keywords``."""
    companies, dictionary = run_concurrently(
        spark,
        lambda: build_current_companies(scan_registry(spark, folder)),
        lambda: load_dictionary(spark, folder, country),
    )
    return tag_rows(companies, dictionary)


def open_output_store(spark: SparkSession, output: str | None) -> TableStore:
    """Open the table store at ``output``, defaulting to a new one in scratch space."""
    return TableStore(spark, resolve_output_path(spark, output))


def get_or_create_target(
    spark: SparkSession,
    folder: str,
    output: str | None,
    *table_names: str,
    standby_rows: bool = True,
) -> FileTarget:
    """Return the target at ``output``, seeding it from the named tables on first use."""
    target = FileTarget(spark, resolve_output_path(spark, output))
    return target.adopt(
        {name: read_table(spark, folder, name) for name in table_names}, standby_rows
    )
