"""Incrementally update stored, tagged companies from deliveries of register rows.

Each delivery is merged into the stored register. Potentially affected companies are then rebuilt
with the same operators as a full refresh, and only those that changed are tagged and written. New
rows are detected by delivery ID or source file, never by timestamp, so late-arriving, undated and
future-dated rows are processed like any other.

If the activity codes or the dictionary change, start a new store.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.errors import SourceError
from firmroll.operators.dictionary import Dictionary
from firmroll.operators.keyed import union_all
from firmroll.operators.profiles import build_current_companies
from firmroll.operators.tagging import tag_rows
from firmroll.publishing import stored_register
from firmroll.publishing.stored_register import COMPANIES, TABLES
from firmroll.register import Register
from firmroll.sources.buckets import shuffle_free_writes
from firmroll.sources.scratch import get_current_scratch, materialize, scratch_scope
from firmroll.sources.store import TableStore, Version
from firmroll.sources.tables import list_files, read_files, scan_registry

FILES_TABLE = "received_files"


def apply_delivery(
    store: TableStore,
    delivery_id: str,
    additions: Register,
    dictionary: Dictionary,
    run_time: datetime,
) -> DataFrame:
    """Append a delivery of register rows and return the tagged companies.

    ``additions`` must include all activity codes. The first delivery is the initial load. Duplicate
    rows are meaningful in the register, so replays are detected by delivery ID and skipped.
    """

    def apply_once(version: Version) -> None:
        applied_ids = version.notes.setdefault("deliveries", [])
        if delivery_id not in applied_ids:
            _apply_changes(version, additions, dictionary, run_time)
            applied_ids.append(delivery_id)

    return _update(store, apply_once).read(COMPANIES.name)


def merge_changes(
    store: TableStore, changes: Register, dictionary: Dictionary, run_time: datetime
) -> DataFrame:
    """Merge closed, corrected or new rows into the stored register and return the company diff.

    If ``changes`` has any identifier or activity for an organization, it must include all of that
    organization's rows for that table. The result lists each 'added', 'changed' or 'removed'
    company with its new values, or its old values if removed. The merge is idempotent.
    """
    outer_scratch = get_current_scratch(store.spark)
    diffs = []

    def merge_and_diff(version: Version) -> None:
        if COMPANIES.name not in version.tables:
            raise SourceError(f"{store.root} holds no companies to merge changes into")
        previous_version = replace(version, tables=dict(version.tables))
        changed_keys = _apply_changes(
            version, changes, dictionary, run_time, restated=True
        )
        snapshots = (
            COMPANIES.read(v, changed_keys) for v in (previous_version, version)
        )
        diffs.append(outer_scratch.materialize(_diff_companies(*snapshots)))

    _update(store, merge_and_diff)
    return diffs[0]


def ingest_new_files(
    store: TableStore,
    source_dir: str,
    dictionary: Dictionary,
    run_time: datetime,
    base_time: datetime | None = None,
) -> DataFrame:
    """Ingest all files added to the register tables since the last call.

    With ``base_time``, a new store first loads a baseline from undated and earlier rows, so that
    ``changed_at`` identifies later changes. The remaining rows are applied immediately afterwards.
    Raises ``SourceError`` if a previously ingested file has been modified or removed.
    """
    register = scan_registry(store.spark, source_dir)
    files = union_all(
        list_files(getattr(register, name)).withColumn("name", F.lit(name))
        for name in TABLES
    )

    def read_register(manifest: DataFrame, condition: Column) -> Register:
        paths = dict(manifest.groupBy("name").agg(F.collect_list("path")).collect())
        tables = {
            name: read_files(store.spark, name, paths.get(name, [])) for name in TABLES
        }
        return replace(register, **tables).narrow(
            *[methodcaller("where", condition)] * 2
        )

    def load_baseline(version: Version) -> None:
        if base_time and FILES_TABLE not in version.tables:
            _apply_changes(
                version,
                read_register(files, ~_updated_since(base_time)),
                dictionary,
                base_time,
            )
            version.replace(FILES_TABLE, files)
            version.notes["owed_since"] = base_time.isoformat()

    def add_new_files(version: Version) -> None:
        version.create(FILES_TABLE, files.schema)
        ingested = version.read(FILES_TABLE)
        if changed_file := ingested.subtract(files).first():
            raise SourceError(
                f"{changed_file.path} has changed since it was received; start a new store"
            )
        new_files = files.subtract(ingested)
        pending_since = version.notes.pop("owed_since", None)
        if not pending_since and new_files.isEmpty():
            return
        additions = read_register(new_files, F.lit(True))
        if pending_since:
            pending = read_register(
                ingested, _updated_since(datetime.fromisoformat(pending_since))
            )
            combined = {
                name: getattr(additions, name).union(getattr(pending, name))
                for name in TABLES
            }
            additions = replace(register, **combined)
        _apply_changes(version, additions, dictionary, run_time)
        version.replace(FILES_TABLE, files)

    _update(store, load_baseline)
    return _update(store, add_new_files).read(COMPANIES.name)


def _update(store: TableStore, update_fn: Callable[[Version], None]) -> Version:
    with scratch_scope(store.spark), shuffle_free_writes(store.spark):
        return store.update(update_fn)


def _diff_companies(before: DataFrame, after: DataFrame) -> DataFrame:
    value_columns = [
        name for name in before.columns if name not in ("ico", "changed_at")
    ]
    old_df = before.select("ico", F.struct(*value_columns).alias("old"))
    new_df = after.select("ico", F.struct(*value_columns).alias("new"))
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_df = old_df.join(new_df, "ico", "full").filter("NOT old <=> new")
    row = F.coalesce("new", "old").alias("row")
    diff_df = changed_df.select("ico", change.alias("change"), row)
    return diff_df.select("ico", "change", "row.*")


def _updated_since(cutoff: datetime) -> Column:
    return (F.col("updated_at") >= F.lit(cutoff)).eqNullSafe(True)


def _apply_changes(
    version: Version,
    changes: Register,
    dictionary: Dictionary,
    now: datetime,
    restated: bool = False,
) -> DataFrame:
    """Merge register changes and return the ``ico`` of every added, changed or removed company.

    ``changed_at`` is updated only when a company's name, activities, sector or address changes.
    """
    columns = stored_register.PROFILE_COLUMNS
    delivery = {name: getattr(changes, name) for name in TABLES}
    affected_keys = stored_register.merge_delivery(version, delivery, restated)
    if COMPANIES.name not in version.tables:
        companies = build_current_companies(
            stored_register.read_full_register(version, changes)
        )
        timestamped_df = companies.select(*columns, F.lit(now).alias("changed_at"))
        COMPANIES.replace(version, tag_rows(timestamped_df, dictionary))
        return version.read(COMPANIES.name).select("ico")
    affected_keys = materialize(affected_keys.distinct())
    companies = stored_register.rebuild_companies(version, changes, affected_keys)
    content = F.struct(*schemas.TEXT_ATTRIBUTES)
    existing_df = COMPANIES.read(version, affected_keys).select(
        "ico",
        content.alias("content"),
        F.col("organization_id").alias("owner"),
        "changed_at",
    )
    content_matches = content.eqNullSafe(F.col("content"))
    changed_at = F.when(content_matches, F.col("changed_at")).otherwise(F.lit(now))
    changed_df = materialize(
        companies.join(existing_df, "ico", "full")
        .filter(~content_matches | F.expr("NOT organization_id <=> owner"))
        .select(*columns, changed_at.alias("changed_at"))
    )
    upserts_df = tag_rows(changed_df.filter("organization_id IS NOT NULL"), dictionary)
    stored_register.replace_companies(version, changed_df.select("ico"), upserts_df)
    return changed_df.select("ico")
