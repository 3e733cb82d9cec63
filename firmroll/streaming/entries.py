"""Streaming jobs over new register entries. Late rows are never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmroll import schemas
from firmroll.operators import profiles
from firmroll.operators.intervals import merge_intervals
from firmroll.operators.keyed import union_all
from firmroll.operators.skew import skew_join
from firmroll.publishing import stored_register
from firmroll.publishing.stored_register import COMPANIES, PROFILE_COLUMNS
from firmroll.register import Register
from firmroll.sources.buckets import BucketedTable
from firmroll.sources.scratch import materialize
from firmroll.sources.store import TableStore, Version
from firmroll.streaming.sink import write_batches

FILINGS_TABLE = BucketedTable("filings", ["organization_id"])
CHANGES_TABLE = BucketedTable("changes", ["organization_id"])
FLAGS_TABLE = BucketedTable("renamed_and_moved", ["organization_id"])

_MICROSECOND = timedelta(microseconds=1)


def start_profile_updates(
    register: Register, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain one profile per ico from a register whose four history tables are streams.

    The streams are unioned into one query, so each micro-batch applies updates from all four.
    """
    histories = profiles.get_current_state(register).histories()
    entries = union_all(
        df.select(F.struct("*").alias(name)) for name, df in histories.items()
    )

    def update_profiles(version: Version, batch: DataFrame) -> None:
        is_initial_load = not any(name in version.tables for name in histories)
        new_entries = {
            name: batch.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in histories
        }
        affected_icos = stored_register.merge_delivery(version, new_entries)
        if is_initial_load:
            full_register = stored_register.read_full_register(version, register)
            COMPANIES.replace(
                version,
                profiles.build_current_companies(full_register).select(
                    *PROFILE_COLUMNS
                ),
            )
        else:
            affected_icos = materialize(affected_icos.distinct())
            companies = stored_register.rebuild_companies(
                version, register, affected_icos
            )
            stored_register.replace_companies(version, affected_icos, companies)

    store.create(COMPANIES.name, schemas.PROFILES_SCHEMA)
    return write_batches(
        entries, store, COMPANIES.name, update_profiles, interval=interval
    )


def track_filings(
    activity_entries: DataFrame,
    store: TableStore,
    max_gap: timedelta = timedelta(minutes=30),
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each organization's entries into filings, splitting on gaps over ``max_gap``.

    A late entry may extend a filing of any age or merge two filings. Spark's session windows only
    support that by emitting all sessions in every batch, so filings are kept in the store instead.
    Each batch is merged with the stored filings close to it in time, touching only the buckets of
    its organizations.
    """
    org_key = ["organization_id"]
    count_cols = ["n_entries", "n_current"]
    filing_key = [*org_key, "first_at"]

    def merge_filings(version: Version, entries: DataFrame) -> None:
        time_bounds = entries.groupBy(*org_key).agg(
            (F.min("first_at") - max_gap).alias("earliest"),
            (F.max("last_at") + max_gap).alias("latest"),
        )
        stored = skew_join(
            FILINGS_TABLE.read(version, time_bounds), time_bounds, org_key
        )
        overlapping = stored.filter("last_at >= earliest AND first_at <= latest")
        intervals = union_all([entries, overlapping]).withColumns(
            {"first": F.unix_micros("first_at"), "last": F.unix_micros("last_at")}
        )
        filings = merge_intervals(
            intervals, org_key, max_gap // _MICROSECOND, count_cols
        ).select(
            *org_key,
            F.timestamp_micros("first").alias("first_at"),
            F.timestamp_micros("last").alias("last_at"),
            *count_cols,
        )
        FILINGS_TABLE.rewrite(
            version,
            entries,
            lambda stored: stored.join(overlapping, filing_key, "left_anti").union(
                filings
            ),
        )

    entries = activity_entries.dropna(subset=[*org_key, "updated_at"]).selectExpr(
        *org_key,
        "updated_at AS first_at",
        "updated_at AS last_at",
        "1L AS n_entries",
        "bigint(effective_to IS NULL) AS n_current",
    )
    store.create(FILINGS_TABLE.name, schemas.FILINGS_SCHEMA)
    return write_batches(
        entries, store, FILINGS_TABLE.name, merge_filings, interval=interval
    )


def flag_rename_and_move(
    name_entries: DataFrame,
    address_entries: DataFrame,
    organizations: DataFrame,
    store: TableStore,
    max_gap: timedelta = timedelta(hours=168),
    interval: str | None = None,
) -> StreamingQuery:
    """Flag each pair of name and address changes that an organization files within ``max_gap``.

    An entry is a change if it takes effect after the organization was established. Each batch's
    changes are joined with each other and with the stored changes of the same organizations. This
    avoids a stream-stream join, because Spark cannot split a hot key inside a stateful query.
    """
    org_key = ["organization_id"]
    establishment_dates = organizations.selectExpr(
        "id AS organization_id", "established_on"
    )

    def flag_changes(version: Version, entries: DataFrame) -> None:
        changes = skew_join(entries, establishment_dates, org_key).filter(
            "effective_from > established_on"
        )
        new_changes = materialize(
            changes.select(*org_key, "kind", "entry_id", "updated_at", "name")
        )
        stored_changes = CHANGES_TABLE.read(version, new_changes)
        CHANGES_TABLE.append(version, new_changes)
        new_name_flags = _join_nearby_changes(
            new_changes, new_changes.unionByName(stored_changes), max_gap
        )
        stored_name_flags = _join_nearby_changes(stored_changes, new_changes, max_gap)
        FLAGS_TABLE.append(
            version, materialize(new_name_flags.unionByName(stored_name_flags))
        )

    required_cols = [*org_key, "entry_id", "effective_from", "updated_at"]
    names = name_entries.selectExpr(*required_cols, "'name' AS kind", "name")
    addresses = address_entries.selectExpr(*required_cols, "'address' AS kind")
    store.create(CHANGES_TABLE.name, schemas.CHANGES_SCHEMA)
    store.create(FLAGS_TABLE.name, schemas.FLAGS_SCHEMA)
    entries = union_all([names, addresses]).dropna(subset=required_cols)
    return write_batches(
        entries, store, FLAGS_TABLE.name, flag_changes, interval=interval
    )


def _join_nearby_changes(
    left: DataFrame, right: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Join name changes in ``left`` to address changes in ``right`` filed within ``max_gap``.

    The join key is the organization and a time bin, so each change is compared only with those
    close to it in time, and a hot organization key is spread across many tasks.
    """
    gap_micros = max_gap // _MICROSECOND

    def time_bin_expr(offset: int) -> str:
        return f"(unix_micros(updated_at) + {offset}) div {4 * gap_micros}"

    names = left.filter("kind = 'name'").selectExpr(
        "organization_id",
        f"{time_bin_expr(0)} AS period",
        "entry_id AS name_entry_id",
        "updated_at AS named_at",
        "name",
    )
    addresses = right.filter("kind = 'address'").selectExpr(
        "organization_id",
        f"explode(sequence({time_bin_expr(-gap_micros)}, {time_bin_expr(gap_micros)})) AS period",
        "entry_id AS address_entry_id",
        "updated_at AS moved_at",
    )
    return (
        names.join(addresses, ["organization_id", "period"])
        .filter(
            F.abs(F.unix_micros("named_at") - F.unix_micros("moved_at")) <= gap_micros
        )
        .withColumn("flagged_at", F.greatest("named_at", "moved_at"))
        .select(
            "name_entry_id", "address_entry_id", "organization_id", "name", "flagged_at"
        )
    )
