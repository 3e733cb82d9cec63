"""The publish target interface and its slot metadata helpers.

A target has two company slots, A and B, and a cache of keywords and manually entered contacts.
Readers query the live slot while a refresh loads the standby slot; publishing swaps the two
(blue-green deployment).
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.errors import SlotStateError, WriteConflictError
from firmroll.operators.keyed import union_all
from firmroll.operators.loading import stored_companies

SLOT_TABLES = {"A": "companies_a", "B": "companies_b"}
CACHE_TABLE = "company_cache"
STAGE_TABLE = "keyword_stage"
TARGET_TABLES = (*SLOT_TABLES.values(), CACHE_TABLE)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def get_other_slot(slot: str) -> str:
    """Return the other slot of the A/B pair."""
    return "B" if slot == "A" else "A"


@dataclass(frozen=True)
class Load:
    """A batch load into a slot. ``row_count`` counts accepted rows before deduplication."""

    slot: str
    batch_id: str
    row_count: int = 0
    company_count: int = 0


@dataclass(frozen=True)
class SlotMeta:
    """A slot's meta row: its active flag and its most recently published load."""

    is_active: bool | None
    batch_id: str | None
    row_count: int | None
    loaded_at: datetime | None
    updated_at: datetime | None

    @staticmethod
    def initial(slot: str, run_time: datetime) -> "SlotMeta":
        """Return the initial metadata. A starts live and empty, so the first refresh loads B."""
        return SlotMeta(slot == "A", str(uuid4()), 0, run_time, run_time)

    @staticmethod
    def published(load: Load, run_time: datetime) -> "SlotMeta":
        return SlotMeta(True, load.batch_id, load.row_count, run_time, run_time)

    def retired(self, run_time: datetime) -> "SlotMeta":
        return replace(self, is_active=False, updated_at=run_time)


MetaRows = Mapping[str, Sequence[SlotMeta]]


def read_meta_rows(slot_dfs: Mapping[str, DataFrame]) -> MetaRows:
    """Collect up to two meta rows per slot, which is enough to detect an invalid duplicate."""
    meta_df = union_all(
        df.filter("row_type = 'meta'").limit(2).withColumn("slot", F.lit(slot))
        for slot, df in slot_dfs.items()
    )
    micros_columns = [F.unix_micros(name) for name in ("loaded_at", "updated_at")]
    meta_rows = {slot: [] for slot in slot_dfs}
    for row in meta_df.select(
        "slot", "is_active", "batch_id", "row_count", *micros_columns
    ).collect():
        timestamps = [
            None if micros is None else _EPOCH + timedelta(microseconds=micros)
            for micros in row[4:]
        ]
        meta_rows[row.slot].append(
            SlotMeta(row.is_active, row.batch_id, row.row_count, *timestamps)
        )
    return meta_rows


def _get_active_flags(meta_rows: MetaRows, slot: str) -> list[bool | None]:
    return [meta.is_active for meta in meta_rows.get(slot, ())]


def is_live(meta_rows: MetaRows, slot: str) -> bool:
    """Return whether this slot is active and the other inactive, with exactly one meta row each."""
    return _get_active_flags(meta_rows, slot) == [True] and _get_active_flags(
        meta_rows, get_other_slot(slot)
    ) == [False]


def get_live_slot(meta_rows: MetaRows) -> str:
    """Return the live slot. Raises ``SlotStateError`` unless the flags identify exactly one."""
    for slot in SLOT_TABLES:
        if is_live(meta_rows, slot):
            return slot
    raise SlotStateError(
        "exactly one slot must be active and the other inactive, but the meta rows have "
        f"is_active {_get_active_flags(meta_rows, 'A')} in A and {_get_active_flags(meta_rows, 'B')} in B"
    )


def ensure_slot_not_live(meta_rows: MetaRows, slot: str) -> None:
    """Raise ``SlotStateError`` if the slot is live."""
    if is_live(meta_rows, slot):
        raise SlotStateError(f"slot {slot} is live and must not be cleared or loaded")


@dataclass(frozen=True)
class Snapshot:
    """The live slot together with the cache that was published with it."""

    slot: str
    meta: SlotMeta
    companies: DataFrame
    cache: DataFrame

    @staticmethod
    def of_tables(slot_dfs: Mapping[str, DataFrame], cache: DataFrame) -> "Snapshot":
        """Build a snapshot from both slot tables, using their meta rows to find the live one."""
        meta_rows = read_meta_rows(slot_dfs)
        slot = get_live_slot(meta_rows)
        return Snapshot(slot, meta_rows[slot][0], slot_dfs[slot], cache)

    def served(self) -> DataFrame:
        """Return the live companies left-joined to the cache, with the slot's metadata columns."""
        companies = stored_companies(self.companies).select("ico", *schemas.ATTRIBUTES)
        return companies.join(self.cache, "ico", "left").withColumns(
            {
                "slot": F.lit(self.slot),
                "row_count": F.lit(self.meta.row_count).cast("bigint"),
                "batch_id": F.lit(self.meta.batch_id).cast("string"),
                "loaded_at": F.lit(self.meta.loaded_at).cast("timestamp"),
            }
        )


def ensure_live_slot_unchanged(
    meta_rows: MetaRows, live_snapshot: Snapshot | None
) -> None:
    """Raise ``WriteConflictError`` if a refresh was published after ``live_snapshot`` was read."""
    if live_snapshot and list(meta_rows.get(live_snapshot.slot, ())) != [
        live_snapshot.meta
    ]:
        raise WriteConflictError(
            f"batch {live_snapshot.meta.batch_id} is no longer live"
        )


class PublishTarget(ABC):
    """Base class for targets. During a refresh, only ``publish_snapshot`` affects readers."""

    @abstractmethod
    def init_snapshot_tables(self, run_time: datetime) -> None:
        """Create any missing tables and meta rows, leaving existing ones unchanged."""

    @abstractmethod
    def meta_rows(self) -> MetaRows:
        """Return the stored meta rows of both slots."""

    @abstractmethod
    def clear_snapshot(self, slot: str) -> None:
        """Delete a slot's companies and keep its meta row. Fails if the slot is live."""

    @abstractmethod
    def write_companies(self, load: Load, df: DataFrame) -> DataFrame:
        """Load the cleared slot and return the rows as a DataFrame that is cheap to re-read."""

    @abstractmethod
    def write_stage(self, load: Load, staging_df: DataFrame) -> None:
        """Stage the keywords of a load whose companies have been written."""

    @abstractmethod
    def publish_snapshot(self, load: Load, run_time: datetime) -> None:
        """Atomically sync the cache with the staging table and make the loaded slot live.

        Raises ``WriteConflictError`` if the slot or the staging table no longer holds this load.
        """

    @abstractmethod
    def read_active_snapshot(self) -> Snapshot:
        """Read a consistent snapshot of the live companies and their cache."""

    @abstractmethod
    def upsert_companies(
        self, slot: str, companies: DataFrame, run_time: datetime
    ) -> None:
        """Upsert companies, which must be unique by key. Nothing else in the target changes."""

    @abstractmethod
    def sync_cache(
        self,
        staging_df: DataFrame,
        run_time: datetime,
        live_snapshot: Snapshot | None = None,
    ) -> None:
        """Atomically sync the cache to exactly the staged keys and keywords. Slots are unchanged.

        If ``staging_df`` was derived from ``live_snapshot``, that snapshot must still be live.
        """
