"""Check that refresh behaves the same on file and database targets. Contact data is synthetic."""

from dataclasses import replace

import pytest
from pyspark import TaskContext

from firmroll.errors import (
    ConfigurationError,
    DictionaryError,
    EmptyLoadError,
    SlotStateError,
    SourceError,
    WriteConflictError,
)
from firmroll.publishing import file_target
from firmroll.publishing.database_target import DatabaseTarget
from firmroll.publishing.file_target import FileTarget
from firmroll.publishing.refresh import (
    load_slot,
    load_standby,
    publish,
    refresh,
    refresh_snapshot,
    roll_out_dictionary,
)
from firmroll.publishing.target import SlotMeta, Snapshot, get_live_slot
from firmroll.sources.dictionaries import load_dictionary
from tests.support import (
    append_table_file,
    make_df,
    make_named_register,
    collect_sorted_tuples,
    utc,
)

DAY_1, DAY_2, DAY_3 = (utc(2025, 7, day) for day in (1, 2, 3))
ONE = "00000001"
TWO = "00000002"
THREE = "00000003"
EMAIL = "office@firm.example"


@pytest.fixture(scope="module")
def dictionary(spark, awkward):
    return load_dictionary(spark, awkward)


@pytest.fixture(params=["files", "database"])
def editable(spark, request, tmp_path, new_database):
    """Return a new target and a function that simulates an application setting a company's email."""
    if request.param == "files":

        def set_email(ico: str) -> None:
            edits_df = make_df(spark, "company_cache", [(ico, EMAIL)])
            FileTarget(spark, str(tmp_path)).edit_contacts(edits_df)

        return FileTarget(spark, str(tmp_path)), set_email
    database = new_database()

    def update_email(ico: str) -> None:
        with database.transaction(spark) as txn:
            txn.execute("UPDATE company_cache SET email = ? WHERE ico = ?", EMAIL, ico)

    return DatabaseTarget(spark, database), update_email


@pytest.fixture
def target(editable):
    return editable[0]


@pytest.fixture
def load(spark, dictionary):
    """Return a function that loads companies directly into a slot, bypassing the register."""

    def load_companies(
        target, slot: str, names_by_ico: dict[str, str], loaded_at=DAY_1
    ):
        df = make_df(
            spark, "company_feed", [(1, *company) for company in names_by_ico.items()]
        )
        target.init_snapshot_tables(loaded_at)
        return load_slot(
            df.withColumnRenamed("seq", "n_rows"), dictionary, target, slot, loaded_at
        )

    return load_companies


def served(target, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(
        target.read_active_snapshot().served().select("ico", *columns)
    )


def test_refresh_swaps_slots_preserves_contacts_and_deletes_removed_companies(
    spark, dictionary, editable
):
    target, set_email = editable
    first_register = make_named_register(spark, [(1, "Bar"), (1, "Hotel"), (2, "Shop")])
    first_load = refresh_snapshot(first_register, dictionary, target, DAY_1)
    assert (first_load.slot, first_load.row_count, first_load.company_count) == (
        "B",
        3,
        2,
    )
    assert served(target, "keywords") == [(ONE, ["lodging"]), (TWO, ["retail"])]
    set_email(ONE)
    set_email(TWO)

    second_register = make_named_register(spark, [(1, "Auto"), (3, "Nothing")])
    second_load = refresh_snapshot(second_register, dictionary, target, DAY_2)
    assert collect_sorted_tuples(target.read_active_snapshot().cache) == [
        (ONE, EMAIL, None, ["automotive"], DAY_1, DAY_2),
        (THREE, None, None, [], DAY_2, DAY_2),
    ]
    assert target.meta_rows() == {
        "A": [SlotMeta(True, second_load.batch_id, 2, DAY_2, DAY_2)],
        "B": [SlotMeta(False, first_load.batch_id, 3, DAY_1, DAY_2)],
    }


def test_init_snapshot_tables_is_idempotent(target):
    target.init_snapshot_tables(DAY_1)
    before = target.meta_rows()
    target.init_snapshot_tables(DAY_2)
    assert target.meta_rows() == before
    assert (
        get_live_slot(before) == "A"
        and before["A"][0].batch_id != before["B"][0].batch_id
    )
    assert served(target) == []


def test_aborted_load_is_not_visible_and_cannot_be_published_after_reload(
    editable, load
):
    target, set_email = editable
    publish(target, load(target, "B", {ONE: "Hotel"}), DAY_1)
    aborted_load = load(target, "A", {TWO: "Leftover"}, DAY_2)
    assert served(target, "slot", "updated_at") == [(ONE, "B", DAY_1)]

    retried_load = load(target, "A", {ONE: "Bar"}, DAY_3)
    set_email(ONE)
    with pytest.raises(WriteConflictError):
        publish(target, aborted_load, DAY_3)
    assert get_live_slot(target.meta_rows()) == "B"
    publish(target, retried_load, DAY_3)
    assert served(target, "slot", "business_name", "email") == [
        (ONE, "A", "Bar", EMAIL)
    ]
    with pytest.raises(WriteConflictError):
        publish(target, retried_load, DAY_3)


def test_task_retries_do_not_drop_duplicate_or_miscount_rows(spark, dictionary, target):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = make_df(spark, "company_feed", [(2, f"{n:08}", "Hotel") for n in range(40)])
    df = df.withColumnRenamed("seq", "n_rows")
    companies_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    target.init_snapshot_tables(DAY_1)
    slot_load = load_slot(companies_df, dictionary, target, "B", DAY_1)
    publish(target, slot_load, DAY_1)
    assert (slot_load.row_count, slot_load.company_count) == (80, 40)
    assert served(target, "keywords") == [(f"{n:08}", ["lodging"]) for n in range(40)]


def test_live_slot_is_protected_from_clearing_and_empty_loads(target, load):
    publish(target, load(target, "B", {ONE: "Hotel"}), DAY_1)
    with pytest.raises(SlotStateError):
        target.clear_snapshot("B")
    empty_load = load(target, "A", {})
    with pytest.raises(EmptyLoadError):
        publish(target, empty_load, DAY_2)
    assert served(target, "keywords") == [(ONE, ["lodging"])]
    publish(target, empty_load, DAY_2, allow_empty=True)
    snapshot = target.read_active_snapshot()
    assert snapshot.companies.isEmpty() and snapshot.cache.isEmpty()


def test_trailing_spaces_in_keys_are_significant(editable, load):
    target, set_email = editable
    publish(target, load(target, "B", {"1": "Hotel", "2 ": "Hotel"}), DAY_1)
    set_email("1")
    publish(target, load(target, "A", {"1": "Bar", "1 ": "Shop", "2": "Auto"}), DAY_2)
    cache_df = target.read_active_snapshot().cache.select(
        "ico", "email", "keywords", "created_at"
    )
    assert sorted(collect_sorted_tuples(cache_df)) == [
        ("1", EMAIL, ["food_and_drink"], DAY_1),
        ("1 ", None, ["retail"], DAY_2),
        ("2", None, ["automotive"], DAY_2),
    ]


def test_upsert_overwrites_matched_rows_and_preserves_other_data(spark, target, load):
    publish(target, load(target, "B", {"1": "Kept", "2": "Old"}), DAY_1)
    meta_rows = target.meta_rows()
    for activity in ("Overwritten", None, None):
        updates_df = make_df(
            spark, "company_feed", [(1, "2", "New", activity), (1, "1 ", "Padded")]
        )
        target.upsert_companies("B", updates_df, DAY_2)
    snapshot = target.read_active_snapshot()
    stored_df = snapshot.companies.select(
        "ico", "business_name", "business_activity", "updated_at"
    )
    assert sorted(collect_sorted_tuples(stored_df)) == [
        ("1", "Kept", None, DAY_1),
        ("1 ", "Padded", None, DAY_2),
        ("2", "New", None, DAY_2),
    ]
    assert target.meta_rows() == meta_rows and snapshot.cache.count() == 2


def test_sync_cache_rejects_keywords_from_stale_snapshot(spark, target, load):
    publish(target, load(target, "B", {ONE: "Hotel"}), DAY_1)
    snapshot = target.read_active_snapshot()
    staging_df = make_df(spark, "ico string, keywords array<string>", [(ONE, ["new"])])
    target.sync_cache(staging_df, DAY_2, snapshot)
    assert served(target, "keywords", "created_at", "updated_at") == [
        (ONE, ["new"], DAY_1, DAY_2)
    ]
    publish(target, load(target, "A", {TWO: "Hotel"}), DAY_3)
    with pytest.raises(WriteConflictError):
        target.sync_cache(staging_df, DAY_3, snapshot)
    assert served(target, "keywords") == [(TWO, ["lodging"])]


def test_rollout_applies_dictionary_matching_filename_pattern(spark, tmp_path, load):
    target = FileTarget(spark, f"{tmp_path}/target")
    pattern = "rules.{country}.txt"
    publish(target, load(target, "B", {ONE: "Hotel"}), DAY_1)
    (tmp_path / "rules.next.txt").write_text(
        '[{"keyword": "Inns", "terms": ["hotel"]}]'
    )
    (tmp_path / "other.json").write_text('[{"keyword": "Other", "terms": ["hotel"]}]')
    append_table_file(
        tmp_path,
        "keyword_dictionaries",
        [("next", '[{"keyword": "Old", "terms": ["ho"]}]')],
    )
    before = target.store.current()
    with pytest.raises(DictionaryError):
        roll_out_dictionary(spark, target.store.root, str(tmp_path), pattern, "other")
    assert target.store.current().number == before.number
    roll_out_dictionary(spark, target.store.root, str(tmp_path), pattern, " Next ")
    assert served(target, "keywords", "slot") == [(ONE, ["inns"], "B")]
    assert target.store.current().tables["companies_b"] == before.tables["companies_b"]


def test_cache_merge_preserves_concurrent_edit(spark, tmp_path, monkeypatch, load):
    target, concurrent_writer = (FileTarget(spark, str(tmp_path)) for _ in range(2))
    publish(target, load(target, "B", {ONE: "Hotel", TWO: "Leaver"}), DAY_1)
    slot_load = load(target, "A", {ONE: "Bar", THREE: "New"})
    original_merge_cache = file_target.merge_cache
    edits = [make_df(spark, "company_cache", [(ico, EMAIL)]) for ico in (ONE, TWO)]

    def merge_with_concurrent_edit(*args):
        if edits:
            concurrent_writer.edit_contacts(edits.pop())
        return original_merge_cache(*args)

    monkeypatch.setattr(file_target, "merge_cache", merge_with_concurrent_edit)
    publish(target, slot_load, DAY_2)
    assert collect_sorted_tuples(target.read_active_snapshot().cache) == [
        (ONE, EMAIL, None, ["food_and_drink"], DAY_1, DAY_2),
        (THREE, None, None, [], DAY_2, DAY_2),
    ]


def test_refresh_clears_old_slot_unless_clear_old_is_false(
    spark, dictionary, tmp_path, load
):
    target = FileTarget(spark, str(tmp_path))
    register = make_named_register(spark, [(1, "Hotel")])
    publish(target, load(target, "B", {TWO: "Bar"}), DAY_1)
    refresh_snapshot(register, dictionary, target, DAY_2, clear_old=False)
    assert collect_sorted_tuples(
        target.status().select("slot", "stored_companies")
    ) == [("A", 1), ("B", 1)]
    refresh_snapshot(register, dictionary, target, DAY_3)
    assert collect_sorted_tuples(
        target.status().select("slot", "stored_companies")
    ) == [("A", 0), ("B", 1)]
    assert served(target) == [(ONE,)]


def make_slot_df(spark, active_flags: list):
    meta_rows = [{"row_type": "meta", "is_active": flag} for flag in active_flags]
    return make_df(spark, "companies_a", [("company", ONE, "Stored"), *meta_rows])


@pytest.mark.parametrize(
    ("a", "b"),
    [([True], [True]), ([False], [False]), ([True], [None]), ([True, True], [False])],
)
def test_invalid_active_flags_are_rejected_before_writing(
    spark, dictionary, tmp_path, a, b
):
    slots = {"A": make_slot_df(spark, a), "B": make_slot_df(spark, b)}
    cache_df = make_df(spark, "company_cache", [])
    tables = {
        "companies_a": slots["A"],
        "companies_b": slots["B"],
        "company_cache": cache_df,
    }
    target = FileTarget(spark, str(tmp_path)).adopt(tables)
    with pytest.raises(SlotStateError):
        load_standby(
            make_named_register(spark, [(2, "New")]), dictionary, target, DAY_1
        )
    assert target.store.current().number == 1
    with pytest.raises(SlotStateError):
        Snapshot.of_tables(slots, cache_df)


def test_init_adds_only_missing_meta_row_and_upsert_preserves_it(spark, tmp_path):
    target = FileTarget(spark, str(tmp_path)).adopt(
        {"companies_a": make_slot_df(spark, [True])}
    )
    existing_meta_rows = target.meta_rows()["A"]
    target.init_snapshot_tables(DAY_1)
    for _ in range(2):
        target.upsert_companies(
            "A", make_df(spark, "company_feed", [(1, TWO, "New")]), DAY_2
        )
    meta_rows = target.meta_rows()
    assert meta_rows["A"] == existing_meta_rows
    assert replace(meta_rows["B"][0], batch_id=None) == SlotMeta(
        False, None, 0, DAY_1, DAY_1
    )
    assert served(target, "business_name") == [(ONE, "Stored"), (TWO, "New")]


def test_refresh_validates_config_before_writing(spark, awkward, tmp_path):
    with pytest.raises(ConfigurationError):
        refresh(spark, awkward, None)
    with pytest.raises(DictionaryError):
        refresh(spark, awkward, str(tmp_path), country="xb")
    with pytest.raises(SourceError):
        refresh(spark, f"{tmp_path}/missing", str(tmp_path), dictionaries=awkward)
    assert not list(tmp_path.iterdir())
