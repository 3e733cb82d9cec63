from dataclasses import replace
from datetime import date
from operator import methodcaller

import pytest

from firmroll import schemas
from firmroll.errors import SourceError
from firmroll.plans.snapshots import snapshot_incremental_refresh
from firmroll.plans.tagging_sql import COMPANY_KEYWORDS
from firmroll.publishing.incremental import apply_delivery, merge_changes
from firmroll.register import Register
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.store import TableStore
from tests.awkward import DICTIONARIES
from tests.support import (
    assert_same_rows,
    append_table_file,
    make_df,
    make_named_register,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    utc,
    write_tables,
)

BEFORE, AFTER = utc(2025, 1, 1), utc(2025, 7, 1)


def test_incremental_deliveries_match_full_refresh(spark, awkward, tmp_path):
    store = TableStore(spark, str(tmp_path))
    dictionary = load_dictionary(spark, awkward)
    tables = {name: read_rows(awkward, name) for name in schemas.REGISTER_SCHEMAS}
    for part in range(3):
        rows = {name: table[part::3] for name, table in tables.items()}
        rows["activity_codes"] = tables["activity_codes"]
        delivery = Register(
            **{name: make_df(spark, name, rows[name]) for name in tables}
        )
        companies_df = apply_delivery(
            store, f"part {part}", delivery, dictionary, AFTER
        )
    expected = run_sql(awkward, COMPANY_KEYWORDS)
    assert_same_rows(companies_df.drop("changed_at"), expected)

    version_before_replay = store.current().number
    apply_delivery(store, "part 2", delivery, dictionary, AFTER)
    assert store.current().number == version_before_replay


def test_appended_entries_can_update_remove_or_reassign_company(
    spark, awkward, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    dictionary = load_dictionary(spark, awkward)
    base = [
        (1, "Untouched"),
        (2, "Same"),
        (3, "Old"),
        (4, "Leaver"),
        (5, "Heir"),
        (5, "Owner"),
    ]
    apply_delivery(store, "base", make_named_register(spark, base), dictionary, BEFORE)
    new_names = {1: "Same", 2: "Hotel", 3: "", 5: None}
    entries = [
        (100 + org_id, org_id, name, date(2025, 3, 1))
        for org_id, name in new_names.items()
    ]
    names_df = make_df(spark, "name_entries", entries)
    delivery = replace(make_named_register(spark, []), name_entries=names_df)
    companies_df = apply_delivery(store, "renamings", delivery, dictionary, AFTER)
    assert collect_sorted_tuples(
        companies_df.select("ico", "business_name", "keywords", "changed_at")
    ) == [
        ("00000001", "Untouched", [], BEFORE),
        ("00000002", "Same", [], BEFORE),
        ("00000003", "Hotel", ["lodging"], AFTER),
        ("00000005", "Heir", [], AFTER),
    ]


def test_incremental_refresh_ingests_new_files_regardless_of_row_timestamps(
    spark, tmp_path
):
    tables = {
        "organizations": [{"id": 1, "source_register": "trades"}],
        "identifier_entries": [(1, 42)],
        "name_entries": [(1, 1, "Name")],
        "activity_entries": [(1, "undated"), (1, "a", None, None, BEFORE)],
        "keyword_dictionaries": DICTIONARIES,
    }
    folder = write_tables(tmp_path / "in", tables)
    store = TableStore(spark, f"{tmp_path}/out")

    def run_refresh() -> list[tuple]:
        companies_df = snapshot_incremental_refresh(spark, folder, output=store.root)
        return collect_sorted_tuples(companies_df.select("business_activity"))

    assert run_refresh() == run_refresh() == [("a; undated",)]
    assert store.current().number == 2
    timestamps = {"late": utc(2020, 1, 1), "timeless": None, "future": utc(2035, 1, 1)}
    append_table_file(
        folder,
        "activity_entries",
        [(1, text, None, None, ts) for text, ts in timestamps.items()],
    )
    assert run_refresh() == [("a; future; late; timeless; undated",)]
    append_table_file(folder, "activity_entries", [(1, "b", None, None, AFTER)])
    assert run_refresh() == collect_sorted_tuples(
        run_sql(folder, COMPANY_KEYWORDS).select(["business_activity"])
    )

    (tmp_path / "in/activity_entries.parquet/1.parquet").touch()
    with pytest.raises(SourceError, match="has changed since it was received"):
        run_refresh()


def test_single_key_delivery_reads_and_writes_at_most_one_bucket_per_table(
    spark, awkward, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    dictionary = load_dictionary(spark, awkward)
    base = make_named_register(spark, [(ico, "Bar") for ico in range(60)])
    apply_delivery(store, "base", base, dictionary, BEFORE)
    before = store.current().tables
    original_read = TableStore.read
    scans = []

    def spy_read(self, table):
        scans.append({folder.rpartition("/")[2] for folder in table.folders})
        return original_read(self, table)

    monkeypatch.setattr(TableStore, "read", spy_read)
    names_df = make_df(spark, "name_entries", [(100, 7, "Hotel", date(2025, 3, 1))])
    delivery = replace(make_named_register(spark, []), name_entries=names_df)
    companies_df = apply_delivery(store, "renaming", delivery, dictionary, AFTER)
    *delivery_scans, _ = scans
    assert max(map(len, delivery_scans)) == 1
    for name, table in store.current().tables.items():
        assert len(set(table.folders) - set(before[name].folders)) <= 1
    assert collect_sorted_tuples(
        companies_df.filter("business_name = 'Hotel'").select("ico")
    ) == [("00000007",)]


def test_inserts_do_not_rewrite_register_and_change_report_reads_one_bucket(
    spark, awkward, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    dictionary = load_dictionary(spark, awkward)
    register = make_named_register(spark, [(ico, "Bar") for ico in range(200)])
    for half in range(2):
        before = store.current().tables
        delivery = register.narrow(
            methodcaller("where", f"id % 2 = {half}"),
            methodcaller("where", f"organization_id % 2 = {half}"),
        )
        companies_df = apply_delivery(
            store, f"half {half}", delivery, dictionary, AFTER
        )
    assert companies_df.count() == 200
    after = store.current().tables
    rewritten = {
        name for name in before if set(before[name].folders) - set(after[name].folders)
    }
    assert rewritten == {"companies"}

    original_read, scanned = TableStore.read, set()
    monkeypatch.setattr(
        TableStore,
        "read",
        lambda s, t: scanned.update(t.folders) or original_read(s, t),
    )
    names_df = make_df(spark, "name_entries", [(7, 7, "Hotel")])
    changes = replace(make_named_register(spark, []), name_entries=names_df)
    report_df = merge_changes(store, changes, dictionary, AFTER)
    assert collect_sorted_tuples(report_df.select("ico", "change")) == [
        ("00000007", "changed")
    ]
    assert len(scanned & set(after["companies"].folders)) == 1


def test_merge_changes_closes_updates_and_reassigns_entries_idempotently(
    spark, awkward, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    dictionary = load_dictionary(spark, awkward)
    base = [(1, "Closed"), (2, "Renumbered"), (3, "Typo"), (4, "Misfiled"), (5, "Same")]
    apply_delivery(store, "base", make_named_register(spark, base), dictionary, BEFORE)
    terminated_org = {
        "id": 0,
        "source_register": "trades",
        "terminated_on": date(2025, 2, 1),
    }
    changes = replace(
        make_named_register(spark, []),
        organizations=make_df(spark, "organizations", [terminated_org]),
        identifier_entries=make_df(spark, "identifier_entries", [(1, 9), (4, 5)]),
        name_entries=make_df(
            spark, "name_entries", [(2, 2, "Hotel"), (3, 77, "Misfiled")]
        ),
    )
    report_df = merge_changes(store, changes, dictionary, AFTER)
    assert collect_sorted_tuples(
        report_df.select("ico", "change", "business_name")
    ) == [
        ("00000001", "removed", "Closed"),
        ("00000002", "removed", "Renumbered"),
        ("00000003", "changed", "Hotel"),
        ("00000004", "removed", "Misfiled"),
        ("00000009", "added", "Renumbered"),
    ]
    assert merge_changes(store, changes, dictionary, AFTER).isEmpty()
    assert store.current().read("identifier_entries").count() == len(base)
