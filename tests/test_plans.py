"""Check that every plan expressible in SQL exactly matches its reference query."""

from importlib import import_module

import pytest

from firmroll.errors import EmptyLoadError
from firmroll.plans import snapshots_sql
from firmroll.plans.catalog import PLANS
from firmroll.session import MAX_DICTIONARY_BYTES
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, collect_dicts, run_sql, write_tables


def get_plan_sql(name: str) -> str | None:
    try:
        return getattr(
            import_module(f"{PLANS[name].__module__}_sql"), name.upper(), None
        )
    except ModuleNotFoundError:
        return None


PLANS_WITH_SQL = [name for name in PLANS if get_plan_sql(name)]
# Plans that branch on the data, iterate or persist state are most likely to fail on empty input.
STATEFUL_PLANS = [
    "standby_load",
    "register_import",
    "register_quality_report",
    "core_terms",
    "large_dictionary_keywords",
    "segment_contact_export",
    "contact_groups",
    "activity_bundles",
    "stream_company_upsert",
    "stream_company_profiles",
    "stream_filing_sessions",
]
CORE_PLANS = [
    "company_profiles",
    "company_keywords",
    "dictionary_rules",
    "document_keywords",
]


@pytest.mark.parametrize(
    ("name", "tables"),
    [(name, "awkward") for name in PLANS_WITH_SQL]
    + [(name, "empty") for name in STATEFUL_PLANS]
    + [(name, "sample") for name in CORE_PLANS],
)
def test_plan_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    expected = run_sql(folder, get_plan_sql(name))
    assert tables == "empty" or len(expected) > 0
    assert_same_rows(PLANS[name](spark, folder), expected)


@pytest.mark.parametrize(
    "name", ["term_matches", "client_profile_keywords", "large_dictionary_keywords"]
)
def test_plan_matches_sql_when_dictionary_exceeds_broadcast_limit(
    spark, configure, awkward, name
):
    configure(MAX_DICTIONARY_BYTES, 10)
    assert_same_rows(PLANS[name](spark, awkward), run_sql(awkward, get_plan_sql(name)))


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_refresh_publishes_tagged_register(spark, request, tables):
    folder = request.getfixturevalue(tables)
    published = PLANS["snapshot_refresh"](
        spark, folder, allow_empty=tables == "empty"
    ).toArrow()
    assert_same_rows(
        published.drop("batch_id"), run_sql(folder, snapshots_sql.REFRESHED_COMPANIES)
    )
    assert len(published["batch_id"].unique()) == min(1, len(published))


@pytest.mark.parametrize("name", ["snapshot_refresh", "snapshot_first_load"])
def test_plan_rejects_empty_load_by_default(spark, empty, name):
    with pytest.raises(EmptyLoadError):
        PLANS[name](spark, empty)


def test_reports_read_live_slot_after_refresh(spark, awkward, tmp_path):
    target = str(tmp_path / "target")
    for _ in range(2):
        published = collect_dicts(
            PLANS["snapshot_refresh"](spark, awkward, output=target)
        )
    assert {row["slot"] for row in published} == {"B"}
    companies = [row | {"row_type": "company"} for row in published]
    live_tables = {"companies_a": companies, "company_cache": published}
    export_dir = write_tables(
        tmp_path / "export", make_edge_case_tables() | live_tables
    )
    for name in ("term_usage", "segment_sizes", "keyword_drift"):
        assert_same_rows(
            PLANS[name](spark, awkward, target=target),
            run_sql(export_dir, get_plan_sql(name)),
        )
    segment_sizes = PLANS["segment_sizes"]
    assert_same_rows(segment_sizes(spark, target), segment_sizes(spark, export_dir))


def test_first_load_populates_slot_b_and_preserves_slot_a_batch_id(spark, awkward):
    states = PLANS["snapshot_first_load"](spark, awkward).toArrow()
    assert_same_rows(
        states.drop("batch_id"), run_sql(awkward, snapshots_sql.FIRST_LOAD_STATES)
    )
    batch_ids = {
        (row["phase"], row["slot"]): row["batch_id"] for row in states.to_pylist()
    }
    assert batch_ids["setup", "A"] == batch_ids["loaded", "A"]
    assert len(set(batch_ids.values())) == 3


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in PLANS
        if name not in PLANS_WITH_SQL and not name.startswith("snapshot")
    ],
)
def test_plan_without_reference_sql_returns_no_rows_for_empty_input(spark, empty, name):
    assert PLANS[name](spark, empty).isEmpty()
