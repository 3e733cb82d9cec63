"""Tests for deriving dictionary terms from the register's activity descriptions."""

import pytest

from firmroll.operators import curation
from tests.support import make_df, collect_sorted_tuples

ORGANIZATIONS_SCHEMA = "id long, main_activity_code_id int"
ENTRIES_SCHEMA = "organization_id long, description string"


@pytest.mark.parametrize("max_gathered", [0, 2, 100])
def test_terms_count_once_per_organization_regardless_of_entry_count(
    spark, monkeypatch, max_gathered
):
    monkeypatch.setattr(curation, "MAX_GATHERED_ENTRIES", max_gathered)
    # Organization 5 has a duplicate row, so it counts twice.
    organizations = [(1, 10), (2, 10), (3, 20), (4, None), (5, 30), (5, 30), (None, 10)]
    descriptions = {
        1: [
            "Bread bread and cakes",
            "bread and cakes",
            "bread and cakes",
            "flour",
            None,
        ],
        2: ["BREAD and", "mills", ""],
        3: ["cakes cakes", "cakes"],
        4: ["cakes flour"],
        5: ["steel"],
        6: ["mills"],
        None: ["flour mills"],
    }
    entries = [
        (org_id, text) for org_id, texts in descriptions.items() for text in texts
    ]
    terms_df = curation.derive_terms(
        make_df(spark, ORGANIZATIONS_SCHEMA, organizations),
        make_df(spark, ENTRIES_SCHEMA, entries),
    )
    assert sorted(collect_sorted_tuples(terms_df)) == [
        (10, "10", 2, "bread"),
        (30, "30", 2, "steel"),
    ]


def test_derive_terms_avoids_shuffle_on_organization_and_term(spark):
    terms_df = curation.derive_terms(
        make_df(spark, ORGANIZATIONS_SCHEMA, [(1, 10)]),
        make_df(spark, ENTRIES_SCHEMA, [(1, "bread and cakes")]),
    )
    plan = terms_df._jdf.queryExecution().executedPlan().toString()
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles
    assert not [
        line for line in shuffles if "organization_id" in line and "term" in line
    ]
