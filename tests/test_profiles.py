"""Test profile consolidation against hand-computed results to catch bugs shared with the SQL."""

import re
from datetime import date

import pytest

from firmroll import schemas
from firmroll.operators import profiles
from firmroll.register import Register
from firmroll.session import ACTIVITY_COLLATION, MAX_GROUP_ROWS
from tests.support import (
    assert_same_rows,
    get_explain_output,
    make_df,
    collect_sorted_tuples,
    utc,
)

Y2020 = date(2020, 1, 1)
Y2021 = date(2021, 1, 1)
Y2999 = date(2999, 1, 1)


def make_register(spark, cases: list[dict]) -> Register:
    """Build a register where case n overrides organization n's defaults: active, ICO n, one name."""
    tables = {name: [] for name in schemas.REGISTER_SCHEMAS} | {
        "activity_codes": [(1, "Trade")]
    }
    for org_id, case in enumerate(cases):
        defaults = {
            "organizations": [{}],
            "identifier_entries": [{"ipo": org_id}],
            "name_entries": [{"name": "Usual"}],
        }
        for name, rows in (defaults | case).items():
            keys = {
                "id": org_id,
                "organization_id": org_id,
                "source_register": "trades",
            }
            for row in rows:
                tables[name].append(keys | {"entry_id": len(tables[name])} | row)
    return Register(
        **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def names(*entries: tuple) -> dict:
    return {
        "name_entries": [
            {"name": name, "effective_from": start} for name, start in entries
        ]
    }


def test_profiles_exclude_ineligible_organizations_and_use_latest_name(spark):
    excluded_cases = [
        {"organizations": [{"terminated_on": Y2999}]},
        {"organizations": [{"deleted_at": utc(2020, 1, 1)}]},
        {"organizations": [{"source_register": None}]},
        {"identifier_entries": [{"ipo": None}, {"ipo": 5, "effective_to": Y2999}]},
        {"name_entries": [{"name": "Ends later", "effective_to": Y2999}]},
        names(("Older", Y2020), (None, Y2021)),
        names(("Older", Y2020), ("", Y2021)),
    ]
    included_cases = {
        "Usual": {"organizations": [{"source_register": ""}]},
        "Newer": names(("Newer", Y2021), ("Older", Y2020)),
        "Future": names(("Future", Y2999), ("Present", Y2020)),
        "Undated": names(("Undated", None), ("Dated", Y2021)),
        "Higher id": names(("Lower id", Y2020), ("Higher id", Y2020)),
        " ": names((" ", Y2020)),
    }
    profiles_df = profiles.company_profiles(
        make_register(spark, [*included_cases.values(), *excluded_cases])
    )
    assert_same_rows(
        profiles_df.select("organization_id", "business_name"),
        list(enumerate(included_cases)),
    )


def test_icos_are_padded_or_truncated_and_deduplicated_by_highest_organization_id(
    spark,
):
    cases = [
        {"identifier_entries": [{"ipo": 123}, {"ipo": 123}, {"ipo": 12345678}]},
        {"identifier_entries": [{"ipo": 123456789}]},
        {"identifier_entries": [{"ipo": 123}]} | names(("", Y2020)),
    ]
    register = make_register(spark, cases)
    assert_same_rows(
        profiles.company_profiles(register).select("organization_id", "ico"),
        [(0, "00000123"), (0, "00000123"), (0, "12345678"), (1, "12345678")],
    )
    assert_same_rows(
        profiles.build_current_companies(register).select(
            "organization_id", "ico", "n_rows"
        ),
        [(0, "00000123", 2), (1, "12345678", 2)],
    )


def test_profiles_distinguish_null_and_empty_attributes(spark):
    cases = [
        {"organizations": [{"main_activity_code_id": 1}]},
        {"organizations": [{"main_activity_code_id": 9}], "address_entries": [{}]},
        {"activity_entries": [{"description": None}]},
        {"activity_entries": [{"description": ""}]},
        {
            "activity_entries": [
                {"description": text} for text in ("b", None, "a", "a", "")
            ]
        },
    ]
    profiles_df = profiles.company_profiles(make_register(spark, cases))
    assert_same_rows(
        profiles_df.select(
            "organization_id", "sector", "address", "business_activity", "latitude"
        ),
        [
            (0, "Trade", None, None, None),
            (1, None, "", None, None),
            (2, None, None, None, None),
            (3, None, None, "", None),
            (4, None, None, "; a; a; b", None),
        ],
    )


def test_format_addresses(spark):
    cases = {
        "Dlhá 12/3A, 811 01 Nitra, I, SK": (
            None,
            "Dlhá",
            12,
            "3A",
            "811 01",
            "Nitra",
            "I",
            "SK",
        ),
        "Hlavná 3A, Nitra": (None, "Hlavná", None, "3A", None, "Nitra", "", None),
        "12, Lúky, SK": (None, None, 12, "", None, "Lúky", None, "SK"),
        "Hlavná 0/5": (None, "Hlavná", 0, "5/"),
        "": ("", "Hlavná", 1, "2"),
        " , SK": (None, " ", None, "/", " ", None, " ", "SK"),
        "\u00a0Dlhá": (None, " \u00a0Dlhá "),
    }
    rows = [(n, n, *parts) for n, parts in enumerate(cases.values())]
    entries_df = make_df(spark, "address_entries", rows)
    addresses_df = profiles.format_addresses(entries_df).select("entry_id", "address")
    assert_same_rows(addresses_df, list(enumerate(cases)))


@pytest.mark.parametrize("max_group_rows", [1, 100])
def test_activities_sort_by_code_point_unless_collation_is_set(
    spark, configure, max_group_rows
):
    configure(MAX_GROUP_ROWS, max_group_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(1, text) for text in ("chata", "čaj", "Z", "hrad")]
    entries_df = make_df(spark, "activity_entries", rows)
    assert collect_sorted_tuples(profiles.concat_activities(entries_df)) == [
        (1, "Z; chata; hrad; čaj", 4)
    ]
    configure(ACTIVITY_COLLATION, "sk")
    assert collect_sorted_tuples(profiles.concat_activities(entries_df)) == [
        (1, "čaj; hrad; chata; Z", 4)
    ]


def test_as_of_end_date_is_inclusive_for_entries_and_exclusive_for_organizations(spark):
    cases = [
        {
            "name_entries": [
                {"name": "Then", "effective_from": Y2020, "effective_to": Y2020}
            ]
        },
        {"organizations": [{"established_on": Y2020, "terminated_on": Y2021}]},
    ]
    states = profiles.get_states_as_of(
        make_register(spark, cases), [date(2019, 12, 31), Y2020, Y2021]
    )
    companies_df = profiles.build_companies(states, ["as_of"]).select(
        "as_of", "business_name"
    )
    assert_same_rows(companies_df, [(Y2020, "Then"), (Y2020, "Usual")])


def test_skewed_organization_does_not_reshuffle_other_organizations(spark, configure):
    configure(MAX_GROUP_ROWS, 10)
    rows = [
        (org_id, f"trade {n}")
        for org_id in range(100)
        for n in range(5 if org_id else 12)
    ]
    activities_df = profiles.concat_activities(
        make_df(spark, "activity_entries", [*rows, (0, None)])
    )
    actual = {
        org_id: (text, n_entries) for org_id, text, n_entries in activities_df.collect()
    }
    assert actual[0] == ("; ".join(sorted(f"trade {n}" for n in range(12))), 13)
    assert len(actual) == 100 and actual[1] == (
        "; ".join(f"trade {n}" for n in range(5)),
        5,
    )
    shuffle_rows_pattern = r"ShuffleQueryStage.*rowCount=(\d+)\)\n[ :+-]*Exchange"
    shuffle_row_counts = re.findall(
        shuffle_rows_pattern, get_explain_output(activities_df)
    )
    assert 100 <= sum(map(int, shuffle_row_counts)) < 250


def test_text_join_uses_skew_routing_only_when_identifier_count_exceeds_limit(
    spark, configure
):
    case = {
        "identifier_entries": [{"ipo": ico} for ico in range(3)],
        "activity_entries": [{"description": "trade"}],
    }
    register = make_register(spark, [case])
    expected = [(f"{ico:08}", "trade", None) for ico in range(3)]
    for max_rows, is_routed in (3, False), (2, True):
        configure(MAX_GROUP_ROWS, max_rows)
        companies_df = profiles.build_current_companies(register)
        assert ("_route" in get_explain_output(companies_df)) == is_routed
        assert_same_rows(
            companies_df.select("ico", "business_activity", "address"), expected
        )
