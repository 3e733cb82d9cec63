"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from firmroll.operators import sketches
from firmroll.plans import history, history_sql
from firmroll.sources.store import TableStore
from tests.support import (
    collect_dicts,
    run_sql,
    get_sample_folder,
    collect_sorted_tuples,
)


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else get_sample_folder(request.param)


def test_yearly_and_range_distinct_counts_are_within_tolerance(spark, folder, tmp_path):
    yearly_counts = collect_dicts(run_sql(folder, history_sql.EXACT_YEARLY_FILERS))
    exact_by_year = {row["start_year"]: row for row in yearly_counts}
    estimates = collect_dicts(
        history.approx_yearly_filers(spark, folder, str(tmp_path))
    )
    assert sorted(row["start_year"] for row in estimates) == sorted(exact_by_year)
    for row in estimates:
        assert row["n_entries"] == exact_by_year[row["start_year"]]["n_entries"]
        assert row == pytest.approx(exact_by_year[row["start_year"]], rel=0.05, abs=2)

    summaries_df = TableStore(spark, str(tmp_path)).current().read("yearly_summaries")
    range_count_sql = """SELECT count(DISTINCT organization_id) FROM activity_entries
        WHERE year(effective_from) BETWEEN 2010 AND 2015"""
    estimate = (
        sketches.estimate_range_counts(summaries_df, 2010, 2015).first().n_organizations
    )
    assert estimate == pytest.approx(
        collect_sorted_tuples(run_sql(folder, range_count_sql))[0][0], rel=0.05, abs=2
    )


def test_common_activities_include_frequent_and_exclude_rare_items(spark, folder):
    exact_counts = dict(
        collect_sorted_tuples(run_sql(folder, history_sql.EXACT_ACTIVITY_COUNTS))
    )
    total = sum(exact_counts.values())
    estimates = collect_sorted_tuples(history.approx_common_activities(spark, folder))
    names = [activity for activity, _, _ in estimates]
    assert len(names) == len(set(names))
    assert {
        activity for activity, n in exact_counts.items() if n >= 0.002 * total
    } <= set(names)
    for activity, estimate, n_total in estimates:
        assert n_total == total
        assert (
            exact_counts[activity]
            >= 0.001 * total
            >= abs(estimate - exact_counts[activity])
        )


def test_lifetime_quantiles_are_observed_values_within_rank_error(spark, folder):
    groups = collect_sorted_tuples(run_sql(folder, history_sql.ENTRY_LIFETIMES))
    lifetimes_by_group = {(kind, year): days for kind, year, days in groups}
    estimates = collect_dicts(history.approx_entry_lifetimes(spark, folder))
    assert len(estimates) == len(lifetimes_by_group)
    for row in estimates:
        days = lifetimes_by_group[row["kind"], row["end_year"]]
        assert (row["n_entries"], row["max_days"]) == (len(days), days[-1])
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in days
            assert bisect_left(days, row[name]) / len(days) <= quantile + 0.01
            assert bisect_right(days, row[name]) / len(days) >= quantile - 0.01
