"""Tests for query plan properties that matter on a large cluster."""

import io
import re
from contextlib import redirect_stdout
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.operators import audits, intervals, skew
from firmroll.operators.skew import (
    skew_join,
    split_large_groups,
    ensure_min_parallelism,
)
from firmroll.plans import history, history_sql, profiles, profiles_sql, tagging
from firmroll.session import MAX_GROUP_ROWS
from tests.support import (
    assert_same_rows,
    get_explain_output,
    make_df,
    make_named_register,
    run_sql,
)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (history.history_gaps_and_overlaps, history_sql.HISTORY_GAPS_AND_OVERLAPS),
        (history.name_changes, history_sql.NAME_CHANGES),
        (history.relocation_flows, history_sql.RELOCATION_FLOWS),
        (profiles.current_activities, profiles_sql.CURRENT_ACTIVITIES),
        (profiles.profiles_as_of, profiles_sql.PROFILES_AS_OF),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_range_partitioned_history_matches_reference_sql(
    spark, configure, awkward, plan, sql
):
    configure(MAX_GROUP_ROWS, 4)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result = plan(spark, awkward)
    assert "_range" in get_explain_output(result)
    assert_same_rows(result, run_sql(awkward, sql))


def test_overlay_selects_top_interval_at_each_boundary_for_small_and_large_groups(
    spark,
):
    rng, spans = Random(1), []
    for key, count in enumerate([1, 30, 4 * intervals.MAX_SPANS_IN_ROW]):
        for _ in range(count):
            start = rng.randrange(5000)
            length = 2 ** rng.randrange(11)
            spans.append((key, start, start + length, rng.randrange(10**6) // length))
    expected = [
        (
            key,
            point,
            max(
                (v for k, a, b, v in spans if k == key and a <= point < b), default=None
            ),
        )
        for key, point in {(span[0], point) for span in spans for point in span[1:3]}
    ]
    df = make_df(spark, "key int, start bigint, stop bigint, height int", spans)
    assert_same_rows(intervals.overlay(df, "key", ["height"]), expected)


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20kb")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20kb")
    configure("spark.sql.shuffle.partitions", 32)
    ids_df = spark.range(0, 90_000, 1, 8)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x")
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        totals_df = joined_df.agg(F.sum("count"), F.max("x"))
        assert totals_df.collect()[0][0] == 30_000**2 + 60_000
        return "skew=true" in get_explain_output(totals_df)

    assert uses_skew_join(skew_join(skewed_df, counts_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(counts_df, "key"))


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_split_large_groups_isolates_only_oversized_groups(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = make_df(spark, "key int", zip([1, 1, 1, 2, 2]))
    assert split_large_groups(df, ["key"], 3) == (df, None)
    small_df, large_df = split_large_groups(df, ["key"], 2)
    assert (small_df.count(), large_df.count()) == (2, 3)


def test_duplicate_check_partition_count_scales_with_history_size(spark, monkeypatch):
    monkeypatch.setattr(audits, "ENTRIES_PER_TASK", 2, raising=False)
    n_tasks = spark.sparkContext.defaultParallelism + 9
    register = make_named_register(
        spark, [(org_id, "Bar") for org_id in range(n_tasks)]
    )
    duplicated = register.narrow(lambda df: df, lambda df: df.union(df))
    report = audits.count_quality_failures(duplicated, date(2025, 1, 1))
    partitioning_pattern = r"hashpartitioning\(organization_id#\w+, name#.*, (\d+)\)"
    assert re.findall(partitioning_pattern, get_explain_output(report)) == [
        str(n_tasks)
    ]
    name_counts = report.filter("table_name = 'name_entries'").select(
        "n_rows", "n_repeats"
    )
    assert_same_rows(name_counts, [(2 * n_tasks, n_tasks)])


def test_ensure_min_parallelism_skips_shuffle_with_enough_partitions(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert ensure_min_parallelism(df) is df


def test_consolidation_pushes_down_filters_and_reduces_before_shuffle(spark, sample):
    plan = get_explain_output(profiles.company_profiles(spark, sample))
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    entry_tables = re.findall(r"Location: .*/(\w+_entries)\.parquet", plan)
    assert set(entry_tables) == set(schemas.ENTRY_TABLES)
    assert sum("IsNull(effective_to)" in line for line in pushed_filters) == len(
        entry_tables
    )
    assert any("IsNull(terminated_on)" in line for line in pushed_filters)
    assert "updated_at" not in plan
    assert "row_number(), 1, Partial" in plan
    assert "Python" not in plan


@pytest.mark.parametrize("query", [profiles.company_profiles, tagging.company_keywords])
def test_each_register_table_is_scanned_once_with_hot_key(
    spark, configure, sample, written, query
):
    configure(MAX_GROUP_ROWS, 4)
    configure("spark.sql.maxMetadataStringLength", 1000)
    result = query(spark, sample)
    result.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    final_plan = stdout.getvalue().partition("== Initial Plan ==")[0]
    assert "_range" in final_plan and not written
    assert sorted(re.findall(r"FileScan .*/(\w+)\.parquet", final_plan)) == sorted(
        schemas.REGISTER_SCHEMAS
    )


def test_tagging_adds_one_vectorized_udf_and_no_shuffle(spark, sample):
    untagged_plan = get_explain_output(tagging.search_texts(spark, sample))
    tagged_plan = get_explain_output(tagging.rule_scores(spark, sample))
    assert tagged_plan.count(") Exchange") == untagged_plan.count(") Exchange")
    assert tagged_plan.count(") ArrowEvalPython") == 1
    assert "Join" not in tagged_plan and "BatchEvalPython" not in tagged_plan
