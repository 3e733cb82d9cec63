"""Tests for updating a few keys of a stored table without shuffling the remaining rows."""

import pytest
from pyspark.sql import DataFrameWriter

from firmroll.operators import sifting
from firmroll.operators.keyed import replace_groups
from firmroll.publishing.incremental import apply_delivery
from firmroll.session import MAX_CONCURRENT_WRITERS
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    get_explain_output,
    make_df,
    make_named_register,
    utc,
)


def test_bloom_filter_passes_few_false_positives_to_exact_join(spark):
    keys_df = spark.range(0, 20_000, 100).selectExpr("int(id) AS id")
    candidates_df, unmatched_df = sifting.split_by_bloom_filter(
        spark.range(20_000), keys_df, ["id"]
    )
    assert candidates_df.filter("id % 100 = 0").count() == 200
    assert 20_000 - unmatched_df.count() == candidates_df.count() < 210


@pytest.mark.parametrize("filter_words", [1, sifting.FILTER_WORDS])
def test_anti_join_and_replace_groups_are_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(sifting, "FILTER_WORDS", filter_words)
    old_rows = [(key, "old") for key in [None, *range(200)] * 2]
    new_rows = [(key, "new") for key in [None, *range(0, 300, 2)]]
    stored, changes = (
        make_df(spark, "key int, value string", rows) for rows in (old_rows, new_rows)
    )
    odd_rows = [row for row in old_rows if row[0] and row[0] % 2]
    assert_same_rows(
        sifting.bloom_anti_join(stored, changes, ["key"]),
        odd_rows + [(None, "old")] * 2,
    )
    assert_same_rows(replace_groups(stored, changes, "key"), odd_rows + new_rows)


def test_apply_delivery_writes_buckets_without_rebalance(
    spark, awkward, tmp_path, monkeypatch
):
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def capture_plan(writer, *columns):
        plans.append(get_explain_output(writer._df))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", capture_plan)
    store = TableStore(spark, str(tmp_path))
    dictionary = load_dictionary(spark, awkward)
    register = make_named_register(spark, [(1, "Bar")])
    max_writers = spark.conf.get(MAX_CONCURRENT_WRITERS)
    assert (
        apply_delivery(store, "base", register, dictionary, utc(2025, 1, 1)).count()
        == 1
    )
    assert plans and not any("REBALANCE" in plan for plan in plans)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS) == max_writers
