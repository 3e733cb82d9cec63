import pytest

from firmroll.llm.rows import apply_bloom_filter
from tests.support import get_explain_output


@pytest.mark.parametrize(("n_words", "n_passing"), [(1, 9000), (1 << 17, 1000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, n_passing
):
    monkeypatch.setattr("firmroll.llm.rows.FILTER_WORDS", n_words)
    df = spark.range(9000)
    keys_df = spark.range(0, 9000, 9)
    filtered_df = apply_bloom_filter(df, keys_df, "id")
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() == n_passing
    assert "BroadcastHashJoin LeftSemi" in get_explain_output(filtered_df)
