import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmroll.errors import ConfigurationError
from firmroll.llm import queries
from firmroll.llm.fill_in_middle import SentinelTokens, fill_in_middle, restore_text
from firmroll.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_explain_output, read_rows

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t-\r]*[ \t-\r]|[^ \t-\r]+",
    "character": r"(?s).",
}
RESULT_COLUMNS = ["n", "form", "prefix_chars", "middle_chars", "output"]


def reference_fim_transform(
    doc_id, text, unit="line", percent=100, markers=SentinelTokens()
) -> tuple:
    units = re.findall(UNIT_PATTERNS[unit], text := text or "")
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if (
        not text
        or any(marker in text for marker in markers)
        or draws[2] % 100 >= percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    context = [markers.prefix + prefix, markers.suffix + suffix]
    form, context = ("spm", context[::-1]) if draws[3] % 100 < 50 else ("psm", context)
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join([*context, markers.middle, middle]),
    )


@given(
    st.lists(st.integers(0, 7), max_size=40),
    st.sets(st.integers(0, 7)),
    st.integers(1, 16),
)
def test_rank_and_select_match_brute_force(symbols, query_symbols, repeats):
    symbols = np.array(symbols * repeats, np.uint8)
    matrix = WaveletMatrix.of(symbols, 3)
    matches = np.isin(symbols, list(query_symbols))
    assert matrix.rank(query_symbols, np.arange(len(symbols) + 1)).tolist() == [
        0,
        *np.cumsum(matches),
    ]
    counts = np.arange(matches.sum() + 2)
    positions = matrix.select(
        query_symbols, counts, 0 * counts, 0 * counts + len(symbols)
    )
    assert positions.tolist() == [0, *(np.flatnonzero(matches) + 1), len(symbols)]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"unit": "word", "percent": 70},
        {"unit": "character", "markers": SentinelTokens("«", "S>", "»")},
    ],
)
def test_edge_case_rows_match_regex_reference_and_round_trip(spark, settings):
    rng = Random(1)
    pieces = ["\n", "\n", "\r", " ", "é", "🐝", " ", "<", "S", "M>", "<P", ">"]
    texts = ["".join(rng.choices(pieces, k=n % 20)) for n in range(400)]
    rows = make_edge_case_rows() + list(enumerate(texts, 2**40))
    result = fill_in_middle(
        with_conflicting_columns(documents(spark, rows), "form", "n"),
        seed=7,
        **settings,
    )
    restored_col = restore_text(
        F.col("output"), F.col("form"), settings.get("markers", SentinelTokens())
    )
    result_rows = collect_and_check_passthrough(
        result.withColumn("back", restored_col), len(rows)
    )
    for row in result_rows:
        assert tuple(map(row.get, RESULT_COLUMNS)) == reference_fim_transform(
            row["doc_id"], row["text"], **settings
        )
        assert row["back"] == (row["text"] or "")
    assert {row["form"] for row in result_rows if row["text"]} == {
        "plain",
        "psm",
        "spm",
    }
    assert any(row["middle_chars"] == 0 for row in result_rows)
    assert "Exchange" not in get_explain_output(result)
    assert fill_in_middle(documents(spark, []), **settings).isEmpty()


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<M>"), ("|p|", "<S>", "<M>"), ("", "s", "m")]
)
def test_rejects_ambiguous_sentinel_tokens(spark, markers):
    with pytest.raises(ConfigurationError):
        fill_in_middle(documents(spark, []), markers=SentinelTokens(*markers))


def test_job_returns_output_and_text_digests(spark, sample):
    expected = []
    for doc in read_rows(sample, "documents"):
        *metadata, output = reference_fim_transform(doc["doc_id"], doc["text"])
        digests = (
            sha256(text.encode()).hexdigest() for text in (output, doc["text"] or "")
        )
        expected.append((doc["doc_id"], *metadata, *digests))
    assert_same_rows(queries.infilling_examples(spark, sample), expected)
