import os
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from firmroll.errors import ConfigurationError
from firmroll.llm import queries
from firmroll.llm.token_counts import TokenizerFile, count_tokens
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, collect_sorted_tuples

BYTES, WORDS, PIECES = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
)
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTES)
PER_WORD_COUNTER = TokenizerFile.read(BYTES).counter()
EDGE_CASE_FRAGMENTS = [
    *" " * 4,
    *"\n\t\x1c\x85\xa0 　᠎aé1.'s🐝",
    "<|endoftext|>",
    "'ll",
]


def n_tokens(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_counts_match_full_text_encoding(texts):
    assert PER_WORD_COUNTER(REFERENCE_TOKENIZER, pa.array(texts)).tolist() == list(
        map(n_tokens, texts)
    )


def test_edge_case_row_counts_match_reference_tokenizer(spark, tmp_path):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_tokens", "content_digest", "holder"
    )
    counts_df = count_tokens(docs_df, TokenizerFile.read(BYTES), f"{tmp_path}/new")
    collect_and_check_passthrough(counts_df)
    expected = [
        (doc_id, len((text or "").encode()), n_tokens(text))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    n_encoded = spark.sparkContext.accumulator(0)

    class SpyTokenizerFile(TokenizerFile):
        def counter(self):
            count_fn = TokenizerFile.counter(self)
            return lambda model, texts: n_encoded.add(len(texts)) or count_fn(
                model, texts
            )

    def run_and_get_cache_stats(*texts: str | None) -> tuple[int, int]:
        docs_df = documents(spark, enumerate(texts))
        counts_df = count_tokens(
            docs_df.union(docs_df), SpyTokenizerFile.read(BYTES), str(tmp_path)
        )
        assert_same_rows(
            counts_df.select("n_tokens"), [(n_tokens(text),) for text in texts] * 2
        )
        return n_encoded.value, spark.read.parquet(str(tmp_path)).count()

    assert run_and_get_cache_stats("a b", "a b", "", None) == (2, 2)
    assert run_and_get_cache_stats("", "a b") == (2, 2)
    assert run_and_get_cache_stats("a b", "a  b") == (3, 3)


def test_shared_cache_is_keyed_by_tokenizer(spark, tmp_path):
    text = make_prose(Random(1), 40)
    expected = {
        BYTES: n_tokens(text),
        WORDS: len(Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False)),
        PIECES: len(SentencePieceProcessor(model_file=PIECES).encode(text)),
    }
    for path, count in expected.items():
        docs_df = documents(spark, [(1, text)])
        counts_df = count_tokens(docs_df, TokenizerFile.read(path), str(tmp_path))
        assert collect_sorted_tuples(counts_df.select("n_tokens")) == [(count,)]
    with pytest.raises(ConfigurationError):
        TokenizerFile.read("vocabulary.txt")


def test_empty_input_returns_no_counts(spark, tmp_path):
    counts_df = count_tokens(
        documents(spark, []), TokenizerFile.read(BYTES), f"{tmp_path}/new"
    )
    assert counts_df.isEmpty()


def test_token_counts_query_flags_documents_exceeding_context_length(spark, sample):
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row in read_rows(sample, "documents")
        for count in [n_tokens(row["text"])]
    ]
    assert_same_rows(queries.token_counts(spark, sample), expected)
