from collections import Counter
from itertools import combinations
from math import exp, log
from random import Random
from statistics import fmean
from zlib import crc32

import pytest

from firmroll.errors import SourceError
from firmroll.llm import queries
from firmroll.llm.language_id import identify_languages, train_language_profiles
from tests.llm.support import (
    SYLLABLES,
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import collect_dicts, read_rows, get_sample_folder

# Three synthetic languages; the first two share some syllables.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "ba de sch ung eit zwö".split(),
    "cc": "да не по ий".split(),
}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(1)
    rows = [
        (0, make_prose(rng, 300, syllables), lang)
        for lang, syllables in LANGUAGES.items()
    ]
    return train_language_profiles(
        documents(spark, [*rows, (0, "12 34", "digits"), (0, "zzz", None)])
    )


def run_language_id(spark, profiles, texts: list, **options) -> list[dict]:
    docs = documents(spark, enumerate(texts))
    return collect_dicts(
        identify_languages(docs, profiles, **options).orderBy("doc_id")
    )


def extract_ngrams(word: str) -> list[str]:
    padded = f" {word.rstrip('.')} "
    return [
        padded[i : i + order]
        for order in range(1, 5)
        for i in range(len(padded) - order + 1)
    ]


def fit_best_mixture(text: str, counts: dict[str, Counter]) -> dict[str, float]:
    """Fit a word-level mixture per language subset and return the best by penalised likelihood."""
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}
    smoothing = 0.1 * len(totals) / sum(totals.values())
    likelihoods = []
    for ngrams in map(extract_ngrams, text.split()):
        log_probs = {
            k: sum(log(counts[k][ngram] / totals[k] + smoothing) for ngram in ngrams)
            for k in counts
        }
        likelihoods.append(
            {
                k: max(exp((log_prob - max(log_probs.values())) / 4), 1e-3)
                for k, log_prob in log_probs.items()
            }
        )

    def fit(langs: tuple[str, ...]) -> tuple[float, dict[str, float]]:
        shares = dict.fromkeys(langs, 1 / len(langs))
        for _ in range(50):
            marginals = [
                sum(shares[lang] * probs[lang] for lang in langs)
                for probs in likelihoods
            ]
            for lang in langs:
                shares[lang] *= fmean(
                    probs[lang] / marginal
                    for probs, marginal in zip(likelihoods, marginals)
                )
        return (
            sum(map(log, marginals)) - 3 * log(1 + len(likelihoods)) * len(langs),
            shares,
        )

    subsets = (
        langs
        for size in range(1, len(counts) + 1)
        for langs in combinations(counts, size)
    )
    return max(map(fit, subsets), key=lambda result: result[0])[1]


def test_language_selection_matches_brute_force(spark):
    rng = Random(3)
    train_texts = {
        lang: make_prose(rng, 300, syllables) for lang, syllables in LANGUAGES.items()
    }
    counts = {
        lang: Counter(sum(map(extract_ngrams, text.split()), []))
        for lang, text in train_texts.items()
    }
    trained_profiles = train_language_profiles(
        documents(spark, [(0, text, lang) for lang, text in train_texts.items()])
    )
    sizes = [rng.sample([40, *rng.choices([0, 1, 12, 30], k=2)], 3) for _ in range(30)]
    texts = [
        " ".join(map(make_prose, [rng] * 3, word_counts, LANGUAGES.values()))
        for word_counts in sizes
    ]
    for row, text in zip(run_language_id(spark, trained_profiles, texts), texts):
        shares = {entry["lang"]: entry["share"] for entry in row["languages"]}
        assert shares == pytest.approx(fit_best_mixture(text, counts), abs=0.01)


def test_estimates_proportions_and_ignores_single_foreign_word(spark, profiles):
    rng = Random(2)
    mixes = [{"bb": 200}, {"aa": 140, "cc": 60}, {"cc": 100, "bb": 60, "aa": 40}]
    mixes.append({"aa": 199, "cc": 1})
    texts = [
        " ".join(make_prose(rng, n, LANGUAGES[lang]) for lang, n in mix.items())
        for mix in mixes
    ]
    for row, mix in zip(
        run_language_id(spark, profiles, texts), [*mixes[:3], {"aa": 200}]
    ):
        shares = {entry["lang"]: entry["share"] for entry in row["languages"]}
        assert list(shares) == list(mix) and row["lang_pred"] == next(iter(mix))
        assert shares == pytest.approx(
            {lang: n / 200 for lang, n in mix.items()}, abs=0.04
        )
        assert row["score"] == pytest.approx(shares[row["lang_pred"]], abs=0.04)
    [low_penalty_row] = run_language_id(spark, profiles, texts[3:], penalty=0.1)
    assert [entry["lang"] for entry in low_penalty_row["languages"]] == ["aa", "cc"]


def test_ignores_case_and_symbols_and_returns_und_without_letters(spark, profiles):
    assert profiles.languages == ["aa", "bb", "cc"]
    rows = run_language_id(
        spark, profiles, ["ZWÖUNG!! | 12", "字", None, "", "12 + 3 🐝 ́"]
    )
    assert rows[0]["lang_pred"] == "bb" and rows[1]["lang_pred"] in LANGUAGES
    assert [(r["lang_pred"], r["score"], r["languages"]) for r in rows[2:]] == [
        ("und", 0, [])
    ] * 3


def test_breaks_ties_by_language_order(spark):
    identical_profiles = train_language_profiles(
        documents(spark, [(1, "same words", "y"), (2, "same words", "x")])
    )
    [row] = run_language_id(spark, identical_profiles, ["same"])
    assert (row["lang_pred"], row["score"]) == ("x", 0.5)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()), "score")
    empty_df = documents(spark, [])
    for row in collect_and_check_passthrough(
        identify_languages(docs, train_language_profiles(docs)),
        len(make_edge_case_rows()),
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (("xx", "yy") if has_letter else ("und",))
        assert 0 <= row["score"] <= 1
    empty_profiles = train_language_profiles(empty_df)
    assert {
        row["lang_pred"]
        for row in collect_dicts(identify_languages(docs, empty_profiles))
    } == {"und"}
    assert identify_languages(empty_df, empty_profiles).isEmpty()
    with pytest.raises(SourceError):
        train_language_profiles(docs, max_languages=1)


def test_job_is_accurate_on_held_out_fold(spark):
    folder = get_sample_folder("sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in read_rows(folder, "documents")}
    rows = collect_dicts(queries.document_languages(spark, folder).filter("held_out"))
    assert {row["doc_id"] for row in rows} == {
        doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(row["lang_pred"] == labels[row["doc_id"]] for row in rows) > 0.98 * len(
        rows
    )
