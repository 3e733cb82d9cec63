"""Language identification with a per-document mixture model (after Lui, Lau and Baldwin, 2014).

Each word is drawn from one language, with a likelihood given by its character n-grams.
Expectation-maximisation (EM) estimates each document's proportions over all languages. Languages
are then selected greedily by proportion, as long as the log-likelihood gain exceeds a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firmroll.errors import SourceError
from firmroll.llm.batches import SLICE_BYTES, sum_arrays, text_udf
from firmroll.llm.rows import with_struct_fields
from firmroll.llm.words import Words, flatten_to_bytes, group_sums, lengths_to_offsets

UNDETERMINED = "und"
MAX_ORDER = 4
SMOOTHING = 0.1
# Odd multiplier (the 64-bit golden ratio constant) for hashing n-grams one character at a time.
GRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Limits how much a single word, such as a name or a loanword, can count against a language.
MIN_LIKELIHOOD_RATIO = 1e-3
# EM has converged for a document when no proportion changes by more than this in one iteration.
TOLERANCE = 1e-3

RESULT_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of the n-gram hash buckets for each of the ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's likelihood per language, relative to its most likely language."""
        n_languages, n_buckets = self.log_probabilities.shape
        totals = np.zeros((n_languages, len(words)), np.float32)
        for buckets, ngram_counts in _hash_ngrams(words, n_buckets):
            for total, profile in zip(totals, self.log_probabilities):
                total += group_sums(profile[buckets], ngram_counts)
        # All n-gram orders cover the same characters, so average their scores instead of summing.
        ratios = np.exp((totals - totals.max(axis=0)) / MAX_ORDER)
        return ratios.clip(min=MIN_LIKELIHOOD_RATIO)


def train_language_profiles(
    docs: DataFrame, n_buckets: int = 131_072, max_languages: int = 256
) -> LanguageProfiles:
    """Train n-gram profiles on every ``text`` with a non-null ``lang``, including duplicate rows.

    The profiles are sent to every task, so more than ``max_languages`` languages raises
    ``SourceError``. Languages whose texts contain no letters are skipped.
    """
    labelled = docs.filter("lang IS NOT NULL").select("text", "lang")
    language_rows = (
        labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise SourceError(f"the documents name more than {max_languages} languages")
    languages = sorted(lang for (lang,) in language_rows)

    def count_ngrams(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for lang in batch["lang"].unique():
            words, codes, _ = _extract_alphabetic_words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            word_counts = np.bincount(codes, minlength=len(words))
            for buckets, ngram_counts in _hash_ngrams(words, n_buckets):
                np.add.at(
                    totals[languages.index(lang.as_py())],
                    buckets,
                    np.repeat(word_counts, ngram_counts),
                )

    counts = sum_arrays(labelled, (len(languages), n_buckets), count_ngrams)
    trained_ids = np.flatnonzero(counts.any(axis=1))
    if not len(trained_ids):
        return LanguageProfiles([], np.zeros((0, n_buckets), np.float32))
    totals = counts[trained_ids].sum(axis=1, keepdims=True)
    # Share one smoothing floor, or unseen n-grams would favour the language with the least text.
    probabilities = counts[trained_ids] / totals + SMOOTHING / totals.mean()
    return LanguageProfiles(
        [languages[n] for n in trained_ids], np.log(probabilities, dtype="float32")
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 3.0
) -> DataFrame:
    """Detect each document's languages and add ``languages``, ``lang_pred`` and ``score``.

    ``languages`` lists the selected languages and their shares, largest first. ``lang_pred`` is the
    top one, and ``score`` is its proportion in the mixture over all languages. Each additional
    language must improve the log likelihood by ``penalty`` times the log of the word count. Ties
    are broken by language name in code point order.

    Null texts and texts without letters get 'und', a score of 0 and no languages, as do all texts
    when ``profiles`` is empty. Only the text is read, without truncation or a shuffle, so ids may
    be null and duplicate rows get identical results. Empty input gives empty output. Other columns
    are preserved unless their names collide with an output column.
    """
    # Scale the slice size, since a slice holds one likelihood per word per language.
    max_bytes = SLICE_BYTES * 8 // max(len(profiles.languages), 8)
    identify_udf = text_udf(
        partial(_identify_batch, profiles=profiles, penalty=penalty),
        RESULT_SCHEMA,
        max_bytes,
    )
    return with_struct_fields(docs, identify_udf("text"))


def _extract_alphabetic_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a dictionary of normalised words, the word codes, and the word count per text.

    Words are lower-cased and stripped to letters and combining marks. The codes and counts exclude
    words without letters.
    """
    words = Words.of(texts)
    distinct, codes = words.encode()
    has_letter = pc.match_substring_regex(distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )[codes]
    normalised = pc.utf8_lower(pc.replace_substring_regex(distinct, r"[^\pL\pM]+", ""))
    return normalised, codes[has_letter], group_sums(has_letter, words.counts)


def _hash_ngrams(
    words: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the padded words' n-gram hash buckets and the n-gram count per word."""
    padded = pc.binary_join_element_wise("", words, "", " ")
    text = flatten_to_bytes(padded)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(padded).to_numpy()
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for order in range(1, MAX_ORDER + 1):
        hashes = (hashes[:-1] + code_points[order - 1 :]) * GRAM_MULTIPLIER
        valid_hashes = hashes[remaining_chars[: len(hashes)] >= order]
        yield ((valid_hashes >> 32) * n_buckets >> 32).view(np.int64), np.maximum(
            lengths - order + 1, 0
        )


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.StructArray:
    words, codes, n_words = _extract_alphabetic_words(texts)
    labels = pa.array([UNDETERMINED, *profiles.languages])
    selected_shares, proportions = np.zeros((2, len(labels), len(texts)))
    if profiles.languages:
        likelihoods = np.take(profiles.likelihoods(words), codes, axis=1)
        mixtures = _select(likelihoods, n_words[n_words > 0], penalty)
        selected_shares[1:, n_words > 0], proportions[1:, n_words > 0] = mixtures
    order = np.argsort(-selected_shares.T, axis=1, kind="stable")
    shares = np.take_along_axis(selected_shares.T, order, axis=1)
    is_selected = shares > 0
    entry_fields = [labels.take(order[is_selected]), shares[is_selected]]
    entries = pa.StructArray.from_arrays(entry_fields, ["lang", "share"])
    fields = {
        "lang_pred": labels.take(order[:, 0]),
        "score": proportions[order[:, 0], np.arange(len(texts))].clip(0, 1),
        "languages": pa.ListArray.from_arrays(
            lengths_to_offsets(is_selected.sum(axis=1)), entries
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _select(
    likelihoods: np.ndarray, n_words: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return proportions over the selected languages and over all, one column per document."""
    n_languages = len(likelihoods)
    proportions, max_loglik = _fit_language_mixture(
        likelihoods, n_words, np.ones((n_languages, len(n_words)))
    )
    ranks = np.argsort(np.argsort(-proportions, axis=0, kind="stable"), axis=0)
    selected_shares, loglik = _fit_language_mixture(likelihoods, n_words, ranks == 0)
    min_gain = penalty * np.log1p(n_words)
    active = np.ones(len(n_words), bool)
    for size in range(2, n_languages + 1):
        # The full mixture is an upper bound for any subset, so most documents stop immediately.
        active &= max_loglik - loglik > min_gain
        if not active.any():
            break
        active_likelihoods = likelihoods.compress(np.repeat(active, n_words), axis=1)
        shares, new_loglik = _fit_language_mixture(
            active_likelihoods,
            n_words[active],
            (proportions * (ranks < size))[:, active],
        )
        accepted = new_loglik - loglik[active] > min_gain[active]
        active[active] = accepted
        selected_shares[:, active], loglik[active] = (
            shares[:, accepted],
            new_loglik[accepted],
        )
    return selected_shares, proportions


def _fit_language_mixture(
    likelihoods: np.ndarray, n_words: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit language proportions with EM and return them with their log likelihood.

    Only languages with a positive initial weight are included in the mixture.
    """
    shares = (initial_weights / initial_weights.sum(axis=0)).astype(np.float32)
    active = np.arange(len(n_words))
    active_likelihoods = likelihoods
    while len(active):
        joint = (
            np.repeat(shares[:, active], n_words[active], axis=1) * active_likelihoods
        )
        updated = (
            group_sums(joint / joint.sum(axis=0), n_words[active]) / n_words[active]
        )
        changed = np.abs(updated - shares[:, active]).max(axis=0) > TOLERANCE
        shares[:, active] = updated
        active, active_likelihoods = active[changed], active_likelihoods.compress(
            np.repeat(changed, n_words[active]), axis=1
        )
    word_likelihoods = (np.repeat(shares, n_words, axis=1) * likelihoods).sum(axis=0)
    return shares, group_sums(np.log(word_likelihoods, dtype=float), n_words)
