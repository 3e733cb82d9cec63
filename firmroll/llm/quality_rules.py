"""Quality rules as weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labelling function that votes good or bad, or abstains. No ground truth is needed:
expectation-maximisation estimates each rule's accuracy from the agreement between rules. Documents
are classified by their posterior probability of being good, so one noisy rule cannot reject them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.errors import ConfigurationError
from firmroll.llm.batches import text_udf
from firmroll.llm.rows import with_struct_fields
from firmroll.llm.words import Words, covered, group_sums, window_ranks
from firmroll.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 8
# The model is fitted on vote pattern counts, and n rules produce up to 3 ** n patterns.
MAX_RULES = 12
# Prior pseudo-counts of correct and incorrect votes for each rule.
PRIOR_RIGHT, PRIOR_WRONG = 2.0, 0.5

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_letterless_words",
    "n_upper_words",
    "n_punctuated_words",
    "n_echo_words",
    "n_top_word",
)


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes good, votes bad or abstains by thresholding a SQL expression.

    It always abstains on texts shorter than ``min_words``, where the metric is unreliable.
    """

    name: str
    measure: str
    good_up_to: float
    bad_above: float
    min_words: int = 1

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return (
            F.when(F.col("n_words") < self.min_words, ABSTAIN)
            .when(value <= self.good_up_to, GOOD)
            .when(value > self.bad_above, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.1),
    Rule("non_letters", "1 - n_letters / word_chars", 0.1, 0.2, min_words=3),
    Rule("letterless_words", "n_letterless_words / n_words", 0.1, 0.2, min_words=3),
    Rule("capitals", "n_upper_words / n_words", 0.15, 0.3, min_words=3),
    Rule("punctuation", "n_punctuated_words / n_words", 0.35, 0.5, min_words=10),
    Rule("word_length", "abs(word_chars / n_words - 6.5)", 3.0, 4.0, min_words=10),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.2, 0.5, min_words=10),
    Rule("repeated_phrases", "n_repeat_words / n_words", 0.15, 0.3, min_words=10),
    Rule("echoes", "n_echo_words / n_words", 0.05, 0.15, min_words=10),
    Rule("dominant_word", "n_top_word / n_words", 0.15, 0.25, min_words=10),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy per class."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and each rule's log-likelihood ratios for good and bad votes.

        A rule estimated to be worse than chance gets zero weight instead of being inverted.
        """
        good_weights = np.log(self.right_on_good / (1 - self.right_on_bad)).clip(min=0)
        bad_weights = np.log((1 - self.right_on_good) / self.right_on_bad).clip(max=0)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            good_weights,
            bad_weights,
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        prior, good_weights, bad_weights = self.evidence()
        vote_weights = (
            F.when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return 1 / (1 + F.exp(-sum(vote_weights, F.lit(prior))))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, **thresholds: float
) -> DataFrame:
    """Replace ``text`` with its signals, votes and prediction, reading each text only once.

    To retain the text of good documents, run the three steps separately. ``thresholds`` are passed
    to ``add_quality_predictions``; the probability threshold is inclusive.

    Null and empty texts get zero signals and no votes, and are not kept. Long texts are not
    truncated. Ids are ignored. Duplicate rows are each counted and get the same prediction. Empty
    input gives empty output. Other columns are preserved unless they share a name with an output
    column.
    """
    docs_with_votes = materialize(apply_rules(docs, rules).drop("text"))
    return add_quality_predictions(
        docs_with_votes, fit_label_model(docs_with_votes, len(rules)), **thresholds
    )


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the counts named in ``SIGNALS`` and the rules' ``votes``, without a shuffle."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ConfigurationError(f"give between 1 and {MAX_RULES} rules")
    signals_udf = text_udf(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    votes = F.array(*(rule.vote() for rule in rules))
    return with_struct_fields(docs, signals_udf("text")).withColumn("votes", votes)


def add_quality_predictions(
    docs_with_votes: DataFrame,
    model: LabelModel,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the ``probability`` of being good and the ``base_failed`` and ``kept`` flags.

    Texts with too few words, or too many in repeated phrases, fail regardless of their votes. The
    rest are kept if their probability is at least ``min_probability``.
    """
    n_words = F.col("n_words")
    probability = model.probability(F.col("votes"))
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = docs_with_votes.withColumns(
        {"probability": probability, "base_failed": failed}
    )
    return scored.withColumn(
        "kept", ~failed & (F.col("probability") >= min_probability)
    )


def fit_label_model(
    docs_with_votes: DataFrame,
    n_rules: int,
    tolerance: float = 1e-9,
    max_steps: int = 1000,
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column using expectation-maximisation."""
    patterns = sorted(docs_with_votes.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in patterns], int).reshape(-1, n_rules)
    counts = np.array([count for _, count in patterns], float)
    good_votes = votes == GOOD
    bad_votes = votes == BAD

    def estimate_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        n_votes = weights @ (votes != ABSTAIN)
        return (weights @ is_correct + PRIOR_RIGHT) / (
            n_votes + PRIOR_RIGHT + PRIOR_WRONG
        )

    # Bad texts rarely fail every rule, so initialise by halving per bad vote, not by majority vote.
    p_good = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(max_steps):
        model = LabelModel(
            (counts @ p_good + 1) / (counts.sum() + 2),
            estimate_accuracy(counts * p_good, good_votes),
            estimate_accuracy(counts * (1 - p_good), bad_votes),
        )
        prior, good_weights, bad_weights = model.evidence()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
            break
    return model


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    text_indices = words.owners()
    vocabulary, codes = words.encode()

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return group_sums(
            word_values.to_numpy(zero_copy_only=False)[codes], words.counts
        )

    def count_in_text(values: np.ndarray, positions: np.ndarray | slice) -> np.ndarray:
        keys = text_indices[positions] << 32 | values[positions]
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse]

    letter_counts = pc.utf8_length(
        pc.replace_substring_regex(vocabulary, r"[^\pL\pM]+", "")
    )
    window_starts, _ = words.windows(REPEAT_WINDOW)
    repeat_starts = window_starts[
        count_in_text(window_ranks(codes, REPEAT_WINDOW), window_starts) > 1
    ]
    in_repeat = covered(repeat_starts, repeat_starts + REPEAT_WINDOW, len(codes))
    bigram_starts, n_bigrams = words.windows(2)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices, count_in_text(codes, slice(None)))
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    signals = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": group_sums(in_repeat, words.counts),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_letters": sum_per_text(letter_counts),
        "n_letterless_words": sum_per_text(pc.equal(letter_counts, 0)),
        "n_upper_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(letter_counts, 1))
        ),
        "n_punctuated_words": sum_per_text(
            pc.match_substring_regex(vocabulary, r"[\pP\pS]$")
        ),
        "n_echo_words": group_sums(
            codes[bigram_starts] == codes[bigram_starts + 1], n_bigrams
        ),
        "n_top_word": top_word_counts,
    }
    columns = [pa.array(signals[name], pa.int64()) for name in SIGNALS]
    return pa.StructArray.from_arrays(columns, SIGNALS)
