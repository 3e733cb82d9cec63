"""Decision tree for binary classification, using the entropy split criterion."""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np

from firmroll.llm.words import lengths_to_offsets


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are represented as booleans."""

    feature: Hashable
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def fit_tree(
    samples: np.ndarray,
    labels: np.ndarray,
    features: Sequence[Hashable],
    max_depth: int,
    min_leaf: int,
) -> Split | bool:
    """Fit a tree by information gain until nodes are pure, too small or too deep, then prune it.

    A subtree is kept only if each extra leaf classifies ``min_leaf`` more samples correctly.
    ``samples`` has one column per entry in ``features``. Ties between splits go to the first
    feature, then the lowest threshold. A tied leaf predicts True, as does a tree fit on no samples.
    """
    unique_values, ranks = zip(
        *(np.unique(column, return_inverse=True) for column in samples.T)
    )
    bin_values = np.concatenate(unique_values)

    def build_subtree(
        bins: np.ndarray, labels: np.ndarray, depth: int
    ) -> tuple[Split | bool, int]:
        """Return a subtree and its cost: the misclassification count plus a penalty per split."""
        n, n_pos = len(labels), int(labels.sum())
        leaf = 2 * n_pos >= n, min(n_pos, n - n_pos)
        if depth == max_depth or n_pos in (0, n):
            return leaf
        counts = np.bincount(bins.ravel())
        used_bins = np.flatnonzero(counts)
        pos_counts = np.bincount(bins[labels].ravel(), minlength=len(counts))[used_bins]
        # Each feature's bin counts sum to n, so one cumulative sum covers all features.
        feature_idx, n_left = np.divmod(np.cumsum(counts[used_bins]), n)
        n_left_pos = np.cumsum(pos_counts) - feature_idx * n_pos
        impurity = _entropy(n_left_pos, n_left) + _entropy(
            n_pos - n_left_pos, n - n_left
        )
        impurity[np.minimum(n_left, n - n_left) < max(min_leaf, 1)] = np.inf
        best = impurity.round(9).argmin()
        if np.isinf(impurity[best]):
            return leaf
        is_left = bins[:, feature_idx[best]] <= used_bins[best]
        children, costs = zip(
            *(
                build_subtree(bins[mask], labels[mask], depth + 1)
                for mask in (is_left, ~is_left)
            )
        )
        split = Split(
            features[feature_idx[best]],
            float(bin_values[used_bins[best : best + 2]].mean()),
            *children
        )
        return min(
            (split, sum(costs) + min_leaf), leaf, key=lambda candidate: candidate[1]
        )

    return build_subtree(
        np.stack(ranks, axis=1)
        + lengths_to_offsets(list(map(len, unique_values)))[:-1],
        labels,
        0,
    )[0]


def _entropy(n_pos: np.ndarray, n: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(n.clip(min=1) / count.clip(min=1))
        for count in (n_pos, n - n_pos)
    )
