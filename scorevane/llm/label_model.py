"""A generative label model for weak supervision via data programming (Ratner et al., 2016).

Each text has a latent class. Given the class, each labelling function (LF) votes or abstains with a probability that
may depend on one other LF. These dependencies form a Chow-Liu forest, so redundant LFs are not double-counted. Both
the probabilities and the forest are fitted by expectation maximisation from the frequency of each vote pattern.

A forest cannot capture every dependency, such as several word lists all depending on the language. When labelled
texts share a vote pattern, the model's posterior for that pattern is therefore only a prior for their observed labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np

# Each LF is smoothed with one pseudo-vote of this accuracy, which also breaks the symmetry between the two classes.
PRIOR_ACCURACY = 0.7
# Weight of the model's posterior for a vote pattern, as an equivalent number of labelled texts.
MODEL_WEIGHT = 4
# Minimum within-class correlation for a dependency between two LFs. With unrestricted dependencies, the model could
# explain away the agreement it relies on to identify the classes.
MIN_CORRELATION = 0.2
MAX_ITERATIONS, TOLERANCE = 200, 1e-7


def _unpack_votes(vote_patterns: np.ndarray, num_lfs: int) -> np.ndarray:
    return (vote_patterns[:, None] >> np.arange(num_lfs) & 1).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters and statistics, indexed by labelling function (LF).

    ``coverage`` is the fraction of texts an LF votes on, ``accuracy`` the probability that its vote is correct, and
    ``correlation`` the within-class correlation of each pair of LFs. ``parents`` holds the LF that each depends on,
    or -1. ``chances[c, v, p, x]`` is the probability that LF v outputs x (1: votes) given class c and parent output p.
    ``labelled`` maps each vote pattern seen in labelled texts to its per-class counts.
    """

    prior: float
    coverage: np.ndarray
    accuracy: np.ndarray
    correlation: np.ndarray
    parents: np.ndarray
    chances: np.ndarray
    labelled: dict[int, list[int]] = field(default_factory=dict)

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each vote pattern, a bitmask in which bit n is set if LF n votes."""
        log_likelihood_ratios = np.log(self.chances[1] / self.chances[0])
        log_odds = np.full(len(vote_patterns), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            log_odds += log_likelihood_ratios[
                lf,
                0 if parent < 0 else vote_patterns >> parent & 1,
                vote_patterns >> lf & 1,
            ]
        label_counts = np.array(
            [self.labelled.get(pattern, (0, 0)) for pattern in vote_patterns.tolist()]
        ).reshape(-1, 2)
        return (
            label_counts[:, 1] + MODEL_WEIGHT * np.exp(-np.logaddexp(0, -log_odds))
        ) / (label_counts.sum(axis=1) + MODEL_WEIGHT)


def fit_label_model(
    vote_patterns: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    polarities: Sequence[bool],
) -> LabelModel:
    """Fit the model to distinct vote patterns and their counts. ``polarities`` is true for LFs that vote for class 1.

    ``labels`` is NaN where the class is unknown and may be all NaN. The fit is initialised from the majority vote.
    """
    polarities = np.array(polarities, bool)
    votes = _unpack_votes(vote_patterns, len(polarities))
    is_labelled = ~np.isnan(labels)
    posterior = np.where(
        is_labelled,
        labels,
        np.where(votes @ np.where(polarities, 1, -1) > 0, 0.9, 0.01),
    )
    for _ in range(MAX_ITERATIONS):
        model = _estimate_parameters(
            votes, np.stack([counts * (1 - posterior), counts * posterior]), polarities
        )
        prev_posterior = posterior
        posterior = np.where(is_labelled, labels, model.posterior(vote_patterns))
        if counts @ np.abs(posterior - prev_posterior) <= TOLERANCE * counts.sum():
            break
    label_counts = {}
    for pattern, label, count in zip(
        vote_patterns[is_labelled].tolist(),
        labels[is_labelled].astype(int),
        counts[is_labelled].tolist(),
    ):
        label_counts.setdefault(pattern, [0, 0])[label] += count
    return replace(model, labelled=label_counts)


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Run the M-step. ``weights[c]`` is the expected number of class-c texts for each row of ``votes``."""
    lf_indices = np.arange(len(polarities))
    class_sizes = weights.sum(axis=1) + 1
    joint_counts = np.stack(
        [(votes.T * class_weights) @ votes for class_weights in weights]
    )
    vote_counts = joint_counts[:, lf_indices, lf_indices]
    first_only = vote_counts[:, :, None] - joint_counts
    second_only = vote_counts[:, None, :] - joint_counts
    # contingency[c, u, v, x, y] counts the texts of class c for which LF u outputs x and LF v outputs y.
    contingency = np.stack(
        [
            class_sizes[:, None, None] - first_only - second_only - joint_counts,
            second_only,
            first_only,
            joint_counts,
        ],
        axis=-1,
    )
    contingency = contingency.reshape(*joint_counts.shape, 2, 2).clip(1e-12)

    expected_counts = (
        contingency.sum(3, keepdims=True)
        * contingency.sum(4, keepdims=True)
        / class_sizes.reshape(2, 1, 1, 1, 1)
    )
    gains = (contingency * np.log(contingency / expected_counts)).sum(axis=(0, 3, 4))
    covariance = (
        joint_counts
        - vote_counts[:, :, None] * vote_counts[:, None, :] / class_sizes[:, None, None]
    ).sum(axis=0)
    std = np.sqrt(covariance.diagonal().clip(1e-12))
    correlation = covariance / np.outer(std, std)
    # Penalise each dependency for its two extra parameters using the Bayesian information criterion (BIC).
    parents = _maximum_spanning_forest(
        gains * (correlation >= MIN_CORRELATION) - np.log(class_sizes.sum())
    )

    pseudo_counts = np.where(
        np.stack([~polarities, polarities]), PRIOR_ACCURACY, 1 - PRIOR_ACCURACY
    )
    marginals = np.stack(
        [class_sizes[:, None] - vote_counts, vote_counts + pseudo_counts], axis=-1
    )[:, :, None, :]
    marginals /= marginals.sum(axis=3, keepdims=True)
    conditional_counts = (
        contingency[:, parents, lf_indices] * (parents >= 0)[:, None, None] + marginals
    )
    return LabelModel(
        prior=float(class_sizes[1] / class_sizes.sum()),
        coverage=vote_counts.sum(axis=0) / max(weights.sum(), 1),
        accuracy=(vote_counts + pseudo_counts)[polarities.astype(int), lf_indices]
        / (vote_counts.sum(axis=0) + 1),
        correlation=correlation,
        parents=parents,
        chances=conditional_counts / conditional_counts.sum(axis=3, keepdims=True),
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent (-1 for roots) in the forest that maximises total gain, using Prim's algorithm."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    visited = np.zeros(len(gains), bool)
    while not visited.all():
        node = np.where(visited, -np.inf, best_gains).argmax()
        visited[node] = True
        improved = ~visited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
