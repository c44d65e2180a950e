"""In-memory reference gradient boosting that evaluates every split directly on the rows instead of on histograms."""

import numpy as np

from scorevane.llm.boosted_trees import BoostingSettings


def fit_boosted_log_odds(
    features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Fit the model and return the log odds of the training rows."""
    quantiles = np.arange(settings.bins) / settings.bins
    splits = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(np.quantile(column, quantiles))
    ]

    def fit_tree(
        node_mask: np.ndarray, depth: int, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        def newton_step(mask: np.ndarray) -> float:
            return gradient[mask].sum() / (hessian[mask].sum() + settings.shrinkage)

        def score(*masks: np.ndarray) -> float:
            return sum(gradient[mask].sum() * newton_step(mask) for mask in masks)

        candidate_splits = [
            (node_mask & left, node_mask & ~left)
            for left in splits
            if (node_mask & left).any() and (node_mask & ~left).any()
        ]
        best_split = max(candidate_splits, key=lambda masks: score(*masks), default=())
        if (
            depth < settings.depth
            and score(*best_split) > score(node_mask) + settings.min_gain
        ):
            return sum(
                fit_tree(child_mask, depth + 1, gradient, hessian)
                for child_mask in best_split
            )
        return (
            node_mask
            * settings.learning_rate
            * np.clip(newton_step(node_mask), -settings.max_step, settings.max_step)
        )

    log_odds = np.full(len(labels), np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    for _ in range(settings.trees):
        probs = 1 / (1 + np.exp(-log_odds))
        log_odds = log_odds + fit_tree(
            np.ones(len(labels), bool), 0, labels - probs, probs * (1 - probs)
        )
    return log_odds
