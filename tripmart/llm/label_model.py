"""Generative label model that infers each row's latent label from noisy labeling functions (LFs).

Each LF fires or abstains. Conditioned on the label, the LFs form a dependency forest in which each
has at most one parent (Chow and Liu, 1968; Friedman, Geiger and Goldszmidt, 1997), so correlated
LFs are not double-counted. Accuracies, dependencies and labels are estimated jointly by
expectation maximisation (EM), which only needs the count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

# Pseudocount that smooths every estimate towards the rate pooled over both labels.
_PRIOR_PSEUDOCOUNT = 1.0
_MAX_ITERATIONS = 400
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Fitted model. `fires[label, lf, vote]` is P(LF fires | label, parent's vote).

    A root LF is its own parent in `parents`. `accuracies` holds P(label = 1 | LF fires), and
    `correlations` holds the vote correlations conditioned on the label.
    """

    prior: float
    parents: np.ndarray
    fires: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of a binary vote matrix."""
        fire_probs = self.fires[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        loglik_neg, loglik_pos = np.log(
            np.where(votes, fire_probs, 1 - fire_probs)
        ).sum(axis=2)
        log_odds = loglik_pos - loglik_neg + np.log(self.prior / (1 - self.prior))
        return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns and their `counts`. `labels` is 0 or 1 if known, else NaN.

    Unknown labels are initialised closer to 1 the more LFs fire, which breaks the label symmetry.
    """
    is_unlabelled = np.isnan(labels)
    num_rows = counts.sum()
    posteriors = np.where(is_unlabelled, 1 - 0.99 * 0.3 ** votes.sum(axis=1), labels)
    # Bayesian information criterion (BIC) penalty for the two parameters a dependency adds. Anneal
    # from a much higher penalty, or the forest would absorb correlation that is due to the label.
    bic_penalty = np.log(num_rows + 2)
    for iteration in range(_MAX_ITERATIONS):
        penalty = max(0.1 * num_rows * 0.9**iteration, bic_penalty)
        model = _m_step(
            votes, np.stack([counts * (1 - posteriors), counts * posteriors]), penalty
        )
        previous = posteriors
        posteriors = np.where(is_unlabelled, model.posterior(votes), labels)
        if (
            penalty == bic_penalty
            and np.abs(posteriors - previous).max(initial=0) < _TOLERANCE
        ):
            break
    return model


def _m_step(
    votes: np.ndarray, weights: np.ndarray, dependency_penalty: float
) -> LabelModel:
    """Run the EM M-step, where `weights[label]` is each pattern's expected count for that label."""
    lf_ids = np.arange(votes.shape[1])
    one_hot = np.hstack([1 - votes, votes]).astype(float)
    # joint[label, a, i, b, j] counts the rows in which LF i votes a and LF j votes b.
    joint = np.stack(
        [(one_hot.T * label_weights) @ one_hot for label_weights in weights]
    )
    joint = joint.reshape(2, 2, len(lf_ids), 2, len(lf_ids))
    totals = weights.sum(axis=1)
    fire_counts = weights @ votes
    base_rates = (fire_counts.sum(axis=0) + 0.5) / (totals.sum() + 1)
    rates = (fire_counts + _PRIOR_PSEUDOCOUNT * base_rates) / (
        totals[:, None] + _PRIOR_PSEUDOCOUNT
    )

    marginals = np.stack([totals[:, None] - fire_counts, fire_counts], axis=1).clip(
        1e-12
    )
    expected = np.einsum(
        "lai,lbj->laibj", marginals, marginals / totals.clip(1e-12)[:, None, None]
    )
    mutual_info = (joint * np.log(joint.clip(1e-12) / expected)).sum(axis=(0, 1, 3))
    parents = _max_spanning_forest(mutual_info, dependency_penalty)

    parent_joint = joint[:, :, lf_ids, :, parents].transpose(1, 0, 2, 3)
    conditional_rates = (
        parent_joint[:, :, 1] + _PRIOR_PSEUDOCOUNT * rates[:, :, None]
    ) / (parent_joint.sum(axis=2) + _PRIOR_PSEUDOCOUNT)
    covariances = (joint - expected)[:, 1, :, 1, :].sum(axis=0)
    std_devs = np.sqrt(np.diag(covariances).clip(1e-12))
    return LabelModel(
        prior=(totals[1] + 0.1) / (totals.sum() + 1),
        parents=parents,
        fires=np.where(
            (parents == lf_ids)[:, None], rates[:, :, None], conditional_rates
        ),
        accuracies=(fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _max_spanning_forest(gains: np.ndarray, min_gain: float) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest of the edges above `min_gain`."""
    parents = np.arange(len(gains))
    best_gains = np.full(len(gains), min_gain)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -np.inf))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
