"""A generative label model that combines the votes of noisy labelling functions into probabilistic labels.

Each labelling function (LF) either fires or abstains. Given the true label, its firing probability may
depend on one other LF, so correlated LFs are not double-counted. Expectation-maximisation estimates these
probabilities and learns the dependency structure as a Chow-Liu tree (Chow and Liu, 1968). Fitting needs
only the document count for each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_STEPS = 200
TOLERANCE = 1e-6
MIN_DEPENDENCE = 0.1


@dataclass(frozen=True)
class LabelModel:
    """``rates[label, lf, vote]`` is the probability that an LF fires, given the label and its parent's vote.

    An LF with no dependency is its own parent and has the same rate for either vote.
    """

    priors: np.ndarray
    parents: np.ndarray
    rates: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of a binary vote matrix."""
        fire_probs = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        log_joint = np.log(self.priors)[:, None] + np.log(
            np.where(votes, fire_probs, 1 - fire_probs)
        ).sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to the patterns in ``votes``, given their ``counts`` and ``labels`` (0, 1 or NaN).

    Known labels anchor the latent classes, so the total weight of unlabelled documents is capped at that
    of the labelled ones. Unless both classes have labels, class 1 is the class in which LFs fire.
    """
    is_labelled = ~np.isnan(labels)
    if len(set(labels[is_labelled])) == 2 and not is_labelled.all():
        counts = np.where(
            is_labelled,
            counts,
            counts * min(1, counts[is_labelled].sum() / counts[~is_labelled].sum()),
        )
    posteriors = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
    for _ in range(MAX_STEPS):
        model = _estimate_parameters(
            votes, counts * np.stack([1 - posteriors, posteriors])
        )
        previous = posteriors
        posteriors = np.where(is_labelled, labels, model.posteriors(votes))
        if np.abs(posteriors - previous).max(initial=0) < TOLERANCE:
            break
    return model


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate smoothed model parameters from the per-class weight of each vote pattern (the M-step)."""
    one_hot = np.stack([1 - votes, votes], axis=2)
    joint_counts = np.einsum(
        "cn,nia,njb->cijab", weights, one_hot, one_hot, optimize=True
    )
    class_totals = weights.sum(axis=1)
    lf_indices = np.arange(votes.shape[1])
    parents = _max_spanning_forest(_mutual_information(joint_counts))
    marginal_rates = (weights @ votes + 0.5) / (class_totals[:, None] + 1)
    edge_counts = joint_counts[:, lf_indices, parents]
    rates = (edge_counts[:, :, 1] + marginal_rates[:, :, None]) / (
        edge_counts.sum(axis=2) + 1
    )
    rates = np.where(
        (parents == lf_indices)[:, None], marginal_rates[:, :, None], rates
    )
    return LabelModel((class_totals + 1) / (class_totals.sum() + 2), parents, rates)


def _mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    """Return the count-weighted mutual information of each pair of LFs, conditional on the class."""
    counts = joint_counts + 1e-9
    expected = (
        counts.sum(3, keepdims=True)
        * counts.sum(4, keepdims=True)
        / counts.sum((3, 4), keepdims=True)
    )
    return (counts * np.log(counts / expected)).sum(axis=(0, 3, 4))


def _max_spanning_forest(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree with weak edges pruned.

    An edge must explain more than ``MIN_DEPENDENCE`` of the lower of its two LFs' entropies. Weaker edges
    would absorb some of the agreement that the latent label should explain.
    """
    parents = np.arange(len(mutual_info))
    entropies = mutual_info.diagonal()
    visited = parents == 0
    while not visited.all():
        edge_weights = np.where(visited[:, None] & ~visited, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        visited[child] = True
        if mutual_info[parent, child] > MIN_DEPENDENCE * max(
            entropies[[parent, child]].min(), 1
        ):
            parents[child] = parent
    return parents
