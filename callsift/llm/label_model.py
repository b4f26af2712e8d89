"""Generative model of noisy labelling functions that fire or abstain (after Ratner et al., 2016).

Each labelling function (LF) fires with a probability conditioned on the latent label and on at most
one other LF. These dependencies form the tree that maximises conditional mutual information given
the label (Friedman, Geiger and Goldszmidt, 1997), so correlated LFs are not double-counted. The
tree and probabilities are estimated by expectation maximisation. Fitting needs only the count of
each vote pattern, regardless of the number of documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from callsift.llm.soft_regression import sigmoid

_PSEUDO_COUNT = 0.1


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    ``prior`` is the probability of label 1, ``parents`` holds each LF's parent (-1 for the root),
    and ``firing[lf, label, parent_vote]`` is the conditional probability that an LF fires.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    # Probability of label 1 given that the LF fires, for each LF.
    precisions: np.ndarray
    # Pairwise LF correlations after conditioning on the label.
    correlations: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        lf_indices = np.arange(votes.shape[1])
        parent_votes = _parent_votes(votes, self.parents)
        log_odds = np.log(self.prior / (1 - self.prior))
        for label, sign in (1, 1), (0, -1):
            probs = self.firing[lf_indices, label, parent_votes]
            log_odds = log_odds + sign * np.log(np.where(votes, probs, 1 - probs)).sum(
                axis=1
            )
        return sigmoid(log_odds)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_probs: np.ndarray,
    steps: int = 50,
) -> LabelModel:
    """Fit boolean ``votes`` weighted by ``counts``, starting from soft labels ``initial_probs``.

    ``labels`` are 0, 1 or NaN for unlabelled, and may all be NaN. If any rows are labelled, the
    rest are downweighted to at most the same total weight, which keeps the latent label from
    drifting away from the observed labels.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if is_labelled.any():
        weights[~is_labelled] *= min(
            1, counts[is_labelled].sum() / max(counts[~is_labelled].sum(), 1)
        )
    posteriors = np.where(is_labelled, labels, initial_probs)
    for step in range(steps):
        # Initialise from labelled rows alone if they cover both classes; otherwise use all rows.
        row_mask = (
            is_labelled if step == 0 and len(set(labels[is_labelled])) == 2 else True
        )
        model = _m_step(
            votes, weights * row_mask * np.stack([1 - posteriors, posteriors])
        )
        posteriors = np.where(is_labelled, labels, model.posteriors(votes))
    return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(np.intp)


def _m_step(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Fit the maximum-likelihood model to the document counts ``expected_counts[label, row]``."""
    outcomes = np.stack([~votes, votes]).astype(float)
    # joint[label, a, b, i, j]: expected count of documents where LF i voted a and LF j voted b.
    joint = np.einsum(
        "lr,ari,brj->labij", expected_counts, outcomes, outcomes, optimize=True
    )
    joint += _PSEUDO_COUNT
    marginal_i = joint.sum(axis=2, keepdims=True)
    marginal_j = joint.sum(axis=1, keepdims=True)
    totals = joint.sum(axis=(1, 2), keepdims=True)
    independent = marginal_i * marginal_j / totals
    parents = _maximum_spanning_tree(
        (joint * np.log(joint / independent)).sum(axis=(0, 1, 2))
    )

    firing_counts = expected_counts @ votes
    label_counts = expected_counts.sum(axis=1)
    rates = (firing_counts + _PSEUDO_COUNT) / (
        label_counts[:, None] + 2 * _PSEUDO_COUNT
    )
    parent_votes = _parent_votes(votes, parents)
    # For rare parent states, smoothing falls back to the LF's per-label firing rate.
    firing_probs = [
        (expected_counts @ (votes & (parent_votes == state)) + rates)
        / (expected_counts @ (parent_votes == state) + 1)
        for state in (0, 1)
    ]

    covariances = (joint - independent)[:, 1, 1].sum(axis=0)
    scaled_stddevs = np.sqrt(
        (rates * (1 - rates) * label_counts[:, None]).sum(axis=0) + _PSEUDO_COUNT
    )
    return LabelModel(
        prior=(label_counts[1] + _PSEUDO_COUNT)
        / (label_counts.sum() + 2 * _PSEUDO_COUNT),
        parents=parents,
        firing=np.transpose(firing_probs, (2, 1, 0)),
        precisions=(firing_counts[1] + _PSEUDO_COUNT)
        / (firing_counts.sum(axis=0) + 2 * _PSEUDO_COUNT),
        correlations=covariances / np.outer(scaled_stddevs, scaled_stddevs),
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
