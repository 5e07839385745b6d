"""A linear-chain conditional random field with two labels (Lafferty et al., 2001).

A label sequence's score is the sum of the feature weights at positions labelled 1, plus a
transition weight for each pair of adjacent labels. The label before the first position is 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tastemill.llm.kernels.ragged import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)

Chain = Sequence[Sequence[str]]

TRAINING_STEPS = 150
LEARNING_RATE = 0.5
L2_PENALTY = 0.1


@dataclass(frozen=True)
class ChainModel:
    """CRF feature weights and transitions; ``transitions[a][b]`` scores label ``b`` after ``a``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def viterbi(self, chain: Chain) -> list[bool]:
        """Return the best label sequence. Unknown features have zero weight; ties resolve to 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0, score_1, backpointers = 0.0, -np.inf, []
        for features in chain:
            emission = sum(self.weights.get(feature, 0.0) for feature in features)
            scores_to_0 = (score_0 + trans_00, score_1 + trans_10)
            scores_to_1 = (score_0 + trans_01, score_1 + trans_11)
            backpointers.append(
                (scores_to_0[1] > scores_to_0[0], scores_to_1[1] > scores_to_1[0])
            )
            score_0 = max(scores_to_0)
            score_1 = max(scores_to_1) + emission
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


def fit_chains(chains: Sequence[Chain], labels: Sequence[Sequence[bool]]) -> ChainModel:
    """Fit a CRF by adaptive gradient ascent on the L2-regularized log-likelihood."""
    position_features = [features for chain in chains for features in chain]
    feature_names = sorted(
        {name for features in position_features for name in features}
    )
    feature_ids = {name: i for i, name in enumerate(feature_names)}
    columns = np.array(
        [
            feature_ids[name]
            for features in position_features
            for name in sorted(features)
        ],
        np.int64,
    )
    rows = parent_indices(
        lengths_to_bounds([len(features) for features in position_features])
    )
    bounds = lengths_to_bounds([len(chain) for chain in chains if chain])
    targets = np.array(
        [label for chain_labels in labels for label in chain_labels], np.int64
    )
    prev_targets = np.roll(targets, 1)
    prev_targets[bounds[:-1]] = 0
    transition_counts = np.bincount(2 * prev_targets + targets, minlength=4)

    parameters = np.zeros(len(feature_names) + 4)
    squared_grad_sum = np.full(len(feature_names) + 4, 1e-8)
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    for step in range(TRAINING_STEPS):
        marginals = pair_marginals(
            np.bincount(rows, weights[columns], len(targets)), transitions, bounds
        )
        residuals = targets - marginals[:, :, 1].sum(axis=1)
        feature_gradient = np.bincount(columns, residuals[rows], len(feature_names))
        gradient = np.append(
            feature_gradient, transition_counts - marginals.sum(axis=0).ravel()
        )
        gradient -= L2_PENALTY * parameters
        squared_grad_sum = 0.9 * squared_grad_sum + gradient**2
        parameters += (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * gradient
            / np.sqrt(squared_grad_sum)
        )
    return ChainModel(
        dict(zip(feature_names, weights.tolist(), strict=True)), transitions.tolist()
    )


def pair_marginals(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each (previous, current) label pair at each position.

    Uses the forward-backward algorithm, vectorized across all chains.
    """
    lengths = np.diff(bounds)
    potentials = transitions + np.multiply.outer(scores, [0, 1])[:, None, :]
    timesteps = concat_ranges(0, lengths)
    order = np.argsort(timesteps, kind="stable")
    indices_by_step = [
        order[start:end] for start, end in pairwise(run_bounds(timesteps[order]))
    ]
    log_alpha = np.zeros((len(scores), 2))
    log_beta = np.zeros((len(scores), 2))
    log_alpha[bounds[:-1], 1] = -np.inf
    for indices in indices_by_step[1:]:
        path_scores = log_alpha[indices - 1, :, None] + potentials[indices - 1]
        log_alpha[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for indices in reversed(indices_by_step[1:]):
        path_scores = potentials[indices] + log_beta[indices, None, :]
        log_beta[indices - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    joint = log_alpha[:, :, None] + potentials + log_beta[:, None, :]
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
    return joint / joint.sum(axis=(1, 2), keepdims=True)
