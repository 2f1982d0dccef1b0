"""A linear-chain conditional random field (CRF) for BIO sequence tagging.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields: Probabilistic Models for
Segmenting and Labeling Sequence Data". Each sequence is treated as if it were preceded and
followed by an ``OUTSIDE`` token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import mark_run_starts, run_offsets

OUTSIDE, BEGIN, INSIDE = range(3)

_NUM_TAGS = 3
_FORBIDDEN_SCORE = -1e4
_BATCH_SIZE = 128
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.02


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for concatenated sequences, given per-token emission scores."""
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[:-1][longest_first]
    lengths = np.diff(offsets)[longest_first]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()
    best_scores = np.full((len(starts), _NUM_TAGS), -np.inf)
    best_scores[:, OUTSIDE] = 0
    backpointers = np.zeros(scores.shape, np.int8)
    for step, num_active in enumerate(active_counts):
        path_scores = best_scores[:num_active, :, None] + transitions
        backpointers[starts[:num_active] + step] = path_scores.argmax(axis=1)
        best_scores[:num_active] = (
            path_scores.max(axis=1) + scores[starts[:num_active] + step]
        )
    tags = np.zeros(len(scores), np.int8)
    current = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        tags[starts[:num_active] + step] = current[:num_active]
        current[:num_active] = backpointers[
            starts[:num_active] + step, current[:num_active]
        ]
    return tags


class LinearChainCRF(NamedTuple):
    """CRF parameters: emission weights per feature and tag, and transition weights per tag pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Predict the most likely tag for each token.

        Token ``i`` has features ``features[:, i]`` and belongs to sequence ``sequence_ids[i]``.
        If a token's emission score for ``OUTSIDE`` leads by more than any transitions could offset,
        it is ``OUTSIDE`` on every best path. Sequences are split at those tokens, and only the
        spans between them are decoded.
        """
        outgoing_gain = self.transitions[1:] - self.transitions[OUTSIDE]
        incoming_gain = self.transitions[:, 1:] - self.transitions[:, :1]
        margins = np.zeros((features.shape[1], _NUM_TAGS - 1), np.float32)
        relative_weights = (self.weights[:, 1:] - self.weights[:, :1]).astype(
            np.float32
        )
        for feature in features:
            margins += relative_weights.take(feature, axis=0)
        is_feasible = (
            margins + incoming_gain.max(axis=0) + outgoing_gain.max(axis=1) >= 0
        )
        candidates = np.flatnonzero(is_feasible[:, 0] | is_feasible[:, 1])
        offsets = run_offsets(
            mark_run_starts(
                sequence_ids[candidates], candidates - np.arange(len(candidates))
            )
        )
        tags = np.zeros(len(margins), np.int8)
        tags[candidates] = viterbi(
            np.pad(margins[candidates], ((0, 0), (1, 0))), offsets, self.transitions
        )
        return tags


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals and expected transition counts with the forward-backward algorithm.

    ``scores`` is indexed by step, sequence and tag.
    """
    emissions = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = np.ones_like(emissions)
    backward = np.ones_like(emissions)
    forward[0] = emissions[0] / emissions[0].sum(axis=1, keepdims=True)
    for step in range(1, len(emissions)):
        alpha = forward[step - 1] @ exp_transitions * emissions[step]
        forward[step] = alpha / alpha.sum(axis=1, keepdims=True)
        beta = (backward[-step] * emissions[-step]) @ exp_transitions.T
        backward[-step - 1] = beta / beta.sum(axis=1, keepdims=True)
    marginals = forward * backward
    pair_marginals = (
        forward[:-1, :, :, None]
        * exp_transitions
        * (emissions * backward)[1:, :, None, :]
    )
    pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)
    return marginals / marginals.sum(axis=2, keepdims=True), pair_marginals.sum(
        axis=(0, 1)
    )


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    width: int,
    epochs: int = 6,
) -> LinearChainCRF:
    """Fit a CRF to tagged sequences by maximum likelihood, using AdaGrad.

    Features are integer ids less than ``width``.
    """
    model = LinearChainCRF(
        np.zeros((width, _NUM_TAGS)), np.zeros((_NUM_TAGS, _NUM_TAGS))
    )
    accumulators = [np.full_like(param, 1e-2) for param in model]
    starts, lengths = offsets[:-1], np.diff(offsets)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(starts)), -(-len(starts) // _BATCH_SIZE)
        ):
            # Pad sequences at both ends with tokens that can only be tagged OUTSIDE.
            steps = np.arange(-1, lengths[batch].max() + 1)[:, None]
            mask = (steps >= 0) & (steps < lengths[batch])
            token_idx = (starts[batch] + steps)[mask]
            scores = np.full(
                (*mask.shape, _NUM_TAGS), [0, _FORBIDDEN_SCORE, _FORBIDDEN_SCORE]
            )
            scores[mask] = model.weights[features[:, token_idx]].sum(axis=0)
            marginals, expected_counts = compute_marginals(scores, model.transitions)

            labels = np.zeros(mask.shape, np.int64)
            labels[mask] = tags[token_idx]
            observed_counts = np.bincount(
                (labels[:-1] * _NUM_TAGS + labels[1:]).ravel(), minlength=_NUM_TAGS**2
            )
            errors = np.tile(
                marginals[mask] - np.eye(_NUM_TAGS)[tags[token_idx]], (len(features), 1)
            )
            tag_gradients = [
                np.bincount(features[:, token_idx].ravel(), error, width)
                for error in errors.T
            ]
            gradients = np.column_stack(
                tag_gradients
            ), expected_counts - observed_counts.reshape(_NUM_TAGS, _NUM_TAGS)
            for param, gradient, accumulator in zip(model, gradients, accumulators):
                gradient += _WEIGHT_DECAY * param
                accumulator += gradient * gradient
                param -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model
