"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO tagging.

A batch of texts is passed as one ``(template, token)`` array of feature indices, along with the text boundaries. Each
text is tagged as if it were preceded and followed by an ``OUTSIDE`` token.
"""

import math
from typing import NamedTuple

import numpy as np

from reelsift.llm import adam
from reelsift.llm.batches import bounds_to_row_indices, concat_ranges

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
_OUTSIDE_ONLY_SCORES = np.array([0.0, -1e9, -1e9])
_TRAIN_BATCH_SIZE = 128


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tags for a sequence of any length, given its ``(token, tag)`` emission scores.

    The sequence is split into blocks that are processed together in vectorized steps. The first pass computes each
    block's best score for every pair of entry and exit tags, which determines the tags at the block boundaries. The
    second pass decodes the tags within each block.
    """
    block_size = math.isqrt(len(emissions)) + 1
    padding = np.tile(
        _OUTSIDE_ONLY_SCORES, (block_size - len(emissions) % block_size, 1)
    )
    blocks = (
        np.concatenate([emissions, padding])
        .reshape(-1, block_size, len(TAGS))
        .transpose(1, 2, 0)
        .copy()
    )
    num_blocks = blocks.shape[-1]

    def advance(scores: np.ndarray, step_emissions: np.ndarray) -> np.ndarray:
        return (scores[..., :, None, :] + transitions[:, :, None]).max(
            axis=-3
        ) + step_emissions

    block_scores = transitions[:, :, None] + blocks[0]
    for step_emissions in blocks[1:]:
        block_scores = advance(block_scores, step_emissions)
    best_scores = _OUTSIDE_ONLY_SCORES
    backpointers = []
    for block in range(num_blocks):
        path_scores = best_scores[:, None] + block_scores[:, :, block]
        best_scores = path_scores.max(axis=0) - path_scores.max()
        backpointers.append(path_scores.argmax(axis=0))
    boundary_tags = np.full(num_blocks + 1, OUTSIDE)
    for block in reversed(range(num_blocks)):
        boundary_tags[block] = backpointers[block][boundary_tags[block + 1]]

    blocks[0] += transitions[boundary_tags[:-1]].T
    for pos in range(1, block_size):
        blocks[pos] = advance(blocks[pos - 1], blocks[pos])
    tags = np.empty((block_size, num_blocks), np.intp)
    tags[-1] = boundary_tags[1:]
    for pos in reversed(range(block_size - 1)):
        tags[pos] = (blocks[pos] + transitions[:, tags[pos + 1]]).argmax(axis=0)
    return tags.T.ravel()[: len(emissions)]


class ChainModel(NamedTuple):
    """CRF parameters: an emission weight per feature and tag, and a transition weight per pair of adjacent tags."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each token."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely tags for all texts in the batch."""
        positions = np.arange(bounds[-1]) + bounds_to_row_indices(bounds)
        scores = np.tile(_OUTSIDE_ONLY_SCORES, (bounds[-1] + len(bounds), 1))
        scores[positions] = self.emissions(features)
        return viterbi(scores, self.transitions)[positions]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray
    ) -> "ChainModel":
        """Compute the gradient of the mean negative log-likelihood per text with the forward-backward algorithm."""
        mask = np.arange(lengths.max() + 1) < lengths[:, None]
        scores = np.tile(_OUTSIDE_ONLY_SCORES, (*mask.shape, 1))
        scores[mask] = self.emissions(features)
        exp_scores = np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(
            1, 0, 2
        )
        exp_trans = np.exp(self.transitions)

        forward, backward = np.ones((2, len(exp_scores) + 1, *exp_scores.shape[1:]))
        forward[0] = np.exp(_OUTSIDE_ONLY_SCORES)
        for pos in range(len(exp_scores)):
            alpha = forward[pos] @ exp_trans * exp_scores[pos]
            beta = backward[~pos] * exp_scores[~pos] @ exp_trans.T
            forward[pos + 1] = alpha / alpha.sum(axis=1, keepdims=True)
            backward[~pos - 1] = beta / beta.sum(axis=1, keepdims=True)
        pair_grads = (
            forward[:-1, :, :, None]
            * exp_trans
            * (exp_scores * backward[1:])[:, :, None, :]
        )
        pair_grads = (
            pair_grads / pair_grads.sum(axis=(2, 3), keepdims=True)
        ).transpose(1, 0, 2, 3)

        targets = np.full(mask.shape, OUTSIDE)
        targets[mask] = tags
        pair_grads[*np.indices(mask.shape), np.roll(targets, 1, axis=1), targets] -= 1
        tag_grads = np.tile(pair_grads.sum(axis=2)[mask].T, len(features))
        feature_grads = [
            np.bincount(features.ravel(), values, len(self.weights))
            for values in tag_grads
        ]
        return ChainModel(
            np.transpose(feature_grads) / len(lengths),
            pair_grads.sum(axis=(0, 1)) / len(lengths),
        )


def fit_crf(
    features: np.ndarray,
    bounds: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    steps: int,
    seed: int,
) -> ChainModel:
    """Fit a CRF by maximum likelihood with a small L2 penalty. If there are no tokens, all weights stay zero."""
    model = ChainModel(
        np.zeros((feature_count, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    )
    rng = np.random.default_rng(seed)
    lengths = np.diff(bounds)

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(lengths), size=_TRAIN_BATCH_SIZE)
        token_indices = concat_ranges(bounds[batch_indices], lengths[batch_indices])
        grads = model.gradients(
            features[:, token_indices], lengths[batch_indices], tags[token_indices]
        )
        return [grad + 2e-4 * param for grad, param in zip(grads, model)]

    if len(tags):
        adam.adam_minimize(model, compute_gradients, steps, rate=0.3)
    return model
