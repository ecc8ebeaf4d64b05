"""A small neural network that predicts a masked token from its left and right context.

Each window position has its own embedding table; the embeddings are summed and passed through tanh. A two-level
hierarchical softmax predicts the token's group and then its index within the group, at the square root of the cost of
a full softmax. All weights are stored in one flat array so that Spark can average them across tasks.
"""

from dataclasses import dataclass
from math import prod

import numpy as np

from tallyhouse.llm.arrays import parent_row_indices


@dataclass(frozen=True)
class WindowNetwork:
    """Masked language model with ``reach`` context tokens on each side and a vocabulary size of ``groups`` squared."""

    reach: int = 2
    width: int = 16
    groups: int = 32

    @property
    def tokens(self) -> int:
        return self.groups**2

    def initial_weights(self, token_counts: np.ndarray) -> np.ndarray:
        """Return weights that predict the unigram distribution of ``token_counts``, regardless of context."""
        weights = np.zeros(sum(map(prod, self._shapes)), np.float32)
        embeddings, output_weights = self._unpacked(weights)
        embeddings[:] = np.random.default_rng(0).normal(0, 0.1, embeddings.shape)
        grouped_counts = token_counts.reshape(self.groups, self.groups)
        output_weights[: self.groups, :, -1] = np.log(
            grouped_counts / grouped_counts.sum(axis=1, keepdims=True)
        )
        output_weights[self.groups, :, -1] = np.log(
            grouped_counts.sum(axis=1) / grouped_counts.sum()
        )
        return weights

    def contexts(self, tokens: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
        """Return embedding indices with shape (context position, token), using a padding token beyond text ends."""
        positions = np.arange(len(tokens)) + self.reach * (
            parent_row_indices(text_lengths) + 1
        )
        padded = np.full(
            len(tokens) + self.reach * (len(text_lengths) + 1), self.tokens
        )
        padded[positions] = tokens
        offsets = [offset for offset in range(-self.reach, self.reach + 1) if offset]
        return np.array(
            [
                padded[positions + offset] + i * (self.tokens + 1)
                for i, offset in enumerate(offsets)
            ]
        )

    def log_probabilities(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        tokens: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log probability of each token given its context.

        If ``gradient`` is provided, it is overwritten with the gradient of the total negative log likelihood.
        """
        embeddings, output_weights = self._unpacked(weights)
        order = np.argsort((tokens // self.groups).astype(np.uint16), kind="stable")
        contexts, (group_ids, member_ids) = contexts.take(order, axis=1), np.divmod(
            tokens[order], self.groups
        )
        group_offsets = np.searchsorted(group_ids, np.arange(self.groups + 1)).tolist()
        group_slices = [
            slice(start, stop) for start, stop in zip(group_offsets, group_offsets[1:])
        ]

        activations = np.tanh(embeddings.take(contexts, axis=0).sum(axis=0))
        hidden = np.ones((self.width + 1, len(tokens)), np.float32)
        hidden[:-1] = activations.T
        group_scores = output_weights[self.groups] @ hidden
        member_scores = np.concatenate(
            [w @ hidden[:, cols] for w, cols in zip(output_weights, group_slices)],
            axis=1,
        )
        log_probs = np.empty(len(tokens))
        log_probs[order] = _logits_to_errors(
            group_scores, group_ids
        ) + _logits_to_errors(member_scores, member_ids)
        if gradient is None:
            return log_probs

        embedding_grad, output_grad = self._unpacked(gradient)
        output_grad[self.groups] = group_scores @ hidden.T
        hidden_grad = output_weights[self.groups].T @ group_scores
        for group_id, cols in enumerate(group_slices):
            output_grad[group_id] = member_scores[:, cols] @ hidden[:, cols].T
            hidden_grad[:, cols] += output_weights[group_id].T @ member_scores[:, cols]
        hidden_grad = (hidden_grad * (1 - hidden**2)).astype(np.float64)
        for unit in range(self.width):
            embedding_grad[:, unit] = np.bincount(
                contexts.ravel(),
                np.tile(hidden_grad[unit], len(contexts)),
                len(embeddings),
            )
        return log_probs

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the embeddings and the output weights.

        There is one softmax layer per group and one over the groups, each with a bias as its last column.
        """
        return [
            (2 * self.reach * (self.tokens + 1), self.width),
            (self.groups + 1, self.groups, self.width + 1),
        ]

    def _unpacked(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(weights, [prod(self._shapes[0])])
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]


def _logits_to_errors(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Overwrite each column of logits with its softmax minus the one-hot target; return target log probabilities."""
    target_indices = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits /= sum_exp
    logits[target_indices] -= 1
    return target_logits - np.log(sum_exp)
