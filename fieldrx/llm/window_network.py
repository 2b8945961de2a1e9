"""A small neural network that predicts a masked token from its surrounding context window."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

CONTEXT_RADIUS = 2
EMBEDDING_DIM = 8
HIDDEN_DIM = 32
CLASS_OUTPUTS = 128

# Clip logits so that exp() neither overflows nor yields subnormals, which make arithmetic much slower.
MAX_LOGIT = 25.0

# Compute softmaxes and weight updates in blocks that fit in the CPU cache.
BLOCK_ROWS = 320
WEIGHT_PARTS = 8

OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)


class WindowNetwork:
    """Context embeddings, one ReLU layer and a softmax, stored in one flat ``weights`` array.

    The softmax is hierarchical, with both levels conditioned on the context. The top level selects
    one of the first ``singles`` outputs or a class of ``CLASS_OUTPUTS`` later outputs, which has its
    own softmax. The first hidden unit is fixed at 1, so its outgoing weights act as biases.
    """

    def __init__(
        self,
        n_inputs: int,
        n_outputs: int,
        weights: np.ndarray | None = None,
        singles: int = 0,
    ) -> None:
        self.inputs = n_inputs
        self.outputs = n_outputs
        self.singles = singles or n_outputs
        self.firsts = np.arange(self.singles, n_outputs + 1, CLASS_OUTPUTS)
        n_classes = len(self.firsts) - 1
        shapes = [(n_inputs, EMBEDDING_DIM), (len(OFFSETS) * EMBEDDING_DIM, HIDDEN_DIM)]
        shapes += [
            (HIDDEN_DIM, self.singles + n_classes),
            *[(HIDDEN_DIM, CLASS_OUTPUTS)] * n_classes,
        ]
        ends = np.cumsum([rows * columns for rows, columns in shapes])
        self.weights = (
            np.zeros(ends[-1], np.float32) if weights is None else weights.copy()
        )
        layers = map(np.reshape, np.split(self.weights, ends[:-1]), shapes)
        self.embeddings, self.inner, *self.softmaxes = layers

    @classmethod
    def untrained(
        cls, n_inputs: int, counts: np.ndarray, seed: int, singles: int = 0
    ) -> "WindowNetwork":
        """Initialize a network that predicts the unigram distribution regardless of context."""
        network = cls(n_inputs, len(counts), singles=singles)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.inner[:] = rng.normal(
            0, len(network.inner) ** -0.5, network.inner.shape
        )
        member_counts = counts[network.singles :].reshape(-1, CLASS_OUTPUTS)
        class_counts = np.append(counts[: network.singles], member_counts.sum(axis=1))
        for softmax, frequencies in zip(
            network.softmaxes, [class_counts, *member_counts]
        ):
            softmax[0] = np.log(frequencies / frequencies.mean())
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target given its context tokens at ``OFFSETS``."""
        order = targets.argsort(kind="stable")
        log_probs = np.empty(len(targets))
        _, hidden = self._hidden(contexts.take(order, axis=0))
        class_probs, member_probs = np.ones((2, len(targets)), hidden.dtype)
        for softmax_idx, blocks in self._choices(hidden, targets[order]):
            for rows, target_idx, exp_logits, row_sums in blocks:
                np.divide(
                    exp_logits.take(target_idx),
                    row_sums,
                    out=(member_probs if softmax_idx else class_probs)[rows],
                )
        log_probs[order] = np.log(class_probs).astype(float) + np.log(member_probs)
        return log_probs

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        grads: "WindowNetwork | None" = None,
    ) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, stored in ``grads.weights``."""
        grads = grads or self._twin()
        order = targets.argsort(kind="stable")
        grads.weights[:], contexts = 0, contexts.take(order, axis=0)
        window, hidden = self._hidden(contexts)
        hidden_grad = np.zeros_like(hidden)
        for softmax_idx, blocks in self._choices(hidden, targets[order]):
            softmax_grad = grads.softmaxes[softmax_idx]
            weights_t = self.softmaxes[softmax_idx].T.copy()
            for rows, target_idx, exp_logits, row_sums in blocks:
                exp_logits.ravel()[target_idx] -= row_sums
                scale = (
                    np.reciprocal(row_sums).repeat(HIDDEN_DIM).reshape(-1, HIDDEN_DIM)
                )
                softmax_grad += (hidden[rows] * scale).T.dot(exp_logits)
                scale *= exp_logits.dot(weights_t)
                hidden_grad[rows] += scale
        hidden_grad *= hidden > 0
        hidden_grad[:, 0] = 0

        np.matmul(window.T, hidden_grad, out=grads.inner)
        # View the embedding gradients as complex numbers to accumulate two components at a time.
        complex_dtype = np.result_type(hidden_grad, 1j)
        token_ids = contexts.ravel().astype(np.intp)
        window_grad = hidden_grad.dot(self.inner.T.copy(), window)
        columns = window_grad.reshape(-1, EMBEDDING_DIM).view(complex_dtype).T
        for embedding_grad, column in zip(
            grads.embeddings.view(complex_dtype).T, columns
        ):
            np.add.at(embedding_grad, token_ids, column)
        return grads.weights

    def fit(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray]], rate: float
    ) -> int:
        """Run one RMSProp step per batch of examples and return the number of tokens processed."""
        grads, n_tokens = self._twin(), 0
        state = self.weights, grads.weights, np.zeros_like(self.weights)
        blocks = list(zip(*(np.array_split(values, WEIGHT_PARTS) for values in state)))
        for step, (contexts, targets) in enumerate(examples, 1):
            self.gradient(contexts, targets, grads)
            for weights, grad, mean_square in blocks:
                delta = grad * grad
                delta += 1e-2
                delta -= mean_square
                delta *= max(1 / step, 0.01)
                mean_square += delta
                grad *= rate
                grad /= np.sqrt(mean_square, out=delta)
                weights -= grad
            n_tokens += len(targets)
        return n_tokens

    def _twin(self) -> "WindowNetwork":
        return WindowNetwork(self.inputs, self.outputs, self.weights, self.singles)

    def _hidden(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        window = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = window @ self.inner
        hidden[:, 0] = 1
        return window, hidden.clip(0, np.inf, out=hidden)

    def _choices(self, hidden: np.ndarray, targets: np.ndarray) -> Iterator[tuple]:
        """Yield the index and blocks of each softmax used by ``targets``, which must be sorted.
        Each block is (row slice, flat target indices, exponentiated logits, row sums).
        """
        targets = targets.astype(np.intp)
        classes, members = np.divmod(targets - self.singles, CLASS_OUTPUTS)
        classes = np.where(classes < 0, targets, self.singles + classes)
        row_ranges = [
            (0, len(targets)),
            *pairwise(targets.searchsorted(self.firsts).tolist()),
        ]
        bounds = [np.array(bound, hidden.dtype) for bound in (-MAX_LOGIT, MAX_LOGIT)]
        class_level, member_level = (
            (columns, np.arange(BLOCK_ROWS) * width, np.ones(width, hidden.dtype))
            for columns, width in (
                (classes, self.softmaxes[0].shape[1]),
                (members, CLASS_OUTPUTS),
            )
        )

        def iter_blocks(softmax_idx: int, start: int, end: int) -> Iterator[tuple]:
            columns, row_starts, ones = member_level if softmax_idx else class_level
            for block_start in range(start, end, BLOCK_ROWS):
                rows = slice(block_start, min(block_start + BLOCK_ROWS, end))
                exp_logits = hidden[rows].dot(self.softmaxes[softmax_idx])
                np.exp(exp_logits.clip(*bounds, out=exp_logits), out=exp_logits)
                yield rows, row_starts[: len(exp_logits)] + columns[
                    rows
                ], exp_logits, exp_logits.dot(ones)

        for softmax_idx, (start, end) in enumerate(row_ranges):
            if start < end:
                yield softmax_idx, iter_blocks(softmax_idx, start, end)
