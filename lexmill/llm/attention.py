"""NumPy implementation of a small causal self-attention model, run on batches within one task.

The model has one attention head with a learned relative position bias. A feed-forward layer combines
the attention output with the token embedding and predicts the class of the next token. With one
head, the key and value projections fold into the query and feed-forward weights, so they are not
computed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lexmill.llm.texts import lengths_to_offsets, ranges

Weights = dict[str, np.ndarray]

# Clip logits to this magnitude so that softmax can skip the max-subtraction pass.
MAX_LOGIT = 30.0


class ModelConfig(NamedTuple):
    """Model dimensions. Windows have ``context`` tokens and predict at the last ``stride``."""

    context: int = 16
    stride: int = 12
    width: int = 8
    hidden: int = 16
    n_inputs: int = 1024
    n_classes: int = 32


class Windows(NamedTuple):
    """Inputs and target classes, one row per window. A text's final targets are padded with -1."""

    inputs: np.ndarray
    targets: np.ndarray
    owners: np.ndarray


def build_windows(
    inputs: np.ndarray,
    classes: np.ndarray,
    lengths: np.ndarray,
    start_token: int,
    config: ModelConfig,
) -> Windows:
    """Build overlapping windows in which every token is a target exactly once.

    The tokens of all texts are passed concatenated. Windows never cross text boundaries: each text
    is left-padded with ``start_token``.
    """
    left_pad = config.context - config.stride + 1
    n_windows = -(-lengths // config.stride)
    offsets = lengths_to_offsets(left_pad + n_windows * config.stride)
    positions = ranges(offsets[:-1] + left_pad, lengths)
    padded_inputs = np.full(offsets[-1], start_token, inputs.dtype)
    padded_classes = np.full(offsets[-1], -1, classes.dtype)
    padded_inputs[positions], padded_classes[positions] = inputs, classes

    text_ids = np.repeat(np.arange(len(lengths)), n_windows)
    starts = (
        offsets[text_ids] + ranges(np.zeros_like(n_windows), n_windows) * config.stride
    )
    window_view = np.lib.stride_tricks.sliding_window_view
    targets = window_view(padded_classes, config.stride)[starts + left_pad]
    return Windows(
        window_view(padded_inputs, config.context)[starts], targets, text_ids
    )


def init_weights(config: ModelConfig, class_priors: np.ndarray, seed: int) -> Weights:
    """Initialize random weights, with the output layer set to predict the class priors."""
    rng = np.random.default_rng(seed)
    width, hidden = config.width, config.hidden
    weights = {
        "embedding": rng.normal(0, 0.5, (config.n_inputs, width)),
        "query": rng.normal(0, 1 / width, (width, width)),
        "distance_bias": -np.log1p(np.abs(np.arange(config.context) - 1)),
        "from_token": rng.normal(0, width**-0.5, (width, hidden)),
        "from_attended": rng.normal(0, width**-0.5, (width, hidden)),
        "output": np.zeros((hidden, config.n_classes)),
        "output_bias": np.log(class_priors),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)


class ForwardPass:
    """A forward pass over a batch of windows, with activations cached for backpropagation.

    After the attention step, arrays have a column per token, since NumPy is fastest on long rows.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, targets: np.ndarray
    ) -> None:
        (n_windows, context), stride = inputs.shape, targets.shape[1]
        width = weights["embedding"].shape[1]
        self._weights, self._inputs = weights, inputs
        self._is_real = targets.ravel() >= 0
        self._targets = targets.ravel().clip(0).astype(int)
        self._by_window = (n_windows, -1, width)
        self._by_token = (-1, width)

        self._seen = weights["embedding"].take(inputs, axis=0)
        self._own = self._seen[:, -stride:].reshape(self._by_token)
        self._queries = (self._own @ weights["query"]).reshape(self._by_window)
        self._distances = np.arange(context - stride, context)[:, None] - np.arange(
            context
        )
        masked_bias = np.exp(weights["distance_bias"][self._distances]) * (
            self._distances >= 0
        )
        self._keys = self._seen.transpose(0, 2, 1).copy()
        self._affinity = _clipped_exp(self._queries @ self._keys)
        self._affinity *= masked_bias
        self._totals = self._affinity.reshape(-1, context) @ np.ones(
            context, self._seen.dtype
        )
        sums = (self._affinity @ self._seen).reshape(self._by_token)
        self._attended = np.divide(sums.T, self._totals, order="C")

        self._state = weights["from_token"].T @ self._own.T
        self._state += weights["from_attended"].T @ self._attended
        np.tanh(self._state, out=self._state)
        self._odds = _clipped_exp(weights["output"].T @ self._state)
        self._prior = np.exp(weights["output_bias"])
        self._normalizer = self._prior @ self._odds
        self._cells = self._targets * len(self._targets) + np.arange(len(self._targets))

    def log_likelihoods(self) -> np.ndarray:
        """Return the log-likelihood of each window's targets, in nats."""
        target_scores = self._odds.ravel()[self._cells] * self._prior[self._targets]
        log_probs = np.log(target_scores / self._normalizer) * self._is_real
        return log_probs.reshape(len(self._inputs), -1).sum(axis=1, dtype=np.float64)

    def gradients(self) -> Weights:
        """Return gradients of the summed negative log-likelihood. Invalidates this forward pass."""
        weights = self._weights
        window_shape = self._by_window
        token_shape = self._by_token

        # The logit gradient is ``residuals`` scaled by row and by column. That scaling is applied
        # to the smaller operands of the products below instead.
        residuals = self._odds
        token_scale = self._is_real / self._normalizer
        residuals.ravel()[self._cells] -= self._normalizer / self._prior[self._targets]
        scaled_state = self._state * token_scale
        d_hidden = (weights["output"] * self._prior) @ residuals
        d_hidden *= token_scale - scaled_state * self._state

        d_sums = weights["from_attended"] @ d_hidden
        d_sums /= self._totals
        baseline = (
            (d_sums * self._attended).sum(axis=0).reshape(len(self._inputs), -1, 1)
        )
        d_sums = d_sums.T.copy().reshape(window_shape)
        d_scores = d_sums @ self._keys
        d_scores -= baseline
        d_scores *= self._affinity
        d_queries = (d_scores @ self._seen).reshape(token_shape)
        d_tokens = d_hidden.T @ weights["from_token"].T + d_queries @ weights["query"].T
        d_embed = self._affinity.transpose(0, 2, 1) @ d_sums
        d_embed += d_scores.transpose(0, 2, 1) @ self._queries
        d_embed[:, -d_sums.shape[1] :] += d_tokens.reshape(window_shape)

        ids = self._inputs.ravel().astype(int)
        vocab_size = len(weights["embedding"])
        columns = [
            np.bincount(ids, col, vocab_size) for col in d_embed.reshape(token_shape).T
        ]
        d_bias = d_scores.sum(axis=0).ravel()
        return {
            "embedding": np.column_stack(columns),
            "query": self._own.T @ d_queries,
            "distance_bias": np.bincount(self._distances.clip(0).ravel(), d_bias),
            "from_token": (d_hidden @ self._own).T,
            "from_attended": self._attended @ d_hidden.T,
            "output": (scaled_state @ residuals.T) * self._prior,
            "output_bias": (residuals @ token_scale) * self._prior,
        }


def flatten(weights: Weights) -> np.ndarray:
    """Concatenate all weights into a new vector."""
    return np.concatenate(
        [values.ravel() for values in weights.values()], dtype=np.float32
    )


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    """Split a vector into views with the names and shapes of ``template``."""
    parts = np.split(
        vector, np.cumsum([values.size for values in template.values()])[:-1]
    )
    return {
        name: part.reshape(template[name].shape) for name, part in zip(template, parts)
    }


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Operates on a copy of the weights."""

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self.vector = flatten(weights)
        self.weights = unflatten(self.vector, weights)
        self._rate, self._n_steps = learning_rate, 0
        self._mean, self._square = np.zeros((2, len(self.vector)), np.float32)

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step to the weights."""
        self._n_steps += 1
        # The epsilon keeps the moments of unused embeddings from becoming slow subnormal floats.
        gradient = flatten(gradients) + np.float32(1e-12)
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        self.vector -= step_size * self._mean / (np.sqrt(self._square) + 1e-3)
