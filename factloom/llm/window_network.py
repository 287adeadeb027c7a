"""A small NumPy network that predicts the class of a masked token from its left and right context."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MASKED = -1
_SQUARED_GRADIENT_DECAY = 0.99


class Layers(NamedTuple):
    """Per-layer views into a flat vector of weights or gradients."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Batch(NamedTuple):
    """Target `classes` of consecutive tokens (`MASKED` for padding) and their `inputs`, with `radius` extra at each end."""

    inputs: np.ndarray
    classes: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Embeds the `radius` tokens on each side of the target, then applies one hidden layer and a softmax.

    The target token is never an input. Weights are stored separately, as a flat vector that Spark can average.
    """

    n_inputs: int
    n_classes: int
    radius: int = 2
    n_features: int = 12
    n_hidden: int = 32

    def initial_weights(self, class_priors: np.ndarray) -> np.ndarray:
        """Return initial weights that predict `class_priors` regardless of context."""
        rng = np.random.default_rng(0)
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self._layers(weights)
        layers.embeddings[:] = rng.normal(0, 0.2, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, math.sqrt(2 / layers.hidden.shape[1]), layers.hidden.shape
        )
        layers.output_bias[:, 0] = np.log(class_priors)
        return weights

    def log_probabilities(self, weights: np.ndarray, batch: Batch) -> np.ndarray:
        """Return the log-probability of each token's class given its context window, or zero for padding."""
        _, _, logits = self._forward(self._layers(weights), batch)
        target_logits = logits[batch.classes, np.arange(len(batch.classes))]
        return (target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))) * (
            batch.classes != MASKED
        )

    def gradient(self, weights: np.ndarray, batch: Batch) -> np.ndarray:
        """Compute the gradient of the batch's mean negative log-likelihood."""
        layers = self._layers(weights)
        n_tokens = len(batch.classes)
        windows, hidden, output_grad = self._forward(layers, batch)
        loss_weights = (batch.classes != MASKED) / np.float32(n_tokens)
        output_grad *= loss_weights / np.exp(output_grad, out=output_grad).sum(axis=0)
        output_grad[batch.classes, np.arange(n_tokens)] -= loss_weights
        hidden_grad = layers.output.T @ output_grad
        hidden_grad *= hidden > 0

        gradient = np.zeros_like(weights)
        layer_grads = self._layers(gradient)
        layer_grads.output[:], layer_grads.output_bias[:, 0] = (
            output_grad @ hidden.T,
            output_grad.sum(axis=1),
        )
        layer_grads.hidden[:], layer_grads.hidden_bias[:, 0] = (
            hidden_grad @ windows.T,
            hidden_grad.sum(axis=1),
        )
        input_grad = np.zeros((self.n_features, len(batch.inputs)), weights.dtype)
        for offset, grad in zip(
            self._steps(),
            (layers.hidden.T @ hidden_grad).reshape(-1, self.n_features, n_tokens),
        ):
            input_grad[:, offset : offset + n_tokens] += grad
        for embedding_grad, grad in zip(layer_grads.embeddings, input_grad):
            np.add.at(embedding_grad, batch.inputs, grad)
        return gradient

    def train(
        self, weights: np.ndarray, batches: Iterable[Batch], learning_rate: float
    ) -> tuple[np.ndarray, int]:
        """Run one RMSprop step per batch. Return the updated weights and the number of tokens seen."""
        weights, mean_squared_grad, n_tokens = weights.copy(), np.zeros_like(weights), 0
        for step, batch in enumerate(batches, 1):
            gradient = self.gradient(weights, batch)
            mean_squared_grad += (
                gradient * gradient + 1e-10 - mean_squared_grad
            ) * max(1 - _SQUARED_GRADIENT_DECAY, 1 / step)
            weights -= learning_rate * gradient / np.sqrt(mean_squared_grad)
            n_tokens += np.count_nonzero(batch.classes != MASKED)
        return weights, n_tokens

    def _forward(
        self, layers: Layers, batch: Batch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedded context windows, hidden activations and logits, each with one column per token."""
        embedded = layers.embeddings.take(batch.inputs, axis=1)
        windows = np.concatenate(
            [
                embedded[:, offset : offset + len(batch.classes)]
                for offset in self._steps()
            ]
        )
        hidden = layers.hidden @ windows
        hidden += layers.hidden_bias
        hidden *= hidden > 0
        logits = layers.output @ hidden
        logits += layers.output_bias
        logits -= logits.max(axis=0)
        return windows, hidden, logits

    def _steps(self) -> list[int]:
        return [
            offset for offset in range(2 * self.radius + 1) if offset != self.radius
        ]

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.n_features, self.n_inputs),
            (self.n_hidden, 2 * self.radius * self.n_features),
            (self.n_hidden, 1),
            (self.n_classes, self.n_hidden),
            (self.n_classes, 1),
        ]

    def _layers(self, flat_params: np.ndarray) -> Layers:
        shapes = self._shapes()
        parts = np.split(
            flat_params, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))
