"""A gated-attention network for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A *bag* is a non-empty, contiguous range of rows in a feature matrix, delimited by ``offsets``. Rows
are encoded and weighted by attention within their bag, and the weighted sum is scored::

    h = tanh(x E + e)    a = softmax((tanh(h V) * sigmoid(h U)) w)    p = sigmoid(sum(a h) c + b)
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from termloom.llm.batches import lengths_to_offsets

_ENCODING_WIDTH, _ATTENTION_WIDTH = 24, 12
_BAGS_PER_STEP = 96
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4
_MOMENTUM, _SMOOTHING = 0.9, 0.999


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass(NamedTuple):
    """Intermediate activations and bag scores from a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """The network's weights."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        """Run a forward pass and return the activations and bag scores."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = sigmoid(pooled @ self.head + self.head_bias)
        return ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Return the gradient of the mean bag cross-entropy, with the same shape as the weights."""
        activations = self.forward(features, offsets)
        bag_ids = np.repeat(np.arange(len(labels)), np.diff(offsets))
        d_bag = (activations.scores - labels) / len(labels)
        d_row = d_bag[bag_ids] * activations.attention
        d_logit = d_row * (
            (activations.encoded - activations.pooled[bag_ids]) @ self.head
        )
        d_product = np.outer(d_logit, self.attention)
        d_content = d_product * activations.gate * (1 - activations.content**2)
        d_gate = (
            d_product * activations.content * activations.gate * (1 - activations.gate)
        )
        d_encoded = (
            np.outer(d_row, self.head)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_encoded *= 1 - activations.encoded**2
        return GatedAttention(
            encoder=features.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=activations.encoded.T @ d_content,
            gate=activations.encoded.T @ d_gate,
            attention=d_logit @ (activations.content * activations.gate),
            head=d_bag @ activations.pooled,
            head_bias=d_bag.sum(keepdims=True),
        )


def init_network(n_features: int, rng: np.random.RandomState) -> GatedAttention:
    """Initialize random weights and a zero output layer, so an untrained network predicts 0.5."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return GatedAttention(
        encoder=init_weights(n_features, _ENCODING_WIDTH),
        encoder_bias=np.zeros(_ENCODING_WIDTH),
        content=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        gate=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        attention=init_weights(_ATTENTION_WIDTH),
        head=np.zeros(_ENCODING_WIDTH),
        head_bias=np.zeros(1),
    )


def fit_network(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    n_steps: int,
    seed: int,
) -> GatedAttention:
    """Train all weights on bag-level labels using Adam with linear learning rate decay."""
    rng = np.random.RandomState(seed)
    network = init_network(n_features, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1 if len(bags) else 0):
        batch_indices = rng.randint(len(bags), size=_BAGS_PER_STEP)
        batch = [bags[i] for i in batch_indices]
        offsets = lengths_to_offsets([len(bag) for bag in batch])
        gradients = network.gradient(
            np.concatenate(batch), offsets, labels[batch_indices]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / n_steps)
        learning_rate *= (1 - _SMOOTHING**step) ** 0.5 / (1 - _MOMENTUM**step)
        for weights, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            grad = grad + _WEIGHT_DECAY * weights
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SMOOTHING) * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
