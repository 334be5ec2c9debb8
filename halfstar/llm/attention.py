"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous group of feature rows, and only bags are labelled. Each instance is encoded
and weighted by gated attention, and the bag is classified from the weighted mean of the encodings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets, concat_ranges
from halfstar.llm.learning import (
    Weights,
    optimise_with_adam,
    init_weight_matrix,
    sigmoid,
)

HIDDEN_UNITS = 24
ATTENTION_UNITS = 12

_STEPS = 800
_BAGS_PER_STEP = 64
_RATE = 0.01
_DECAY = 0.1
# Lower bound on the scale, so standardisation does not over-amplify low-variance features.
_MIN_SCALE = 0.05


class Activations(NamedTuple):
    """Forward-pass outputs. The first four fields are per instance, the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Network weights, plus the ``centre`` and ``scale`` used to standardise features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
    ) -> "AttentionModel":
        """Train on labelled bags. If a class is missing, predict the smoothed base rate."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        n_positive = int(labels.sum())
        weights = {
            "encoder": init_weight_matrix(rng, n_features, HIDDEN_UNITS),
            "encoder_bias": np.zeros(HIDDEN_UNITS),
            "content": init_weight_matrix(rng, HIDDEN_UNITS, ATTENTION_UNITS),
            "gate": init_weight_matrix(rng, HIDDEN_UNITS, ATTENTION_UNITS),
            "attention": init_weight_matrix(rng, ATTENTION_UNITS),
            "output": np.zeros(HIDDEN_UNITS),
            "output_bias": np.log([(n_positive + 1) / (len(labels) - n_positive + 1)]),
        }
        if n_positive in (0, len(labels)):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        scale = np.maximum(features.std(axis=0), _MIN_SCALE)
        model = cls(features.mean(axis=0, dtype=float), scale, weights)
        starts = lengths_to_offsets(bag_sizes)

        def compute_batch_gradients() -> Weights:
            bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
            batch = features[concat_ranges(starts[bag_ids], bag_sizes[bag_ids])]
            # Input noise keeps the network from overfitting to a few mislabelled bags.
            noise = rng.standard_normal(batch.shape, np.float32) * scale
            return model.gradients(batch + noise, bag_sizes[bag_ids], labels[bag_ids])

        optimise_with_adam(weights, compute_batch_gradients, _STEPS, _RATE, _DECAY)
        return model

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Run the forward pass on bags of ``bag_sizes`` rows. Bags must be non-empty."""
        weights = self.weights
        starts = lengths_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh(
            self._standardised(features) @ weights["encoder"] + weights["encoder_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        exp_logits = np.exp((content * gate) @ weights["attention"])
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, starts), bag_sizes
        )
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over a batch of bags."""
        weights = self.weights
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, bag_sizes
        )
        d_logit = (scores - labels) / len(labels)
        d_instance_logit = np.repeat(d_logit, bag_sizes) * attention
        d_attn_logit = d_instance_logit * (
            (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ weights["output"]
        )
        d_gated = np.outer(d_attn_logit, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(d_instance_logit, weights["output"])
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded *= 1 - encoded**2
        return {
            "encoder": self._standardised(features).T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logit @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale
