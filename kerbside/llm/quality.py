"""A quality classifier by attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. One layer encodes every passage, gated
attention decides how much each one counts, and a logistic output scores their weighted mean. A single
bad passage can thus decide a long document.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kerbside.llm.arrays import (
    expand_ranges,
    flatten,
    lists_of,
    offsets_of,
    owners_of,
    struct_of,
)
from kerbside.llm.passages import FEATURES, FORM_FEATURES, describe_passages
from kerbside.llm.texts import per_text
from kerbside.llm.training import Adam, SampleBound, labelled_sample, sigmoid

Weights = dict[str, np.ndarray]

_BATCH_DOCUMENTS = 32
_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class Attention:
    """What the network computes for a batch of bags, passage by passage and then bag by bag."""

    inputs: np.ndarray
    owners: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gates: np.ndarray
    shares: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """The network's weights, the length of its passages, and how their features are standardised."""

    weights: Weights
    passage_words: int
    centre: np.ndarray
    spread: np.ndarray

    def judge(self, text: Column | str = "text") -> Column:
        """Give a whole text's `score`, the probability of good quality, and the `attention` paid to each passage.

        A null or empty text is one passage without words.
        """
        return per_text(
            self._judge, "score double, attention array<double>", _SLICE_BYTES
        )(text)

    def score(self, text: Column | str = "text") -> Column:
        """Give just the score of `judge`."""
        return self.judge(text)["score"]

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        features, sizes = describe_passages(texts, self.passage_words)
        seen = attend(self.weights, (features - self.centre) / self.spread, sizes)
        return struct_of(score=seen.scores, attention=lists_of(sizes, seen.shares))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleBound = SampleBound(),
    passage_words: int = 64,
    width: int = 32,
    steps: int = 1500,
) -> QualityModel:
    """Train encoder, attention and output together. The same rows give the same model, however they are split.

    Args:
        docs: Documents with a `doc_id` and a `text`. Only the text is an input of the model.
        labels: A `doc_id` and a `label`, 1 for good. `labelled_sample` says how odd ones are read.
            Without any usable label, the model scores every text 0.5.
        bound: The size of the training sample.
        passage_words: The most words in a passage.
        width: The length of an encoded passage.
        steps: The number of mini-batches to train on.
    """
    describe = per_text(
        partial(_feature_lists, passage_words), "array<float>", _SLICE_BYTES
    )
    sample = labelled_sample(docs, labels, bound).select(
        "doc_id", "label", describe("text").alias("features")
    )
    bags = sample.toArrow().sort_by("doc_id")
    random = np.random.default_rng(0)
    weights = initial_weights(random, FEATURES, width)
    if not len(bags):
        return QualityModel(
            weights, passage_words, np.zeros(FEATURES), np.ones(FEATURES)
        )

    features = flatten(bags["features"]).reshape(-1, FEATURES)
    targets = bags["label"].to_numpy()
    sizes = bags["features"].combine_chunks().value_lengths().to_numpy() // FEATURES
    # Hashed words keep their small spread, so they gain weight only where form alone can't explain the labels.
    centre = features.mean(axis=0, dtype=np.float64)
    spread = np.where(
        np.arange(FEATURES) < FORM_FEATURES,
        features.std(axis=0, dtype=np.float64) + 0.1,
        1,
    )
    starts = offsets_of(sizes)
    optimiser = Adam(weights, rate=0.005, decay=0.1)
    for _ in range(steps):
        batch = random.integers(len(bags), size=_BATCH_DOCUMENTS)
        seen = attend(
            weights,
            (features[expand_ranges(starts[batch], sizes[batch])] - centre) / spread,
            sizes[batch],
        )
        optimiser.step(gradients(weights, seen, targets[batch]))
    return QualityModel(weights, passage_words, centre, spread)


def initial_weights(random: np.random.Generator, features: int, width: int) -> Weights:
    """Draw an untrained network, which scores every bag 0.5."""
    return {
        "encoder": random.normal(0, 0.1 / np.sqrt(features), (features, width)),
        "encoder_bias": np.zeros(width),
        "content": random.normal(0, 1 / np.sqrt(width), (width, width)),
        "gate": random.normal(0, 1 / np.sqrt(width), (width, width)),
        "attention": np.zeros(width),
        "output": np.zeros(width),
        "output_bias": np.zeros(1),
    }


def attend(weights: Weights, inputs: np.ndarray, sizes: np.ndarray) -> Attention:
    """Run the network on consecutive bags of the given sizes, none of them empty."""
    starts = offsets_of(sizes)[:-1]
    owners = owners_of(sizes)
    encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gates = sigmoid(encoded @ weights["gate"])
    energies = (content * gates) @ weights["attention"]
    odds = np.exp(energies - np.maximum.reduceat(energies, starts)[owners])
    shares = odds / np.add.reduceat(odds, starts)[owners]
    pooled = np.add.reduceat(shares[:, None] * encoded, starts)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Attention(inputs, owners, encoded, content, gates, shares, pooled, scores)


def gradients(weights: Weights, seen: Attention, targets: np.ndarray) -> Weights:
    """Give the gradient of the bags' mean cross-entropy."""
    at_logits = (seen.scores - targets) / len(targets)
    at_pooled = np.outer(at_logits, weights["output"])[seen.owners]
    at_energies = seen.shares * np.sum(
        at_pooled * (seen.encoded - seen.pooled[seen.owners]), axis=1
    )
    at_gated = np.outer(at_energies, weights["attention"])
    at_content = at_gated * seen.gates * (1 - seen.content**2)
    at_gates = at_gated * seen.content * seen.gates * (1 - seen.gates)
    at_encoded = (
        seen.shares[:, None] * at_pooled
        + at_content @ weights["content"].T
        + at_gates @ weights["gate"].T
    )
    at_encoded *= 1 - seen.encoded**2
    return {
        "encoder": seen.inputs.T @ at_encoded,
        "encoder_bias": at_encoded.sum(axis=0),
        "content": seen.encoded.T @ at_content,
        "gate": seen.encoded.T @ at_gates,
        "attention": at_energies @ (seen.content * seen.gates),
        "output": at_logits @ seen.pooled,
        "output_bias": at_logits.sum(keepdims=True),
    }


def _feature_lists(passage_words: int, texts: pa.Array) -> pa.ListArray:
    features, sizes = describe_passages(texts, passage_words)
    return lists_of(sizes * FEATURES, features.ravel())
