"""Shared training utilities for document classifiers: size-limited sampling and an optimiser."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from kerbside.llm.frames import stage
from kerbside.llm.texts import to_utf8_bytes


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size of a training sample."""

    documents: int = 10_000
    text_bytes: int = 48 * 2**20


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample whole documents by id hash, returning `doc_id`, `text` (as bytes) and `label`.

    Labels other than 0 or 1, and labels with a null or unmatched `doc_id`, are ignored. An id with multiple
    labels or texts uses the maximum of each. The sample is deduplicated on text and label.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(limits.documents)
    )
    texts = docs.select("doc_id", to_utf8_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = stage(
        texts.groupBy("draw", "doc_id", "label").agg(F.max("text").alias("text"))
    )

    remaining_bytes = limits.text_bytes
    seen = set()
    excluded = []
    for id_hash, size, example_hash in sorted(
        sample.select("draw", length("text"), xxhash64("text", "label")).collect()
    ):
        if size <= remaining_bytes and example_hash not in seen:
            remaining_bytes -= size
            seen.add(example_hash)
        else:
            excluded.append(f"{id_hash}L")
    return sample.filter(
        f"draw NOT IN ({', '.join(excluded)})" if excluded else "true"
    ).drop("draw")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


class Adam:
    """Gradient descent with adaptive per-parameter learning rates (Kingma and Ba, 2015)."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], rate: float, decay: float = 0.0
    ):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(weight) for name, weight in weights.items()}
        self._squares = {
            name: np.zeros_like(weight) for name, weight in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one optimisation step, updating the weights in place."""
        self._steps += 1
        for name, gradient in gradients.items():
            weight = self._weights[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
            weight -= self._rate * (update + self._decay * weight)
