"""Toxicity classifier using mean-pooled subword embeddings and a linear softmax layer (Joulin et al., 2017).

Subwords are character n-grams of length 3 to 6, including word boundary markers. This handles
misspellings not seen in training, which still share most of their n-grams with the original word.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, when

from kerbside.llm.arrays import (
    HASH_MULTIPLIER,
    dense_ranks,
    expand_ranges,
    find_sorted,
    flatten,
    make_list_array,
    lengths_to_offsets,
    make_struct_array,
)
from kerbside.llm.frames import stage
from kerbside.llm.simhash import group_near_duplicates
from kerbside.llm.texts import Batches, make_text_udf, split_batches, split_words
from kerbside.llm.training import Adam, SampleLimits, sample_labelled_documents

SUBWORD_LENGTHS = range(3, 7)

# Likelihood-ratio test threshold for selecting a subword as a feature (p < 0.00001).
# Other subwords have zero embeddings, so that noise doesn't outweigh a few toxic words.
MIN_FEATURE_SCORE = 20.0

_HASH_BITS = 40
_TRAINING_SLICE_BYTES = 2**19
_SCORING_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted subword hashes, their embeddings, and a softmax layer over (non-toxic, toxic)."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability of the full text. Null or empty text has a zero mean embedding."""
        return make_text_udf(self.probabilities, "double", _SCORING_SLICE_BYTES)(text)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts. The model is linear, so embeddings can be projected before averaging."""
        words = split_words(texts, lower=True)
        (word_ids, vocabulary), doc_indices = words.encode(), words.owners
        vocab_indices, hashes = _hash_subwords(vocabulary)
        found, feature_indices = find_sorted(self.subwords, hashes)

        def sum_per_doc(
            vocab_indices: np.ndarray, values: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(
                doc_indices,
                np.bincount(vocab_indices, values, len(vocabulary))[word_ids],
                len(texts),
            )

        logit_sums = np.column_stack(
            [
                sum_per_doc(vocab_indices[found], logits[feature_indices])
                for logits in (self.embeddings @ self.output).T
            ]
        )
        return pa.array(
            _softmax(
                logit_sums / np.maximum(sum_per_doc(vocab_indices), 1)[:, None]
                + self.bias
            )[:, 1]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    dimensions: int = 16,
    epochs: int = 200,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer. The result is deterministic regardless of partitioning.

    Args:
        docs: Documents with `doc_id` and `text` columns. Only the text is used for features.
        labels: Rows with `doc_id` and `label` (1 for toxic). See `sample_labelled_documents` for how invalid
            or conflicting labels are handled. With no valid labels, the model scores every text 0.5.
        bound: Size limits for the training sample, applied before near-duplicates with the same label are removed.
            Training memory grows with the number of (sampled document, selected subword) pairs.
        dimensions: Embedding size.
        epochs: Number of passes over the sample.
    """
    sample = _deduplicate_sample(sample_labelled_documents(docs, labels, bound))
    subwords = _select_informative_subwords(sample)
    bag = make_text_udf(
        partial(_build_subword_bags, subwords),
        "rows array<long>, shares array<double>",
        _TRAINING_SLICE_BYTES,
    )("text")
    bags = (
        sample.select("doc_id", "label", bag.alias("bag"))
        .select("doc_id", "label", "bag.*")
        .toArrow()
    )
    return _train(subwords, bags.sort_by("doc_id"), dimensions, epochs)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Each score depends only on the row's text."""
    return docs.filter(model.score() < threshold)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one document per near-duplicate group and label, so duplicates don't inflate feature scores."""
    groups = group_near_duplicates(sample).join(
        sample.select("doc_id", "label"), "doc_id"
    )
    representatives = groups.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return stage(sample.join(broadcast(representatives), "doc_id", "semi"))


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word index and hash of every subword, in vocabulary order."""
    joined = (
        b" ".join([b"", *vocabulary.to_numpy(zero_copy_only=False), b""])
        .decode(errors="replace")
        .lower()
    )
    size = len(joined)
    max_length = SUBWORD_LENGTHS[-1]
    code_points = np.frombuffer(
        (joined + " " * max_length).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    is_space = code_points == ord(" ")
    rolling_hash = np.ones(size, np.uint64)
    within_word = np.ones(size, bool)
    hashes, valid_masks = [], []
    for length in range(1, max_length + 1):
        rolling_hash = (
            rolling_hash + code_points[length - 1 :][:size]
        ) * HASH_MULTIPLIER
        if length > 2:
            within_word = within_word & ~is_space[length - 2 :][:size]
        if length in SUBWORD_LENGTHS:
            hashes.append(rolling_hash >> (64 - _HASH_BITS))
            valid_masks.append(within_word)
    vocab_indices = np.repeat(
        np.cumsum(is_space[:size]) - 1, np.sum(valid_masks, axis=0)
    )
    return vocab_indices, np.column_stack(hashes)[np.column_stack(valid_masks)].view(
        np.int64
    )


def _count_subwords(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's distinct subword hashes, then the document index, subword index and count of each pair."""
    words = split_words(texts, lower=True)
    word_ids, vocabulary = words.encode()
    vocab_indices, hashes = _hash_subwords(vocabulary)
    hashes, ranks = dense_ranks(hashes)
    sizes = np.bincount(vocab_indices, minlength=len(vocabulary))
    occurrences = ranks[
        expand_ranges(lengths_to_offsets(sizes)[word_ids], sizes[word_ids])
    ]
    pairs, counts = np.unique(
        np.repeat(words.owners, sizes[word_ids]) << 32 | occurrences, return_counts=True
    )
    return hashes, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _document_frequencies(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _TRAINING_SLICE_BYTES):
        hashes, doc_indices, subword_indices, _ = _count_subwords(batch["text"])
        toxic_counts = np.bincount(
            subword_indices[batch["label"].to_numpy()[doc_indices] == 1],
            minlength=len(hashes),
        )
        yield pa.record_batch(
            {
                "subword": hashes,
                "documents": np.bincount(subword_indices),
                "toxic": toxic_counts,
            }
        )


def _select_informative_subwords(sample: DataFrame) -> np.ndarray:
    """Select subword features by likelihood-ratio test, lowering the threshold for small or low-signal samples."""
    doc_count, toxic_count = (
        lit(value or 0) for value in sample.agg(F.count("*"), F.sum("label")).first()
    )
    counts = sample.mapInArrow(
        _document_frequencies, "subword long, documents long, toxic long"
    )
    counts = counts.groupBy("subword").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    present = (col("toxic"), col("documents"))
    absent = (toxic_count - col("toxic"), doc_count - col("documents"))
    g_statistic = 2 * (
        _log_likelihood(*present)
        + _log_likelihood(*absent)
        - _log_likelihood(toxic_count, doc_count)
    )
    scored = stage(
        counts.withColumn("evidence", g_statistic).filter(
            "documents > 1 AND evidence > 1e-9"
        )
    )
    max_score = scored.agg(F.max("evidence")).first()[0] or 0
    selected = scored.filter(col("evidence") >= min(MIN_FEATURE_SCORE, max_score / 3))
    return np.sort(selected.select("subword").toArrow()["subword"].to_numpy())


def _log_likelihood(toxic_count: Column, doc_count: Column) -> Column:
    return sum(
        when(count > 0, count * log(count / doc_count)).otherwise(0)
        for count in (toxic_count, doc_count - toxic_count)
    )


def _build_subword_bags(trained: np.ndarray, texts: pa.Array) -> pa.StructArray:
    """Return each text's subword indices in `trained` and their frequencies relative to its total subword count."""
    hashes, doc_indices, subword_indices, counts = _count_subwords(texts)
    term_freqs = counts / np.bincount(doc_indices, counts)[doc_indices]
    found, feature_indices = find_sorted(trained, hashes[subword_indices])
    sizes = np.bincount(doc_indices[found], minlength=len(texts))
    return make_struct_array(
        rows=make_list_array(sizes, feature_indices),
        shares=make_list_array(sizes, term_freqs[found]),
    )


def _train(
    subwords: np.ndarray, bags: pa.Table, dimensions: int, epochs: int
) -> ToxicityModel:
    """Minimise cross-entropy loss with full-batch Adam."""
    doc_indices = bags["rows"].combine_chunks().value_parent_indices().to_numpy()
    feature_indices = flatten(bags["rows"])
    targets, term_freqs = np.eye(2)[bags["label"].to_numpy()], flatten(bags["shares"])
    # Selected subwords are a small fraction of each text, so rescale their frequencies during training.
    scale = len(np.unique(doc_indices)) / term_freqs.sum() if len(term_freqs) else 1.0
    term_freqs, rng = term_freqs * scale, np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (len(subwords), dimensions))
    output = rng.normal(0, 0.1, (dimensions, 2))
    bias = np.zeros(2)
    optimiser = Adam(
        {"embeddings": embeddings, "output": output, "bias": bias},
        rate=0.05,
        decay=0.01,
    )
    for _ in range(epochs):
        logits = [
            np.bincount(doc_indices, term_freqs * projected[feature_indices], len(bags))
            for projected in (embeddings @ output).T
        ]
        errors = (_softmax(np.column_stack(logits) + bias) - targets) / max(
            len(bags), 1
        )
        subword_grads = np.column_stack(
            [
                np.bincount(
                    feature_indices, term_freqs * error[doc_indices], len(subwords)
                )
                for error in errors.T
            ]
        )
        optimiser.step(
            {
                "embeddings": subword_grads @ output.T,
                "output": embeddings.T @ subword_grads,
                "bias": errors.sum(axis=0),
            }
        )
    return ToxicityModel(subwords, embeddings * scale, output, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
