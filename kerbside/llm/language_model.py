"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model with add-0.5 smoothing. Every other node is a context one word longer than
its parent's. A context predicts its frequent next words from discounted counts and backs off to its
parent's distribution for the remaining probability mass (Katz, 1987). A context is pruned unless its
distribution diverges enough from its parent's, or it is a suffix of a longer retained context. Each
token is predicted from the longest suffix of its history found in the tree.

The tree is a table that grows with the corpus, so it is joined, never collected or broadcast.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log

from kerbside.llm.frames import stage
from kerbside.llm.ngram_states import (
    MAX_SEQUENCE_LENGTH,
    PSEUDO_COUNT,
    NgramCorpus,
    build_ngram_states,
    sum_over_states,
)
from kerbside.llm.texts import to_utf8_bytes
from kerbside.storage.scratch import release


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Pruning and smoothing parameters for the suffix tree.

    Attributes:
        max_depth: Maximum context length in words.
        min_count: Minimum number of times a word must follow a context to get an explicit probability.
        discount: Absolute discount subtracted from each such count, between 0 and 1 exclusive.
        min_gain: Pruning threshold. A context's Kullback-Leibler divergence from its parent (in nats),
            multiplied by its count, must be at least this value per probability it adds to the tree.
    """

    max_depth: int = 3
    min_count: int = 5
    discount: float = 0.75
    min_gain: float = 4.0

    def __post_init__(self):
        if not (
            0 <= self.max_depth < MAX_SEQUENCE_LENGTH
            and self.min_count >= 1
            and 0 < self.discount < 1
        ):
            raise ValueError(f"No tree can have the shape {self}.")


def score_with_suffix_tree(
    docs: DataFrame, is_train: Column, config: SuffixTreeConfig = SuffixTreeConfig()
) -> DataFrame:
    """Fit a suffix tree on the documents where `is_train` is true, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty text
    yields only the end token. Rows are not deduplicated: each counts as a document regardless of its ID.
    Columns other than `doc_id` and `text` are ignored, and empty input produces empty output. With no
    training documents, the vocabulary contains only the unknown token and every score is 0.

    Returns:
        One row per input row with `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
        `train_tokens` (corpus-wide total), `base_score` (log10 probability under the unigram model),
        `score` (log10 probability under the full tree) and `perplexity`.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        to_utf8_bytes().alias("text"),
        is_train.eqNullSafe(True).alias("trains"),
    )
    corpus = build_ngram_states(texts, config.max_depth + 1, config.min_count)
    smoothed_total = corpus.train_tokens + PSEUDO_COUNT * (corpus.levels[0].count() + 1)
    gains = _compute_state_gains(corpus, smoothed_total, config)
    doc_totals = stage(sum_over_states(corpus, gains))
    release(corpus.chunks, gains, *corpus.levels)
    base_score = (
        col("log_counts") - col("n_tokens") * math.log(smoothed_total)
    ) / math.log(10)
    score = base_score + col("gain") / math.log(10)
    return doc_totals.select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(corpus.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _compute_state_gains(
    corpus: NgramCorpus, smoothed_total: float, config: SuffixTreeConfig
) -> DataFrame:
    """Compute the log-probability `gain` over the unigram model for each state `node` that has one.

    A token's probability is its unigram probability times one factor for each context in the tree that is
    a suffix of its history. The factor is the context's backoff weight, unless the word has an explicit
    probability in that context. Each state therefore applies the backoff weights of all its suffix contexts
    ahead of the next token, and the next state cancels those that don't apply, so one value per state suffices.
    """
    unigrams, *ngram_levels = corpus.levels
    if not ngram_levels:
        return unigrams.selectExpr("node", "0D AS gain").limit(0)
    root = unigrams.filter(col("count") >= config.min_count)
    root = root.withColumn(
        "probability", (col("count") + PSEUDO_COUNT) / smoothed_total
    )
    probabilities = stage(_compute_probabilities(root, ngram_levels, config.discount))
    backoffs = _prune_contexts(probabilities, len(ngram_levels), config.min_gain)

    deltas = probabilities.join(
        backoffs.toDF("context", "refund"), "context", "left"
    ).join(backoffs, "node", "left")
    delta_expr = "coalesce(ln(probability / parent_probability) - refund, 0) + coalesce(backoff, 0) AS step"
    deltas = stage(deltas.selectExpr("length", "node", "parent", delta_expr))
    level_gains = [backoffs.join(root, "node", "semi").toDF("node", "gain")]
    for length in range(2, len(ngram_levels) + 2):
        level = deltas.filter(col("length") == length).join(
            level_gains[-1].toDF("parent", "gain"), "parent", "left"
        )
        level_gains.append(
            level.selectExpr("node", "coalesce(gain, 0) + step AS gain").filter(
                "gain != 0"
            )
        )
    gains = stage(reduce(DataFrame.union, level_gains))
    release(probabilities, backoffs, deltas)
    return gains


def _compute_probabilities(
    root: DataFrame, ngram_levels: list[DataFrame], discount: float
) -> DataFrame:
    """Compute the probability of each n-gram's last word given its context, and given that context's parent."""
    ngrams = reduce(
        DataFrame.union,
        (level.withColumn("length", lit(n)) for n, level in enumerate(ngram_levels, 2)),
    )
    context_totals = (
        root.select("node", "count")
        .union(ngrams.select("node", "count"))
        .toDF("context", "total")
    )
    probability = (col("count") - discount) / col("total")
    ngrams = ngrams.join(context_totals, "context").withColumn(
        "probability", probability
    )
    parents = root.select("node", "probability").union(
        ngrams.select("node", "probability")
    )
    return ngrams.join(parents.toDF("parent", "parent_probability"), "parent")


def _prune_contexts(probabilities: DataFrame, depth: int, min_gain: float) -> DataFrame:
    """Prune contexts by KL divergence and return each retained `node` with its log `backoff` weight."""
    remaining_mass = 1 - F.sum("probability")
    parent_remaining_mass = 1 - F.sum("parent_probability")
    backoff = log(remaining_mass / parent_remaining_mass)
    divergence = (
        F.sum(expr("probability * ln(probability / parent_probability)"))
        + remaining_mass * backoff
    )
    diverges = F.max("total") * divergence >= min_gain * count("*")
    contexts = probabilities.groupBy(col("context").alias("node"))
    contexts = stage(contexts.agg(backoff.alias("backoff"), diverges.alias("diverges")))

    required_nodes = [contexts.filter("diverges").select("node")]
    for _ in range(depth - 1):
        required_nodes.append(
            probabilities.join(required_nodes[-1], "node", "semi").selectExpr(
                "parent AS node"
            )
        )
    retained = stage(
        contexts.join(
            reduce(DataFrame.union, required_nodes).distinct(), "node", "semi"
        ).drop("diverges")
    )
    release(contexts)
    return retained
