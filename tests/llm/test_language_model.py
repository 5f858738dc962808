"""Tests for the probabilistic suffix tree against a token-by-token reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbside.llm import ngram_states, queries
from kerbside.llm.language_model import SuffixTreeConfig, score_with_suffix_tree
from tests.comparison import assert_same_rows, connect, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

END = b""


def context_token_pairs(text, max_depth):
    tokens = (END, *(text or "").encode().lower().split(), END)
    return [
        (tokens[max(i - max_depth, 0) : i], tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceContextTree:
    def __init__(self, texts, config):
        self.shape = config
        self.followers = defaultdict(Counter)
        for history, token in (
            pair
            for text in texts
            for pair in context_token_pairs(text, config.max_depth)
        ):
            for start in range(len(history) + 1):
                self.followers[history[start:]][token] += 1
        self.symbols = [*self.followers[()], b"never seen"]
        self.tested = [
            context for context in self.followers if context and self.own(context)
        ]
        divergent_contexts = filter(self.diverges, self.tested)
        self.contexts = {
            (),
            *(
                context[start:]
                for context in divergent_contexts
                for start in range(len(context))
            ),
        }

    def own(self, context):
        counts = self.followers[context]
        config = self.shape
        return {
            token: (n - config.discount) / counts.total()
            for token, n in counts.items()
            if n >= config.min_count
        }

    def probability(self, context, token):
        if not context:
            return (self.followers[()][token] + 0.5) / (
                self.followers[()].total() + 0.5 * len(self.symbols)
            )
        discounted_probs = self.own(context)
        backoff_weight = (1 - sum(discounted_probs.values())) / (
            1 - sum(self.probability(context[1:], other) for other in discounted_probs)
        )
        return discounted_probs.get(token) or backoff_weight * self.probability(
            context[1:], token
        )

    def diverges(self, context):
        prob_pairs = [
            (self.probability(context, token), self.probability(context[1:], token))
            for token in self.symbols
        ]
        assert math.isclose(sum(prob for prob, _ in prob_pairs), 1)
        kl_divergence = sum(
            prob * math.log(prob / parent_prob) for prob, parent_prob in prob_pairs
        )
        return self.followers[
            context
        ].total() * kl_divergence >= self.shape.min_gain * len(self.own(context))

    def score(self, text):
        log_prob = 0.0
        for history, token in context_token_pairs(text, self.shape.max_depth):
            longest_context = next(
                history[start:]
                for start in range(len(history) + 1)
                if history[start:] in self.contexts
            )
            log_prob += math.log10(self.probability(longest_context, token))
        return log_prob


def test_scores_match_reference_with_small_chunks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(ngram_states, "CHUNK_BYTES", 700)
    monkeypatch.setattr(ngram_states, "BUCKET_ENTRIES", 150)
    phrases = ["de ki ba lo", "ki ki ba mu", "RARE phrase here", "de ki ba lo"]
    texts = [
        f"{phrases[n % 4]} {generate_text(n, 25, 9)} {phrases[n % 3]}"
        for n in range(70)
    ]
    rows = with_edge_case_rows([*texts, generate_text(1, 3000, 9)])
    config = SuffixTreeConfig(min_count=3, min_gain=2.0)
    tree = ReferenceContextTree(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 4], config
    )
    assert {len(context) for context in tree.contexts} == {0, 1, 2, 3} and len(
        tree.contexts
    ) < len(tree.tested)

    scores_df = score_with_suffix_tree(
        with_conflicting_columns(documents(spark, rows)), col("doc_id") % 4 > 0, config
    )
    assert_same_rows(
        collect_sorted_rows(scores_df.select("doc_id", "score")),
        [(doc_id, tree.score(text)) for doc_id, text in rows],
    )


def test_scores_are_zero_without_training_documents(spark):
    scores_df = score_with_suffix_tree(
        documents(spark, [(1, "a b"), (2, None)]), lit(False)
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_config_rejects_discount_of_one():
    with pytest.raises(ValueError, match="shape"):
        SuffixTreeConfig(discount=1)


def test_report_matches_sql_and_outperforms_unigram_baseline_on_held_out_text(
    spark, data_dir
):
    scores_df = queries.language_model_scores(spark, data_dir)
    conn = connect(data_dir)
    doc_ids = [
        doc_id for (doc_id,) in conn.sql("SELECT doc_id FROM documents").fetchall()
    ]
    conn.register(
        "folds",
        pa.table(
            {
                "doc_id": doc_ids,
                "held_out": [zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in doc_ids],
            }
        ),
    )
    expected = conn.sql(
        Path(queries.__file__).with_name("word_count_scores.sql").read_text()
    )
    assert_same_rows(
        collect_sorted_rows(scores_df.select(expected.columns)), expected.fetchall()
    )
    tree_score, baseline_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 0.98 * baseline_score < tree_score < 0
