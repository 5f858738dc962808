"""Tests for the quality and toxicity classifiers on held-out documents. All insults and spam are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from kerbside.llm.quality import (
    forward_pass,
    fit_quality,
    compute_gradients,
    init_weights,
)
from kerbside.llm.queries import quality_scores, toxicity_scores
from kerbside.llm.recipe import TOXICITY_FOLD, table, load_training_labels
from kerbside.llm.toxicity import _hash_subwords, drop_toxic, fit_toxicity
from kerbside.llm.training import SampleLimits, sample_labelled_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.samples import frame

INSULTS = ["blockhead", "nincompoop", "dunderpate"]
JUNK = " ".join(["$$$ CLICK!!"] * 32)


def labels(spark, rows):
    return frame(spark, list(rows), "doc_id LONG, label INT")


@pytest.fixture(scope="module")
def insulting(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {INSULTS[n % 3] if n % 5 == 0 else ''} {generate_text(n + 999, 30)}",
        )
        for n in range(300)
    ]
    return documents(spark, rows), labels(
        spark, [(n, int(n % 5 == 0)) for n in range(300)]
    )


@pytest.fixture(scope="module")
def toxicity(insulting):
    return fit_toxicity(*insulting)


@pytest.fixture(scope="module")
def quality(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 64 * (n % 7))} {'' if n % 3 else JUNK} {generate_text(n + 999, 128)}",
        )
        for n in range(150)
    ]
    return fit_quality(
        documents(spark, rows),
        labels(spark, [(n, int(n % 3 > 0)) for n in range(150)]),
        steps=400,
    )


def test_toxicity_model_generalizes_to_unseen_misspellings(toxicity):
    words = ["bloockhead", "NINCOMPOOPS!", "dunderp4te", "ordinary", ""]
    scores = toxicity.probabilities(
        pa.array([f"{generate_text(7000, 50)} {word}" for word in words])
    ).to_numpy()
    assert scores[:3].min() > 0.7 and scores[3:].max() < 0.1


def test_toxicity_model_is_independent_of_partitioning(insulting, toxicity):
    docs, labels_df = insulting
    refitted_model = fit_toxicity(docs.repartition(7), labels_df)
    assert np.array_equal(refitted_model.subwords, toxicity.subwords) and np.allclose(
        refitted_model.embeddings, toxicity.embeddings
    )


def test_detects_insults_when_trained_with_many_near_duplicates(spark, insulting):
    docs, labels_df = insulting
    near_duplicates_df = documents(
        spark,
        [
            (n, f"{generate_text(6000, 200, vocabulary=10**6)} {n}")
            for n in range(300, 450)
        ],
    )
    model = fit_toxicity(
        docs.union(near_duplicates_df),
        labels_df.union(near_duplicates_df.selectExpr("doc_id", "1")),
    )
    scores = model.probabilities(
        pa.array([f"{generate_text(7000, 50)} {word}" for word in (*INSULTS, "")])
    ).to_numpy()
    assert scores[:3].min() > 0.7 > scores[3]


def test_excludes_subwords_seen_only_in_near_duplicates(spark, insulting):
    docs, labels_df = insulting
    near_duplicates_df = documents(
        spark, [(n, f"zyzzyx {generate_text(6000, 2000)} {n}") for n in range(300, 340)]
    )
    model = fit_toxicity(
        docs.union(near_duplicates_df),
        labels_df.union(near_duplicates_df.selectExpr("doc_id", "1")),
        epochs=1,
    )
    assert not np.isin(_hash_subwords(pa.array([b"zyzzyx"]))[1], model.subwords).any()


def test_trains_all_informative_subwords_without_vocabulary_cap(spark):
    rng = np.random.default_rng(0)
    words = [
        bytes(word)
        for word in rng.integers(ord("a"), ord("z") + 1, (7000, 8), np.uint8)
    ]
    rows = [
        (n, b" ".join(rng.permutation(words)).decode() if n < 40 else str(n))
        for n in range(80)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n < 40)) for n in range(80)]),
        epochs=1,
    )
    informative_subwords = np.unique(_hash_subwords(pa.array(words))[1])
    assert len(informative_subwords) > 110_000 and np.array_equal(
        model.subwords, informative_subwords
    )


def test_drops_only_toxic_rows_even_with_insults_at_end_of_text(spark, toxicity):
    rows = with_edge_case_rows(
        [
            generate_text(8000, 50),
            "",
            f"{generate_text(8001, 50_000)} {' '.join(INSULTS * 200)}",
        ]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(drop_toxic(docs, toxicity, 0.7)) == collect_sorted_rows(
        docs.where("doc_id IS DISTINCT FROM 2")
    )


def test_attention_peaks_on_low_quality_passage_at_end_of_long_text(spark, quality):
    docs = documents(
        spark,
        [
            (0, generate_text(9000, 64 * 40)),
            (1, f"{generate_text(9000, 64 * 40)} {JUNK}"),
        ],
    )
    clean_row, spam_row = (
        docs.select("doc_id", quality.judge().alias("seen"))
        .sort("doc_id")
        .select("seen.*")
        .collect()
    )
    assert clean_row.score > 0.9 and spam_row.score < 0.3
    assert np.argmax(spam_row.attention) == 40 and sum(
        spam_row.attention
    ) == pytest.approx(1)


def test_edge_case_scores_depend_only_on_text(spark, quality, toxicity):
    rows = with_edge_case_rows([generate_text(1, 100), generate_text(2, 60_000)])
    for model in (quality, toxicity):
        scored_rows = (
            with_conflicting_columns(documents(spark, rows))
            .select("text", model.score())
            .collect()
        )
        score_by_text = dict(scored_rows)
        assert len(scored_rows) == len(rows) and score_by_text[None] == pytest.approx(
            score_by_text[""]
        )
        assert all(
            0 <= score <= 1 and score == pytest.approx(score_by_text[text])
            for text, score in scored_rows
        )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in init_weights(rng, 5, 3).items()
    }
    inputs = rng.normal(size=(8, 5))
    sizes = np.array([1, 4, 3])
    targets = np.array([1, 0, 1])

    def compute_loss(name, delta):
        scores = forward_pass(
            {**weights, name: weights[name] + delta}, inputs, sizes
        ).scores
        return -np.mean(np.log(np.where(targets, scores, 1 - scores)))

    for name, gradient in compute_gradients(
        weights, forward_pass(weights, inputs, sizes), targets
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * np.sum(gradient * delta), rel=1e-4
        )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_fit_handles_missing_labels_and_single_class(spark, fit):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert collect_sorted_rows(
        docs.select(fit(docs, labels(spark, [(1, None), (9, 1)])).score())
    ) == [(0.5,), (0.5,)]
    assert min(
        collect_sorted_rows(
            docs.select(fit(docs, labels(spark, [(1, 1), (2, 1)])).score())
        )
    ) > (0.9,)


def test_samples_untruncated_labelled_documents_within_limits(spark):
    rows = [(1, "a"), (1, "b"), (2, None), (3, "x" * 50), (4, "c"), (None, "d")]
    docs = with_conflicting_columns(documents(spark, rows))
    labels_df = labels(
        spark, [(1, 0), (1, 1), (2, 0), (3, 1), (4, 7), (5, 1), (None, 1)]
    )
    assert collect_sorted_rows(
        sample_labelled_documents(docs, labels_df, SampleLimits(10, 20))
    ) == [(1, 1, b"b"), (2, 0, b"")]
    assert sample_labelled_documents(docs, labels_df, SampleLimits(2, 100)).count() == 2
    assert (
        sample_labelled_documents(
            docs.withColumn("text", lit("copy")), labels_df, SampleLimits()
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    "query, column, rare",
    [(quality_scores, "quality", 0), (toxicity_scores, "toxic", 1)],
)
def test_held_out_recall_and_false_positive_rate_on_sample_corpus(
    spark, data_dir, query, column, rare
):
    predictions_pdf = (
        query(spark, data_dir)
        .where("held_out")
        .join(table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    predicted = predictions_pdf["predicted"] == rare
    actual = predictions_pdf[column] == rare
    assert (predicted & actual).sum() >= 0.75 * actual.sum() and (
        predicted & ~actual
    ).sum() <= 0.02 * (~actual).sum()


def test_training_labels_exclude_held_out_fold(spark, data_dir):
    folds_df = load_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD).select(
        expr("crc32(string(doc_id)) % 3")
    )
    assert collect_sorted_rows(folds_df.distinct()) == [(0,), (2,)]
