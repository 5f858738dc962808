"""Tests for raking token weights to marginal targets and sampling documents by those weights."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbside.llm import mixing
from kerbside.llm.mixing import (
    MarginalTarget,
    calibrate_sampling_probabilities,
    with_mixture_selection,
    keyword_topic,
    sample_mixture,
    word_count,
)
from kerbside.llm.queries import source_mixture
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.samples import frame


def collect_probabilities(cells_df):
    return collect_sorted_rows(cells_df.select("cell.margin_0.value", "probability"))


def test_meets_all_marginal_targets_with_correlated_columns(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 10 < 4 OR id % 7 < 2, 'en', 'fr') AS lang",
        "least(id % 11, 2) AS topic",
        "1 + id % 13 * (id % 10) AS size",
    )
    targets = {
        "source": {"web": 0.3, "books": 0.5, None: 0.2},
        "lang": {"en": 0.5, "fr": 0.5},
    }
    marginals = [
        *(MarginalTarget(name, weights) for name, weights in targets.items()),
        MarginalTarget("topic", exponent=0),
    ]
    selection_df = with_mixture_selection(docs, marginals, col("size"), share=0.1)
    token_budget = 0.1 * docs.agg(F.sum("size")).first()[0]
    for name, weights in {**targets, "topic": dict.fromkeys(range(3), 1 / 3)}.items():
        totals_df = selection_df.groupBy(name).agg(
            expr("sum(size * probability)"), expr("sum(if(selected, size, 0))")
        )
        for value, expected_tokens, selected_tokens in totals_df.collect():
            assert expected_tokens / token_budget == pytest.approx(
                weights[value], abs=1e-4
            )
            assert selected_tokens / token_budget == pytest.approx(
                weights[value], abs=0.03
            )
    plan = selection_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Exchange hashpartitioning")
    )


def test_fully_samples_small_source_and_excludes_unlisted_source(spark):
    docs = frame(
        spark,
        [("big", 900), ("small", 10), ("unlisted", 90)],
        "source STRING, size LONG",
    )
    cells_df = calibrate_sampling_probabilities(
        docs,
        [MarginalTarget("source", {"big": 1, "small": 1, "absent": 5})],
        col("size"),
        share=0.9,
    )
    assert_same_rows(
        collect_probabilities(cells_df),
        [("big", 0.5), ("small", 1.0), ("unlisted", 0.0)],
    )


def test_distributed_calibration_matches_single_task(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SWEEPS_PER_CHECK", 2)
    docs = spark.range(200).selectExpr(
        "nullif(id % 5, 0) AS a", "id * id % 3 AS b", "id AS size"
    )
    args = (
        docs,
        [MarginalTarget("a", exponent=0), MarginalTarget("b", exponent=0.5)],
        col("size"),
        0.3,
    )
    single_task_probs = collect_probabilities(
        calibrate_sampling_probabilities(*args, max_sweeps=2)
    )
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 0)
    assert_same_rows(
        collect_probabilities(calibrate_sampling_probabilities(*args, max_sweeps=2)),
        single_task_probs,
    )


def test_edge_case_sampling_preserves_columns_and_is_independent_of_partitioning(spark):
    rows = with_edge_case_rows(
        [*(generate_text(n, 50) for n in range(30)), generate_text(1, 30_000)]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    args = (
        [MarginalTarget(keyword_topic()), MarginalTarget("topic")],
        word_count(),
        0.5,
    )
    selection_df = with_mixture_selection(docs, *args)
    sampled_df = sample_mixture(docs.repartition(5), *args)
    assert (
        selection_df.count() == docs.count()
        and sampled_df.columns == docs.columns
        and 5 < sampled_df.count() < 35
    )
    assert collect_sorted_rows(
        selection_df.where("selected").select("doc_id", "text")
    ) == collect_sorted_rows(sampled_df.select("doc_id", "text"))


def test_documents_without_tokens_are_not_sampled(spark):
    selection_df = with_mixture_selection(
        documents(spark, [(1, None), (2, " ")]),
        [MarginalTarget("doc_id")],
        word_count(),
        1.0,
    )
    assert (
        collect_sorted_rows(selection_df.select("probability", "selected"))
        == [(0.0, False)] * 2
    )


def test_assigns_topic_by_most_frequent_long_word(spark):
    texts = [
        "harbour",
        "a a a Harbour, anchors HARBOUR",
        "harbour anchors",
        "anchors",
        "tiny words",
        None,
    ]
    topics = [
        row[1]
        for row in collect_sorted_rows(
            documents(spark, enumerate(texts)).select(
                "doc_id", keyword_topic(topics=999)
            )
        )
    ]
    assert topics[0] == topics[1] != topics[2] == topics[3] and topics[4:] == [
        None,
        None,
    ]


def test_report_meets_marginal_targets_on_sample_corpus(spark, data_dir):
    selection_pdf = (
        source_mixture(spark, data_dir)
        .toPandas()
        .eval("expected = n_tokens * probability")
    )
    for name, exponent in (("source", 0.5), ("lang", 0.7), ("topic", 0.8)):
        totals_pdf = selection_pdf.groupby(name, dropna=False)[
            ["n_tokens", "expected"]
        ].sum()
        weights = totals_pdf["n_tokens"] ** exponent
        shares = totals_pdf["expected"] / (0.5 * totals_pdf["n_tokens"].sum())
        assert shares.tolist() == pytest.approx(
            (weights / weights.sum()).tolist(), abs=1e-3
        )
