"""Tests for the corpus pipeline and for every report on empty input tables. All insults are synthetic."""

import inspect
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbside.llm import queries
from kerbside.llm.frames import stage
from kerbside.llm.recipe import table
from kerbside.llm.token_files import read_tokens
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
} | {"pipeline": corpus_pipeline.run}

TOXIC_DOC_IDS = set(range(0, 200, 5))


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("planted")
    benchmark_text = generate_text(500, 25)
    texts = {
        n: generate_text(n, 120) + " you blockhead" * 2 * (n in TOXIC_DOC_IDS)
        for n in range(200)
    }
    texts |= {
        200: texts[1].upper(),
        201: generate_text(201, 20_000),
        202: generate_text(201, 20_001),
    }
    texts[203] = f"{generate_text(203, 90)} {benchmark_text}"
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": [None, "en"][i % 2],
            "source": ["web", "web", None][i % 3],
        }
        for i, (doc_id, text) in enumerate(
            [*texts.items(), (2, texts[2]), (None, generate_text(400, 99))]
        )
    ]
    tables = {
        "documents": [row | dict.fromkeys(CONFLICTING_COLUMNS, "own") for row in rows],
        "labels": [{"doc_id": n, "toxic": int(n in TOXIC_DOC_IDS)} for n in range(150)],
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, data_dir) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for name in (
        "documents.parquet",
        "pages.parquet",
        "labels.parquet",
        "benchmark.parquet",
    ):
        pq.write_table(
            pq.read_schema(Path(data_dir, name)).empty_table(), directory / name
        )
    return str(directory)


def test_each_stage_removes_expected_documents(spark, planted_dir, tmp_path):
    docs = source_df = table(spark, planted_dir, "documents")
    doc_ids = [row.doc_id for row in docs.collect()]
    removed_by_stage = {}
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs.schema == source_df.schema
        docs = stage(transform(spark, docs, planted_dir))
        previous_ids = doc_ids
        doc_ids = [row.doc_id for row in docs.collect()]
        removed_by_stage[stage_name] = set(previous_ids) - set(doc_ids)
    assert 50 < len(removed_by_stage.pop("mixing")) < 130 and len(doc_ids) == len(
        set(doc_ids)
    )
    assert removed_by_stage == {
        "toxicity": TOXIC_DOC_IDS,
        "near_duplicates": {200, 202, 301, 302, 306},
        "decontamination": {203},
        "token_files": set(),
    }

    index_df = corpus_pipeline.run(spark, planted_dir, str(tmp_path / "tokens"))
    assert (
        collect_sorted_rows(index_df)
        == collect_sorted_rows(docs)
        == collect_sorted_rows(
            read_tokens(spark, str(tmp_path / "tokens"), with_ids=False)
        )
    )


@pytest.mark.parametrize("name", REPORTS)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, with_siblings, name):
    def assert_report_empty(name):
        assert REPORTS[name](spark, empty_dir).collect() == []

    with_siblings(assert_report_empty)
