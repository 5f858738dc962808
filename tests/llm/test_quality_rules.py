"""Tests for per-document text statistics and per-host frequent line removal."""

from pathlib import Path

from kerbside.llm import queries
from kerbside.llm.line_frequency import remove_frequent_lines
from kerbside.llm.text_statistics import is_short_or_repetitive, with_text_statistics
from tests.comparison import assert_same_rows, connect, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import frame

SCHEMA = "doc_id LONG, source STRING, text STRING"
TEXT_COUNTS_SQL = Path(queries.__file__).with_name("text_counts.sql").read_text()


def test_lines_are_counted_per_host_and_once_per_document(spark):
    long_text = "\n".join(generate_text(seed, 8) for seed in range(5000))
    cases = [
        (
            1,
            "a",
            "Page 1 of 9\nA first story of some length",
            "A first story of some length",
            False,
        ),
        (
            2,
            "a",
            "A second story, also long\n\n  PAGE 22\tof  9\r",
            "A second story, also long\n",
            False,
        ),
        (3, "a", "page 3 of 9\nok\npage 3 of 9", "ok", True),
        (None, "a", f"{long_text}\npage 4 of 9", long_text, False),
        (None, "a", "Nothing to remove", "Nothing to remove", False),
        (
            1,
            "b",
            "Page 1 of 9\nA first story of some length",
            "Page 1 of 9\nA first story of some length",
            False,
        ),
        (4, "b", "again\nagain\nagain", "again\nagain\nagain", False),
        *[(5, "b", "again", "again", False)] * 3,
        *[(doc_id, None, "no host", "", True) for doc_id in (6, 7, 8, 8)],
        *[
            (doc_id, "a", text, text or "", False)
            for doc_id, text in enumerate([None, "", " \n", " \n", " \n"], 9)
        ],
    ]
    docs = with_conflicting_columns(frame(spark, [case[:3] for case in cases], SCHEMA))
    cleaned_df = remove_frequent_lines(docs, max_documents=2)
    assert sorted(cleaned_df.columns) == sorted(docs.columns)
    assert_same_rows(
        collect_sorted_rows(
            cleaned_df.select("doc_id", "source", "text", "clean_text", "depleted")
        ),
        cases,
    )


def test_removes_line_only_above_both_count_and_share_thresholds(spark):
    rows = [
        (
            n,
            "big",
            f"{generate_text(n, 30)}\n{'often' if n < 11 else 'seldom' if n < 21 else ''}",
        )
        for n in range(100)
    ]
    cleaned_df = remove_frequent_lines(
        frame(spark, rows, SCHEMA), max_documents=2, max_share=0.1
    )
    assert collect_sorted_rows(
        cleaned_df.where("text != clean_text").select("doc_id")
    ) == [(n,) for n in range(11)]


def test_removes_line_shared_by_fifty_documents_regardless_of_source_size(
    spark, tmp_path
):
    text_expr = "if(id < 50, 'a stock line', translate(string(id), '0123456789', 'abcdefghij')) AS text"
    small_df = spark.range(100).selectExpr(
        "id AS doc_id", "'small' AS source", text_expr
    )
    large_df = spark.range(100_000).selectExpr(
        "id + 100 AS doc_id", "'large' AS source", text_expr
    )
    small_df.union(large_df).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.quality_rules(spark, str(tmp_path)).select(
        "doc_id", "n_removed_lines", "depleted"
    )
    assert collect_sorted_rows(report_df.where("n_removed_lines > 0")) == [
        (n, 1, True) for n in (*range(50), *range(100, 150))
    ]


def test_text_statistics_match_sql_for_boundary_values_and_edge_cases(spark, tmp_path):
    nine_gram = "a b c d e f g h i"
    unique_words = [f"w{i}" for i in range(42)]
    texts = [
        " ".join([nine_gram, *unique_words, nine_gram]),
        " ".join([nine_gram, *unique_words[1:], nine_gram]),
        " ".join(unique_words[:19]),
    ]
    texts += [
        " ".join(unique_words[:20]),
        "x " * 8,
        "x " * 9,
        "#<é>\n \n#<é>\n \n#<é> ",
        generate_text(1, 5000, 3),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, enumerate(texts))
    conn = connect(tmp_path)
    conn.register("documents", docs.toArrow())
    expected = conn.sql(TEXT_COUNTS_SQL)
    stats_df = with_text_statistics(with_conflicting_columns(docs)).withColumn(
        "base_failed", is_short_or_repetitive()
    )
    rows = collect_sorted_rows(stats_df.select(expected.columns))
    assert [row[5:] for row in rows[:6]] == [
        (18, False),
        (18, True),
        (0, True),
        (0, False),
        (0, True),
        (9, True),
    ]
    assert rows[6] == (6, 3, 12, 9, 1, 0, True)
    assert_same_rows(rows, expected.fetchall())


def test_report_matches_sql_on_sample_corpus(spark, data_dir):
    report_df = queries.quality_rules(spark, data_dir)
    expected = connect(data_dir).sql(TEXT_COUNTS_SQL)
    assert_same_rows(
        collect_sorted_rows(report_df.select(expected.columns)), expected.fetchall()
    )
    retention_rates = report_df.toPandas().groupby("base_failed")["kept"].mean()
    assert retention_rates[True] == 0 and retention_rates[False] > 0.98
