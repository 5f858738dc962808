"""Tests for HTML parsing and template boilerplate removal. All pages and hosts are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from kerbside.llm.frames import apply_per_group
from kerbside.llm.html_blocks import Region, parse_blocks
from kerbside.llm.html_extraction import (
    TemplateConfig,
    _parse_and_shard_pages,
    extract_main_text,
    extract_host,
)
from kerbside.llm.queries import page_texts
from kerbside.session import derive_session
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.samples import frame

SCHEMA = "page_id LONG, url STRING, html STRING"
TOP = generate_text(1001, 12)
BOTTOM = generate_text(1002, 25)
QUOTE = generate_text(1003, 30)


def wrap_in_divs(*blocks: str) -> str:
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_texts(spark, rows, *args, **kwargs):
    return collect_sorted_rows(
        extract_main_text(frame(spark, rows, SCHEMA), *args, **kwargs).select(
            "page_id", "text"
        )
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#x41;&nbsp;&copy; <br>d<p>e",
            ["a bc &lt; A\xa0©", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p>1 < 2',
            ["1 < 2"],
        ),
        (
            "<![odd[ x ]]><?php y ?></b></div><p title='a>b'>kept<p hidden>not<span>this",
            ["kept"],
        ),
        (
            "<header>h</header><nav>n</nav><div id=cookieNotice>c</div><form>f</form>text<footer>f",
            ["text"],
        ),
        ("<ul><li class=ad>buy<li>item<li><a href=x>only a link</a></ul>", ["item"]),
        (
            "<form><article><header><h1>Title</h1></header>a <button>Like</button>b</article>",
            ["Title", "a b"],
        ),
        (
            "<div class=has-sidebar><article>a</article><div class=comments><article>c</article></div></div>",
            ["a"],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=[
        "spaces",
        "unseen",
        "broken",
        "furniture",
        "lists",
        "article",
        "comments",
        "deep",
    ],
)
def test_parses_content_blocks(page, expected):
    assert [
        block.text for block in parse_blocks(page) if block.region != Region.FURNITURE
    ] == expected


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "HTTP://User@A.test:80/x",
        "//b.test?q=//c",
        "https://[::1]/",
        "no host",
        None,
    ]
    hosts_df = frame(spark, list(enumerate(urls)), "n INT, url STRING").select(
        "n", extract_host()
    )
    assert [host for _, host in collect_sorted_rows(hosts_df)] == [
        "a.test",
        "b.test",
        "[::1]",
        "",
        "",
    ]


@pytest.mark.parametrize("shard_pages", [256, 3])
def test_detects_templates_by_exact_frequency_regardless_of_sharding(
    spark, shard_pages
):
    rows, expected = [], []
    for page_id in range(40):
        # The notice appears on exactly 25% of the host's pages; the quote is one page below that threshold.
        notice = [generate_text(1004, 20)] * (page_id < 10)
        quote = [QUOTE] * (page_id > 30)
        article = [
            f"title{page_id}",
            generate_text(page_id, 40),
            *quote,
            f"end{page_id}",
        ]
        rows.append(
            (
                page_id,
                f"http://big.test/{page_id}",
                wrap_in_divs(TOP, *notice, *article, f"{BOTTOM} {page_id}"),
            )
        )
        expected.append((page_id, "\n".join(article)))
    rows.append((40, "http://other.test/", wrap_in_divs(TOP, "own")))
    expected.append((40, f"{TOP}\nown"))
    assert (
        extract_texts(
            spark, rows, TemplateConfig(min_share=0.25, use_markup=False), shard_pages
        )
        == expected
    )
    actual = extract_texts(spark, rows, TemplateConfig(use_markup=False), shard_pages)
    assert actual == [
        (page_id, text.replace(f"{QUOTE}\n", "")) for page_id, text in expected
    ]


def test_removes_low_frequency_templates_from_large_host(spark):
    articles = [generate_text(seed, 40, 10**6) for seed in range(2000)]
    # Each ad appears on 20 pages. Each footer appears on two pages, usually in different shards.
    pages = [
        wrap_in_divs(
            generate_text(5000 + n % 100, 20), text, generate_text(6000 + n // 2, 20)
        )
        for n, text in enumerate(articles)
    ]
    actual = extract_texts(
        spark, [(n, f"http://big.test/{n}", page) for n, page in enumerate(pages)]
    )
    assert actual == list(enumerate(articles))


@pytest.mark.parametrize("shard_pages", [256, 1])
def test_frequency_counts_duplicate_pages_once_and_includes_all_regions(
    spark, shard_pages
):
    article = generate_text(1, 40)
    pages = [
        f"<script>visit={n}</script>{wrap_in_divs('title')}{wrap_in_divs(article, QUOTE, TOP)}"
        for n in range(12)
    ]
    pages += [f"<article>{QUOTE}</article>", f"<nav>{TOP}</nav>{wrap_in_divs('own')}"]
    pages += [
        f"<article>{wrap_in_divs(BOTTOM, generate_text(2, 30))}</article>"
    ] * 60 + [f"<article>{wrap_in_divs(BOTTOM)}</article>"]
    rows = [(n, f"http://a.test/{n}", page) for n, page in enumerate(pages)]
    expected = [
        *[f"title\n{article}"] * 12,
        QUOTE,
        "own",
        *[f"{BOTTOM}\n{generate_text(2, 30)}"] * 60,
        BOTTOM,
    ]
    assert extract_texts(spark, rows, shard_pages=shard_pages) == list(
        enumerate(expected)
    )


def test_removes_article_blocks_only_if_shared_by_nearly_all_pages(spark):
    articles = [[generate_text(n, 30), *[QUOTE] * (n < 5)] for n in range(10)]
    pages = [
        f"<p>stray {n}</p><article>{wrap_in_divs(*blocks, BOTTOM)}</article>"
        for n, blocks in enumerate(articles)
    ]
    actual = extract_texts(
        spark, [(n, "http://a.test", page) for n, page in enumerate(pages)]
    )
    assert actual == [(n, "\n".join(blocks)) for n, blocks in enumerate(articles)]


def test_large_host_avoids_partition_skew_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr("kerbside.operators.joins.BROADCAST_BYTES", -1)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    pages_df = (
        derive_session(spark, spark_conf)
        .range(2000)
        .selectExpr("id AS page_id", "'//a.test' AS url", "'x' AS html")
    )
    shards = _parse_and_shard_pages(pages_df, shard_pages=20).groupBy("host", "shard")
    shards = apply_per_group(
        shards, lambda group: group.select(["shard"]), "shard long"
    )
    assert (
        shards.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000 / 4
    )


def test_extracts_text_from_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    duplicate_row = (1, "http://a.test/", wrap_in_divs(TOP, QUOTE))
    rows = [
        duplicate_row,
        duplicate_row,
        (1, "http://a.test/", wrap_in_divs(TOP, long_text)),
        (None, None, "😀"),
        (2, "::", None),
    ]
    rows += [(3, "http://b.test/", ""), (4, "http://c.test/", "<nav>menu</nav>")]
    rows += [(5, "http://d.test/", f"<p>{QUOTE}</p><article>teaser</article>")]
    actual = collect_sorted_rows(
        extract_main_text(with_conflicting_columns(frame(spark, rows, SCHEMA)))
    )
    expected_texts = [QUOTE, QUOTE, long_text, "😀", "", "", "", QUOTE]
    assert_same_rows(
        actual, [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)]
    )


def test_extracts_sample_articles_with_single_parse_pass(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    report_df = page_texts(spark, data_dir)
    assert_same_rows(collect_sorted_rows(report_df), expected)
    plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("ArrowEvalPython") == 1
