"""Extract the main text of web pages, using per-host suffix arrays to detect boilerplate.

Each page is tokenized into tags and words. A suffix array over a host's concatenated token streams finds
the long runs (token n-grams) shared by many distinct pages, which form the host's template. Blocks covered
by these runs are removed and unique blocks are kept. Boilerplate that appears on only one page, such as
reader comments, can't be detected this way and is identified by its markup.

Large hosts are split into shards, but counts remain exact: per-shard counts are summed by host and
run, and each total is sent back to the shards that contain the run. Pages are shuffled once.

Totals that can't affect any page's text are skipped. Each shard first selects candidates: every run in
unmarked text that a page might keep, and the runs that might reach the article threshold. A run on some
fraction of a host's pages reaches that fraction in at least one shard (Savasere, Omiecinski and Navathe, 1995).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    size,
    xxhash64,
)
from xxhash import xxh64_intdigest

from kerbside.llm.arrays import (
    HASH_MULTIPLIER,
    distinct_pairs,
    find_sorted,
    make_list_array,
    lengths_to_offsets,
    run_starts,
)
from kerbside.llm.frames import apply_per_group, stage
from kerbside.llm.html_blocks import Region, parse_blocks
from kerbside.llm.suffix_array import sort_suffixes
from kerbside.llm.texts import make_text_udf, split_words
from kerbside.operators.joins import broadcast_if_small

_BLOCKS_TYPE = "array<struct<text: string, tags: string, region: tinyint>>"
_ARROW_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "tags": pa.string(), "region": pa.int8()})
)
_SHARD_KEY = ["host", "shard"]
_SHARDS_PER_TASK = 1024

# Maps run hashes to slots, which bounds each host's candidate list. All runs in a candidate slot are counted.
_SLOT_MASK = 2**16 - 1

# A marked article is treated as a teaser if its size is at most this fraction of the page's other unique text.
_TEASER_SHARE = 0.1


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for detecting a host's template.

    Attributes:
        run_tokens: Minimum length of a shared run, in tokens (tags and words).
        min_pages: Minimum number of distinct pages containing the run. Pages with identical blocks count once.
        min_share: Minimum fraction of the host's distinct pages containing the run. Above 0, the threshold scales with host size.
        article_min_pages: Same as `min_pages`, for text that the page marks as its article.
        article_min_share: Same as `min_share`, for article text. Articles that merely quote each other stay intact.
        min_coverage: A block is removed if template runs cover at least this fraction of its words.
        use_markup: Whether to use page markup to identify articles and boilerplate.
    """

    run_tokens: int = 8
    min_pages: int = 2
    min_share: float = 0.0
    article_min_pages: int = 5
    article_min_share: float = 0.8
    min_coverage: float = 0.7
    use_markup: bool = True


def extract_host(url: Column | str = "url") -> Column:
    """Return a URL's lowercased host, or an empty string if the URL is null or has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[^:/?#]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    return lower(coalesce(host, lit("")))


def extract_main_text(
    pages: DataFrame,
    template: TemplateConfig = TemplateConfig(),
    shard_pages: int = 256,
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` (one line per block) and text length `n_chars`.

    Every row is treated as a page, regardless of its id. Null or empty HTML yields empty text, and pages
    without a host are compared with each other. A page that would lose all its text is a near-duplicate of
    others and keeps its least shared blocks. Other columns are ignored, and empty input yields empty output.

    Args:
        pages: Pages with `page_id`, `url` and `html` columns. The HTML may be of any length.
        template: Thresholds at which shared text is treated as boilerplate.
        shard_pages: Approximate maximum number of pages per suffix array. Does not affect the result.
    """
    shards = (
        _parse_and_shard_pages(pages, shard_pages)
        .withColumn("content", xxhash64("blocks"))
        .groupBy(*_SHARD_KEY)
    )
    distinct_contents = _deduplicate_contents(shards)
    candidates = shards.cogroup(distinct_contents.groupBy(*_SHARD_KEY)).applyInArrow(
        partial(_select_candidate_runs, template), "host string, shards long, slot long"
    )
    candidates = (
        candidates.distinct()
        .groupBy("host", "shards")
        .agg(collect_list("slot").alias("slots"))
    )

    run_counts = shards.cogroup(
        _group_shard_metadata(distinct_contents, candidates)
    ).applyInArrow(
        partial(_count_runs, template),
        "host string, shard long, run long, holders long",
    )
    shared_runs = run_counts.withColumn(
        "holders", F.sum("holders").over(Window.partitionBy("host", "run"))
    )
    shared_runs = shared_runs.filter(
        col("holders") >= min(template.min_pages, template.article_min_pages)
    )
    host_sizes = distinct_contents.groupBy("host", "shards").agg(
        F.sum(size("contents")).alias("pages")
    )

    output_schema = (
        f"{pages.select('page_id', 'url').schema.toNullable().toDDL()}, text string"
    )
    texts = shards.cogroup(_group_shard_metadata(shared_runs, host_sizes)).applyInArrow(
        partial(_extract_shard_text, template), output_schema
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _parse_and_shard_pages(pages: DataFrame, shard_pages: int) -> DataFrame:
    """Parse each page and add its `host`, the host's shard count (`shards`) and its assigned `shard`."""
    pages = pages.select("page_id", "url", "html", extract_host().alias("host"))
    shard_counts = pages.groupBy("host").agg(
        ceil(count("*") / shard_pages).alias("shards")
    )
    page_hash = xxhash64("page_id", "url", "html")
    blocks = make_text_udf(_parse_pages, _BLOCKS_TYPE)("html")
    parsed = pages.withColumns({"draw": page_hash, "blocks": blocks}).drop("html")
    parsed = parsed.join(
        broadcast_if_small(stage(shard_counts.filter("shards > 1"))), "host", "left"
    ).fillna({"shards": 1})
    # Repartition explicitly: after a shuffle join, Spark would otherwise keep all of a host's shards in one task.
    return (
        parsed.withColumn("shard", pmod("draw", "shards"))
        .drop("draw")
        .repartition(*_SHARD_KEY)
    )


def _deduplicate_contents(shards: GroupedData) -> DataFrame:
    """List the content hashes (`contents`) each shard counts. Duplicate pages stay in place and count only in the lowest shard."""
    columns = ["host", "shards", "shard", "content"]
    content_hashes = apply_per_group(
        shards,
        lambda shard: shard.select(columns),
        "host string, shards long, shard long, content long",
    )
    first_shards = content_hashes.groupBy("host", "shards", "content").agg(
        F.min("shard").alias("shard")
    )
    return first_shards.groupBy("shards", *_SHARD_KEY).agg(
        collect_list("content").alias("contents")
    )


def _group_shard_metadata(
    shard_metadata: DataFrame, host_metadata: DataFrame
) -> GroupedData:
    """Union shard-level rows with their host's row and group by shard. Missing columns are filled with nulls."""
    return shard_metadata.unionByName(
        _replicate_to_shards(host_metadata), allowMissingColumns=True
    ).groupBy(*_SHARD_KEY)


def _replicate_to_shards(hosts: DataFrame) -> DataFrame:
    """Replicate each host's row to all of its shards, exploding in two steps to limit the fan-out per task."""
    range_starts = expr(f"explode(sequence(0L, shards - 1, {_SHARDS_PER_TASK}L))")
    shard_ids = expr(
        f"explode(sequence(first, least(first + {_SHARDS_PER_TASK}, shards) - 1))"
    )
    return (
        hosts.withColumn("first", range_starts)
        .repartition("host", "first")
        .withColumn("shard", shard_ids)
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [parse_blocks(html.decode(errors="replace")) for html in pages.to_pylist()],
        _ARROW_BLOCKS_TYPE,
    )


class _TokenStream:
    """The concatenated tags and words of a shard's pages, and the runs that don't cross a page boundary."""

    def __init__(self, shard: pa.Table, run_tokens: int):
        blocks = shard["blocks"].combine_chunks()
        self.texts, tags, regions = blocks.flatten().flatten()
        self.regions = regions.to_numpy()
        self.block_pages = blocks.value_parent_indices().to_numpy()
        tokens = split_words(pc.binary_join_element_wise(tags, self.texts, " "))
        self.numbers, vocabulary = tokens.encode()
        self.blocks = tokens.owners
        self.pages = self.block_pages[self.blocks]
        self.is_word = (
            tokens.starts - tokens.offsets[self.blocks]
            > pc.binary_length(tags).to_numpy()[self.blocks]
        )

        run_end_pages = self.pages[run_tokens - 1 :]
        self.run_starts = np.flatnonzero(
            self.pages[: len(run_end_pages)] == run_end_pages
        )
        token_hashes = np.fromiter(
            map(xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
        )[self.numbers]
        run_hashes = np.zeros(len(run_end_pages), np.uint64)
        for offset in range(run_tokens):
            run_hashes = (
                run_hashes * HASH_MULTIPLIER + token_hashes[offset:][: len(run_hashes)]
            )
        self.runs = run_hashes.view(np.int64)

    def find(self, run_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each matching run and its index in `run_hashes`, which must be sorted."""
        found, run_indices = find_sorted(run_hashes, self.runs[self.run_starts])
        return self.run_starts[found], run_indices


def _count_pages_per_run(
    template: TemplateConfig, stream: _TokenStream, shard: pa.Table, notes: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return a shard's run hashes and the number of its deduplicated pages in each run's suffix array interval."""
    content_hashes, first_indices = np.unique(
        shard["content"].to_numpy(), return_index=True
    )
    is_counted = np.zeros(len(shard), bool)
    is_counted[first_indices] = np.isin(
        content_hashes, pc.list_flatten(notes["contents"]).to_numpy()
    )

    suffixes, intervals = sort_suffixes(stream.numbers, template.run_tokens)
    intervals, pages, _ = distinct_pairs(
        intervals[stream.run_starts], stream.pages[stream.run_starts]
    )
    page_counts = np.bincount(intervals[is_counted[pages]], minlength=len(suffixes))
    distinct_intervals = intervals[run_starts(intervals)]
    if pc.max(shard["shards"]).as_py() == 1:
        distinct_intervals = distinct_intervals[
            page_counts[distinct_intervals]
            >= min(template.min_pages, template.article_min_pages)
        ]
    return stream.runs[suffixes[distinct_intervals]], page_counts[distinct_intervals]


def _select_candidate_runs(
    template: TemplateConfig, shard: pa.Table, notes: pa.Table
) -> pa.Table:
    """Return the hash slots of the runs whose host-wide counts could affect whether a block is kept."""
    stream = _TokenStream(shard, template.run_tokens)
    run_hashes, page_counts = _count_pages_per_run(template, stream, shard, notes)
    is_frequent = page_counts >= max(
        1, int(template.article_min_share * len(pc.list_flatten(notes["contents"])))
    )

    # An article that passes the teaser check against all unmarked text is selected however much of that text is unique.
    in_article, unmarked = _region_masks(template, stream)
    undecided = unmarked & ~_has_article(stream, in_article, unmarked)
    word_prefix_sums = lengths_to_offsets(stream.is_word & undecided[stream.blocks])
    starts = stream.run_starts
    covering_runs = stream.runs[
        starts[
            word_prefix_sums[starts + template.run_tokens] > word_prefix_sums[starts]
        ]
    ]
    slots = run_hashes & _SLOT_MASK
    return _with_shard_keys(
        shard,
        ["host", "shards"],
        slot=np.unique(slots[is_frequent | np.isin(slots, covering_runs & _SLOT_MASK)]),
    )


def _count_runs(template: TemplateConfig, shard: pa.Table, notes: pa.Table) -> pa.Table:
    run_hashes, page_counts = _count_pages_per_run(
        template, _TokenStream(shard, template.run_tokens), shard, notes
    )
    is_candidate = np.isin(
        run_hashes & _SLOT_MASK, pc.list_flatten(notes["slots"]).to_numpy()
    )
    return _with_shard_keys(
        shard,
        _SHARD_KEY,
        run=run_hashes[is_candidate],
        holders=page_counts[is_candidate],
    )


def _with_shard_keys(
    shard: pa.Table, keys: list[str], **columns: np.ndarray
) -> pa.Table:
    first_row_indices = np.zeros(len(pa.table(columns)), np.int64)
    return pa.table(
        {**{key: shard[key].take(first_row_indices) for key in keys}, **columns}
    )


def _region_masks(
    template: TemplateConfig, stream: _TokenStream
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the article blocks and the unmarked blocks (neither article nor boilerplate)."""
    regions = (
        stream.regions
        if template.use_markup
        else np.full(len(stream.regions), Region.UNMARKED)
    )
    return regions == Region.ARTICLE, regions == Region.UNMARKED


def _has_article(
    stream: _TokenStream, in_article: np.ndarray, other_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of all blocks on pages whose article is too large to be a teaser, relative to the blocks in `other_mask`."""
    pages = stream.block_pages
    block_sizes = pc.binary_length(stream.texts).to_numpy()
    article_bytes, other_bytes = (
        np.bincount(pages, block_sizes * mask) for mask in (in_article, other_mask)
    )
    return (article_bytes > _TEASER_SHARE * other_bytes)[pages]


def _extract_shard_text(
    template: TemplateConfig, shard: pa.Table, notes: pa.Table
) -> pa.Table:
    stream = _TokenStream(shard, template.run_tokens)
    shared_runs = notes.select(["run", "holders"]).drop_null()
    pages = stream.block_pages
    page_counts = _block_page_counts(template, stream, shared_runs)
    in_article, unmarked = _region_masks(template, stream)

    host_page_count = pc.sum(notes["pages"]).as_py() or 0
    threshold = max(template.min_pages, template.min_share * host_page_count)
    article_threshold = max(
        template.article_min_pages, template.article_min_share * host_page_count
    )
    is_unique = page_counts < np.where(in_article, article_threshold, threshold)

    is_eligible = np.where(
        _has_article(stream, in_article, unmarked & is_unique), in_article, unmarked
    )
    min_page_counts = np.full(len(shard), np.inf)
    np.minimum.at(min_page_counts, pages[is_eligible], page_counts[is_eligible])
    keep_mask = is_eligible & (is_unique | (page_counts == min_page_counts[pages]))
    lines = make_list_array(
        np.bincount(pages[keep_mask], minlength=len(shard)),
        stream.texts.filter(keep_mask),
    )
    return shard.select(["page_id", "url"]).append_column(
        "text", pc.binary_join(lines, "\n")
    )


def _block_page_counts(
    template: TemplateConfig, stream: _TokenStream, shared_runs: pa.Table
) -> np.ndarray:
    """For each block, return the largest N such that runs on at least N pages cover `min_coverage` of its words, or 0."""
    run_hashes, page_counts = (
        column.to_numpy() for column in shared_runs.sort_by("run").columns
    )
    starts, run_indices = stream.find(run_hashes)
    token_page_counts = np.zeros(len(stream.numbers), np.int64)
    for offset in range(template.run_tokens):
        token_page_counts[starts + offset] = np.maximum(
            token_page_counts[starts + offset], page_counts[run_indices]
        )

    blocks = stream.blocks[stream.is_word]
    word_page_counts = token_page_counts[stream.is_word]
    words_per_block = np.bincount(blocks, minlength=len(stream.texts))
    required_words = np.maximum(
        np.ceil(template.min_coverage * words_per_block), 1
    ).astype(np.int64)
    return word_page_counts[np.lexsort((word_page_counts, blocks))][
        np.cumsum(words_per_block) - required_words
    ]
