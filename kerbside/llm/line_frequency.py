"""Remove boilerplate lines shared by many documents of a host, and flag documents that are mostly boilerplate."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    xxhash64,
)

from kerbside.llm.frames import DOCUMENT_KEY, document_key, stage, with_list_column
from kerbside.operators.joins import broadcast_if_small
from kerbside.storage.scratch import release


def normalise_line(line: Column) -> Column:
    """Lowercase and trim a line, replace each run of digits with 0, and collapse whitespace."""
    collapsed = regexp_replace(line, r"\s(?:\s+|(?<! ))", " ")
    return lower(trim(regexp_replace(collapsed, "[0-9]+", "0")))


def remove_frequent_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_documents: int = 5,
    max_share: float = 0.0,
    min_retained_share: float = 0.3,
) -> DataFrame:
    """Remove lines whose per-host document frequency, after normalisation, exceeds both thresholds.

    Only line hashes are shuffled, keyed by host and hash and after partial aggregation, so neither a
    large host nor a very common line causes data skew.

    A line counts once per document, however often it occurs there. Rows with the same host, ID and text
    count as one document and get the same result. Null hosts are grouped together, and a null ID is
    treated as a regular ID. Blank lines are neither counted nor removed. Null text is treated as empty,
    has nothing removed and is not flagged as `depleted`. Empty input produces empty output.

    Args:
        docs: Documents with a `doc_id` and a `text` of any length.
        host: Grouping column or expression within which lines are counted.
        max_documents: Lines that occur in at most this many of the host's documents are kept.
        max_share: Lines that occur in at most this fraction of the host's non-blank documents are also kept.
            A value above 0 makes the threshold scale with host size.
        min_retained_share: Documents that retain less than this fraction of their characters are `depleted`.

    Returns:
        The documents with these columns added or replaced: `removed_lines` (each with its zero-based
        `line` number and its length in `chars`, including the newline), `clean_text` and `depleted`.
    """
    host = struct((col(host) if isinstance(host, str) else host).alias("name"))
    lines = stage(_hash_lines(docs, host))
    distinct_lines = lines.select("host", "hash", *DOCUMENT_KEY).distinct()
    frequent = stage(
        distinct_lines.groupBy("host", "hash")
        .count()
        .filter(col("count") > max_documents)
    )
    if max_share:
        candidates = frequent
        host_sizes = stage(
            lines.groupBy("host").agg(count_distinct(*DOCUMENT_KEY).alias("size"))
        )
        with_host_size = candidates.join(broadcast_if_small(host_sizes), "host")
        frequent = stage(with_host_size.filter(col("count") > max_share * col("size")))
        release(candidates, host_sizes)

    removed = lines.join(
        broadcast_if_small(frequent), ["host", "hash"], "semi"
    ).groupBy(*DOCUMENT_KEY)
    removed = stage(
        removed.agg(
            sort_array(collect_set(struct("line", "chars"))).alias("removed_lines")
        )
    )
    release(lines, frequent)

    # Compute the length before the join so Spark can prune the text column when only `depleted` is selected.
    text = coalesce("text", lit(""))
    length_col = f"length_{uuid4().hex}"
    annotated = with_list_column(
        docs.withColumn(length_col, length(text) + 1), removed, "removed_lines", host
    )
    removed_chars = aggregate(
        "removed_lines", lit(0).cast("long"), lambda total, line: total + line["chars"]
    )
    is_depleted = col(length_col) - removed_chars < min_retained_share * col(length_col)
    clean_text = _remove_lines(text, col("removed_lines.line"))
    return annotated.withColumns(
        {"clean_text": clean_text, "depleted": is_depleted}
    ).drop(length_col)


def _hash_lines(docs: DataFrame, host: Column) -> DataFrame:
    """Return one row per non-blank line with its line number, length and hash."""
    rows = docs.select(
        host.alias("host"),
        *document_key(docs, host),
        split("text", "\n").alias("lines"),
    )
    rows = rows.select("host", *DOCUMENT_KEY, posexplode("lines").alias("line", "raw"))
    line_columns = {
        "chars": length("raw") + 1,
        "hash": xxhash64(normalise_line(col("raw"))),
    }
    return rows.filter(col("raw").rlike(r"\S")).withColumns(line_columns).drop("raw")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Return the text without the lines at the given zero-based line numbers."""

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    # Pass the split as a function argument so it is evaluated once rather than once per line.
    return transform(array(split(text, "\n")), join_retained_lines)[0]
