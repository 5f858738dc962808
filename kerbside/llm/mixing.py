"""Sample a corpus to target mixture weights by iterative proportional fitting, using only built-in expressions.

Documents with the same value in every margin, such as source, language and topic, form a cell. Raking
rescales the cell weights to each margin in turn until all targets are met (Deming and Stephan, 1940).
Each document is then sampled with its cell's probability. Raking operates on per-cell totals only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    create_map,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from kerbside.llm.frames import stage, stage_with_metrics
from kerbside.llm.texts import WORD_PATTERN
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.windows import with_key_totals
from kerbside.storage.scratch import release

# Up to this many cells are raked in a single task with no shuffle. Larger inputs are distributed, with the same result.
CELLS_PER_TASK = 100_000

_SWEEPS_PER_CHECK = 5
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class MarginalTarget:
    """Target distribution of sampled tokens over the values of one column. Null is treated as a regular value.

    Attributes:
        by: Column or per-document expression to group by.
        weights: Target weight for each value. Unlisted values get weight 0. Weights are normalised
            to sum to 1 over the values present in the corpus.
        exponent: If `weights` is not set, a value's weight is its token count raised to this power:
            1 preserves the corpus distribution, and 0 makes it uniform.
    """

    by: Column | str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalised target weight for a value with the given token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        map_args = [
            lit(arg)
            for key, weight in self.weights.items()
            if key is not None
            for arg in (key, float(weight))
        ]
        mapped_weight = (
            try_element_at(create_map(*map_args), value) if map_args else lit(None)
        )
        return when(value.isNull(), float(self.weights.get(None, 0))).otherwise(
            coalesce(mapped_weight, lit(0.0))
        )


def word_count(text: Column | str = "text") -> Column:
    """Count words as a vocabulary-free proxy for the token count. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def keyword_topic(text: Column | str = "text", topics: int = 8) -> Column:
    """Assign an approximate topic to unlabelled text by hashing its most frequent keyword.

    Keywords are lowercased words of six or more letters. Ties go to the first in sort order; no keywords yields null.
    """
    words = sort_array(
        transform(
            regexp_extract_all(text, lit(r"\p{L}{6,}"), 0), lambda word: lower(word)
        )
    )

    def update_longest_run(acc: Column, word: Column) -> Column:
        run = when(word == acc["word"], acc["run"] + 1).otherwise(1)
        keyword = when(run > acc["longest"], word).otherwise(acc["keyword"])
        return _keyword_accumulator(word, run, keyword, greatest(run, acc["longest"]))

    null_string = lit(None).cast("string")
    return aggregate(
        words,
        _keyword_accumulator(null_string, lit(0), null_string, lit(0)),
        update_longest_run,
        lambda acc: when(
            acc["longest"] > 0, pmod(xxhash64(acc["keyword"]), lit(topics)).cast("int")
        ),
    )


def calibrate_sampling_probabilities(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    tokens: Column,
    share: float,
    tolerance: float = 1e-5,
    max_sweeps: int = 50,
) -> DataFrame:
    """Return the total `tokens` and the sampling `probability` for each `cell` that has tokens.

    Sampling is without replacement, so probabilities are capped at 1 and other cells compensate where
    possible. A value with fewer tokens than its target is included in full and stays below target. If
    the margins conflict, the last one takes precedence.

    Args:
        docs: Input documents.
        margins: Marginal targets to fit.
        tokens: Expression for a document's token count.
        share: Fraction of all tokens to sample.
        tolerance: Raking stops once five sweeps move at most this fraction of the token budget between cells.
        max_sweeps: Limit on the number of sweeps, whether or not raking has converged.
    """
    keys = [f"margin_{i}" for i in range(len(margins))]
    cells = docs.select(_cell(margins).alias("cell"), tokens.alias("tokens")).groupBy(
        "cell"
    )
    cells = (
        cells.agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
        .select("*", "cell.*")
    )
    cell_totals, metrics = stage_with_metrics(
        cells, cells=count("*"), tokens=F.sum("tokens")
    )
    token_budget = share * metrics["tokens"]
    single_partition = metrics["cells"] <= CELLS_PER_TASK

    cells = cell_totals.withColumn("weight", lit(float(share)))
    for key, margin in zip(keys, margins):
        cells = cells.join(
            _compute_token_targets(cell_totals, key, margin, token_budget), key
        )
    cells = stage(cells)
    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        cells, token_delta = _rake(cells, keys, single_partition)
        if token_delta <= tolerance * token_budget:
            break
    release(cell_totals)
    return cells.select("cell", "tokens", _sampling_probability().alias("probability"))


def with_mixture_selection(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    tokens: Column,
    share: float,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `probability` from `calibrate_sampling_probabilities` and a `selected` flag.

    Existing columns with these names are replaced. Sampling hashes `doc_id` with the seed, so it is
    deterministic across reruns and task retries, and rows with equal or null IDs share a random value.
    Cells with no tokens (e.g. only null or empty text) have probability 0. Empty input produces empty output.
    """
    flagged = _flag_sampled_rows(docs, margins, tokens, share, seed)
    passthrough_cols = (
        name for name in docs.columns if name.lower() not in ("probability", "selected")
    )
    return flagged.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "probability",
        "selected",
    )


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    tokens: Column,
    share: float,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `with_mixture_selection` selects, unchanged."""
    return (
        _flag_sampled_rows(docs, margins, tokens, share, seed)
        .filter("selected")
        .select("row.*")
    )


def _flag_sampled_rows(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    tokens: Column,
    share: float,
    seed: int,
) -> DataFrame:
    cells = calibrate_sampling_probabilities(docs, margins, tokens, share)
    rows = docs.select(struct("*").alias("row"), _cell(margins).alias("cell"))
    rows = rows.join(broadcast_if_small(cells), "cell", "left").fillna(
        {"probability": 0.0}
    )
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit("mixture"), lit(seed), "row.doc_id"), 11)
        / 2.0**53
    )
    return rows.withColumn("selected", uniform_hash < col("probability"))


def _cell(margins: Sequence[MarginalTarget]) -> Column:
    """Build the cell key, wrapping each value in a struct so that grouping and joins are null-safe."""
    values = (
        col(margin.by) if isinstance(margin.by, str) else margin.by
        for margin in margins
    )
    return struct(
        *(
            struct(value.alias("value")).alias(f"margin_{i}")
            for i, value in enumerate(values)
        )
    )


def _compute_token_targets(
    cells: DataFrame, key: str, margin: MarginalTarget, token_budget: float
) -> DataFrame:
    value_totals = cells.groupBy(key).agg(F.sum("tokens").alias("tokens"))
    weight = margin.weight(col(key)["value"], col("tokens"))
    total_weight = value_totals.agg(F.sum(weight)).first()[0] or 1
    return value_totals.select(
        key, (weight * (token_budget / total_weight)).alias(f"{key}_target")
    )


def _rake(
    staged: DataFrame, keys: Sequence[str], single_partition: bool
) -> tuple[DataFrame, float]:
    """Run a round of sweeps and release `staged`. Return the new cells and the total absolute change in sampled tokens."""
    expected_tokens = col("tokens") * _sampling_probability()
    cells = (staged.coalesce(1) if single_partition else staged).withColumn(
        "before", expected_tokens
    )
    for key in list(keys) * _SWEEPS_PER_CHECK:
        if single_partition:
            cells = cells.withColumn(
                "total", F.sum(expected_tokens).over(Window.partitionBy(key))
            )
        else:
            previous = staged
            staged = stage(
                with_key_totals(cells, [key], "cell", total=(F.sum, expected_tokens))
            )
            release(previous)
            cells = staged
        factor = coalesce(try_divide(f"{key}_target", "total"), lit(0))
        cells = cells.withColumn(
            "weight", least(col("weight") * factor, lit(_MAX_WEIGHT))
        ).drop("total")
    cells, metrics = stage_with_metrics(
        cells, moved=F.sum(F.abs(expected_tokens - col("before")))
    )
    release(staged)
    return cells, metrics["moved"]


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _keyword_accumulator(
    word: Column, run: Column, keyword: Column, longest_run: Column
) -> Column:
    return struct(
        word.alias("word"),
        run.alias("run"),
        keyword.alias("keyword"),
        longest_run.alias("longest"),
    )
