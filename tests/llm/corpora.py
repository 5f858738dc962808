"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import frame

# Nulls, empty strings, whitespace variants, letters with special casing rules, and UTF-8 characters of up to four bytes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "ÀB İx ǅ y z \x1c\x85",
    "a\x00 a\x00\x00 😀 日本語",
    "One",
    "\n\nx\n",
]

# Column names the operators use internally, including case variants, plus one name that requires quoting.
CONFLICTING_COLUMNS = """blocks bucket cell chunk clean_text copies count depleted draw fingerprint group hash held_out hit_spans
    host ids item_ids kept_bytes key key_id key_text label line lone n_hit N_WORDS probability removed_lines
    removed_spans row Score selected shard start tokens topic trains weight odd.name""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate seeded random text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return frame(spark, list(rows), "doc_id LONG, text STRING").repartition(3)


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the texts and append edge-case texts, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(901, 90)),
        (None, generate_text(902, 90)),
        (None, generate_text(903, 90)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))
