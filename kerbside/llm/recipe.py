"""Production operator settings shared by the reports and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession

from kerbside.llm.frames import with_holdout_flag
from kerbside.llm.mixing import MarginalTarget
from kerbside.llm.token_files import read_tokens, write_tokens
from kerbside.storage.scratch import create_scratch_dir

# (number of folds, held-out fold) for each model. Folds are assigned by document id.
LANGUAGE_MODEL_FOLD = (5, 1)
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (3, 1)

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

SHINGLE_WORDS = 4
SIMHASH_RADIUS = 4
REPEAT_BYTES = 200
BENCHMARK_WINDOW = 10
MIXTURE_SHARE = 0.5

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`: `documents`, `pages`, `labels` or `benchmark`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    """Load one label column, excluding documents in the held-out fold."""
    labels = with_holdout_flag(table(spark, data_dir, "labels"), *fold).filter(
        "NOT held_out"
    )
    return labels.selectExpr("doc_id", f"{label_col} AS label")


def mixture_margins(topic: Column | str) -> list[MarginalTarget]:
    """Return marginal targets that upweight rare topics, languages and (most strongly) sources."""
    return [
        MarginalTarget(topic, exponent=0.8),
        MarginalTarget("lang", exponent=0.7),
        MarginalTarget("source", exponent=0.5),
    ]


def store_tokens(
    docs: DataFrame, token_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to token files and read back each document's location, length and checksum.

    Args:
        docs: Documents to tokenize.
        token_dir: Output directory. Defaults to a scratch directory that lasts until the application exits.
        tokenizer_dir: Directory containing the vocabulary. Defaults to the TOKENIZER_DIR environment variable.
    """
    path = token_dir or create_scratch_dir(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        END_ID,
    )
    return read_tokens(docs.sparkSession, path, with_ids=False)
