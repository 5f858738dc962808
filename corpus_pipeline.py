"""Pipeline that converts a document table into token files for training.

Each stage takes the session, the previous stage's output, and the data directory, which also contains
`labels` and `benchmark`. Every stage except the last only filters rows, so extra columns of any name
pass through unchanged. Null and empty texts are treated as zero-word documents, null sources and
languages form their own categories, and an empty table produces empty token files. Each stage's output
is materialized as Parquet in the shared scratch directory, so executor loss never reruns an earlier stage.

Usage: spark-submit corpus_pipeline.py DATA_DIR TOKEN_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import recipe
from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.frames import stage
from kerbside.llm.mixing import keyword_topic, sample_mixture, word_count
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.llm.toxicity import drop_toxic, fit_toxicity
from kerbside.session import build_session
from kerbside.storage.scratch import release


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted to be toxic."""
    model = fit_toxicity(
        docs, recipe.load_training_labels(spark, sf_dir, "toxic", recipe.TOXICITY_FOLD)
    )
    return drop_toxic(docs, model, recipe.TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.SIMHASH_RADIUS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that contain a benchmark passage, since the surrounding text may leak the answer."""
    return drop_contaminated(
        docs, recipe.table(spark, sf_dir, "benchmark"), recipe.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents totalling half of the tokens, balanced by source, language and topic."""
    return sample_mixture(
        docs,
        recipe.mixture_margins(keyword_topic()),
        word_count(),
        recipe.MIXTURE_SHARE,
    )


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write token files and return an index of each document's location, length and checksum."""
    return recipe.store_tokens(docs, token_dir)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Without a `token_dir`, the files last until the application exits."""
    *filter_stages, (_, write_fn) = STAGES
    docs = recipe.table(spark, sf_dir, "documents")
    for _, filter_fn in filter_stages:
        previous_docs = docs
        docs = stage(filter_fn(spark, docs, sf_dir))
        release(previous_docs)
    index_df = stage(write_fn(spark, docs, sf_dir, token_dir))
    release(docs)
    return index_df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token files for training."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("token_dir", help="a new folder for the token files")
    args = parser.parse_args()
    index_df = run(build_session(), args.data_dir, args.token_dir)
    index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
