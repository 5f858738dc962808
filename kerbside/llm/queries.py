"""One report query per operator, run on the full tables in a data directory with the production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, length, lower, lpad, sha2, size

from kerbside.llm import recipe
from kerbside.llm.decontamination import find_contamination
from kerbside.llm.frames import stage, with_holdout_flag
from kerbside.llm.html_extraction import extract_main_text
from kerbside.llm.language_model import score_with_suffix_tree
from kerbside.llm.line_frequency import remove_frequent_lines
from kerbside.llm.mixing import with_mixture_selection, keyword_topic, word_count
from kerbside.llm.quality import QualityModel, fit_quality
from kerbside.llm.recipe import table, load_training_labels
from kerbside.llm.simhash import group_near_duplicates
from kerbside.llm.substring_dedup import remove_repeated_bytes
from kerbside.llm.text_statistics import is_short_or_repetitive, with_text_statistics
from kerbside.llm.texts import to_utf8_bytes
from kerbside.llm.toxicity import ToxicityModel, fit_toxicity


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree model trained on 80% of the corpus."""
    docs = with_holdout_flag(
        table(spark, data_dir, "documents"), *recipe.LANGUAGE_MODEL_FOLD
    )
    return score_with_suffix_tree(docs, ~col("held_out"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(
        docs, load_training_labels(spark, data_dir, "quality", recipe.QUALITY_FOLD)
    )
    return _predict_labels(
        with_holdout_flag(docs, *recipe.QUALITY_FOLD), model, recipe.QUALITY_THRESHOLD
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic.

    Reports each document's sampling probability and whether it was selected.
    """
    feature_cols = keyword_topic().alias("topic"), word_count().alias("n_tokens")
    features = stage(
        table(spark, data_dir, "documents").select(
            "doc_id", "source", "lang", *feature_cols
        )
    )
    return with_mixture_selection(
        features, recipe.mixture_margins("topic"), col("n_tokens"), recipe.MIXTURE_SHARE
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition, and remaining content after per-source boilerplate removal."""
    docs = remove_frequent_lines(
        with_text_statistics(table(spark, data_dir, "documents")), host="source"
    )
    failed = is_short_or_repetitive()
    return docs.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed.alias("base_failed"),
        (~failed & ~col("depleted")).alias("kept"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "depleted",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by corpus-wide deduplication of 200-byte substrings."""
    docs = remove_repeated_bytes(
        table(spark, data_dir, "documents"), recipe.REPEAT_BYTES
    )
    return docs.select(
        "doc_id",
        length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        table(spark, data_dir, "documents"), recipe.SHINGLE_WORDS, recipe.SIMHASH_RADIUS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, load_training_labels(spark, data_dir, "toxic", recipe.TOXICITY_FOLD)
    )
    return _predict_labels(
        with_holdout_flag(docs, *recipe.TOXICITY_FOLD), model, recipe.TOXICITY_THRESHOLD
    )


def token_index(
    spark: SparkSession, data_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files and read back each document's location, length and checksum."""
    return recipe.store_tokens(table(spark, data_dir, "documents"), token_dir)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, recipe.BENCHMARK_WINDOW).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _predict_labels(
    docs: DataFrame, model: QualityModel | ToxicityModel, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
