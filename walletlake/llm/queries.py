"""Queries that run each operator on a folder of corpus tables and return one row per input row."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from walletlake.llm.corpus import Corpus
from walletlake.llm.decontamination import find_contamination
from walletlake.llm.documents import to_utf8_bytes
from walletlake.llm.language import fit_language_filters, identify_language
from walletlake.llm.mixing import plan_mix
from walletlake.llm.quality import fit_line_model, evaluate_quality
from walletlake.llm.simhash import assign_simhash_groups
from walletlake.llm.substring_dedup import remove_duplicate_word_spans
from walletlake.llm.suffix_dedup import remove_repeated_bytes
from walletlake.llm.token_files import read_token_files, write_token_files
from walletlake.llm.toxicity import fit_toxicity, score_toxicity
from walletlake.llm.urls import ALLOW, BLOCK, SiteRule, filter_urls, mine_url_rules
from walletlake.operators.joins import balanced_join
from walletlake.operators.ordered import with_row_number
from walletlake.runtime import create_scratch_folder

# Spark config key for the folder where token files are persisted.
TOKEN_FOLDER_CONF_KEY = "spark.walletlake.llm.token_folder"

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def _is_held_out(fold: int, num_folds: int) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null ``doc_id`` are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weight_index = (col("number") - 1) % len(SOURCE_WEIGHTS)
    return sources.select(
        "source", lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def export_tokens(docs: DataFrame) -> DataFrame:
    """Write token files with the tokenizer in ``TOKENIZER_DIR`` and read back per-document metadata.

    Files are written to a new subfolder of the path configured by ``TOKEN_FOLDER_CONF_KEY``. If it is
    unset, they are written to scratch space and kept until the application exits.
    """
    spark = docs.sparkSession
    base_path = (
        spark.conf.get(TOKEN_FOLDER_CONF_KEY, None) or create_scratch_folder(spark).path
    )
    output_path = f"{base_path}/tokens-{uuid.uuid4().hex}"
    write_token_files(
        docs,
        output_path,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "shard"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: words covered and items matched."""
    corpus = Corpus(spark, folder)
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(Corpus(spark, folder).documents()).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from model training."""
    corpus = Corpus(spark, folder)
    held_out = _is_held_out(0, 5)
    docs = corpus.documents()
    model = fit_toxicity(docs.filter(~held_out), corpus.labels().filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds when fitting the filters."""
    docs = Corpus(spark, folder).documents()
    held_out = _is_held_out(1, 3)
    predictions = identify_language(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page using ``SITE_RULES``, falling back to rules mined from the labelled pages.

    Labels are joined on ``page_id = doc_id``. Toxic or low-quality pages are labelled as blocked.
    """
    corpus = Corpus(spark, folder)
    pages = corpus.pages()
    should_block = greatest(col("toxic") == 1, col("quality") == 0)
    labels = (
        corpus.labels()
        .groupBy(col("doc_id").alias("page_id"))
        .agg(F.max(should_block).alias("blocked"))
    )
    mined_rules = mine_url_rules(
        balanced_join(pages.select("page_id", "url"), labels, ["page_id"], "inner")
    )
    verdicts = filter_urls(pages, SITE_RULES, mined_rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset, token count and checksum."""
    return export_tokens(Corpus(spark, folder).documents()).drop("shard")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, share of content lines, and whether it passes the filter."""
    corpus = Corpus(spark, folder)
    docs = corpus.documents()
    return evaluate_quality(docs, fit_line_model(docs, corpus.labels())).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing the 13-word windows that occur in an earlier document."""
    return remove_duplicate_word_spans(Corpus(spark, folder).documents()).select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document, including repeats, for a mix the size of the corpus."""
    docs = Corpus(spark, folder).documents()
    return plan_mix(docs, assign_source_weights(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and its component's smallest ``doc_id`` (Hamming distance <= 3)."""
    return assign_simhash_groups(Corpus(spark, folder).documents()).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
