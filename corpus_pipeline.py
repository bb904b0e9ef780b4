"""Turn a folder of raw documents into token files for training a language model.

Each stage takes the session, the previous stage's output, and the corpus folder. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from walletlake.llm.corpus import Corpus
from walletlake.llm.decontamination import find_contamination
from walletlake.llm.language import (
    UNDETERMINED,
    fit_language_filters,
    identify_language,
)
from walletlake.llm.mixing import apply_mix, plan_mix
from walletlake.llm.queries import export_tokens, assign_source_weights
from walletlake.llm.simhash import drop_near_duplicates
from walletlake.runtime import materialize

MIN_LANGUAGE_SCORE = 0.3


def _pack_input_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns and copy the row into a ``whole`` struct that operators won't overwrite."""
    return docs.select(*required_columns, struct("*").alias("whole"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified as one of the languages labelled in the input.

    Texts that are null or contain no letters are dropped. If no document has a ``lang`` label to train
    on, all documents are dropped.
    """
    predictions_df = identify_language(
        _pack_input_columns(docs, "text"), fit_language_filters(docs)
    )
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_known_language).select("whole.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to exactly one row per SimHash group, keeping the smallest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Keep those with no words."""
    flagged_df = find_contamination(
        _pack_input_columns(docs, "doc_id", "text"), Corpus(spark, sf_dir).benchmark()
    )
    return flagged_df.filter(~col("contaminated")).select("whole.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its weight. Repeated rows keep their id."""
    plan_df = plan_mix(
        _pack_input_columns(docs, "doc_id", "text", "source"),
        assign_source_weights(docs),
    )
    return apply_mix(plan_df).select("whole.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to token files and return its position, checksum and shard."""
    return export_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
