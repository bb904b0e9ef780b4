"""Tests for the built-in corpus queries and the pipeline, using sample tables and edge cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from tests.compare import assert_tables_equal, run_spec, values
from tests.llm.corpora import PASSAGE
from walletlake.llm import queries
from walletlake.llm.corpus import Corpus
from walletlake.runtime import changed_settings, materialize, create_small_dataframe


def write_corpus_folder(docs, path) -> str:
    docs.write.parquet(f"{path}/documents.parquet")
    benchmark_df = create_small_dataframe(
        docs.sparkSession, [(1, PASSAGE)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.substring_dedup]
)
def test_query_matches_sql_spec(spark, sample_tables, query):
    assert_tables_equal(
        query(spark, sample_tables), run_spec(sample_tables, query.__name__)
    )


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    predictions_df = queries.language_predictions(spark, sample_tables).filter(
        "held_out"
    )
    joined_df = predictions_df.join(Corpus(spark, sample_tables).documents(), "doc_id")
    assert (
        joined_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.99
    )


def test_detects_held_out_toxic_documents(spark, large_tables):
    scored_df = queries.toxicity_scores(spark, large_tables).filter("held_out")
    confusion = Counter(
        values(
            scored_df.join(Corpus(spark, large_tables).labels(), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert (
        confusion[1, 1] > 8 * confusion[1, 0]
        and confusion[0, 0] > 100 * confusion[0, 1]
    )


def test_quality_filter_agrees_with_labels(spark, sample_tables):
    verdicts_df = queries.quality_verdicts(spark, sample_tables).filter(
        "NOT base_failed"
    )
    confusion = Counter(
        values(
            verdicts_df.join(Corpus(spark, sample_tables).labels(), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        confusion[1, True] > 100 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_each_pipeline_stage_handles_edge_case_rows(spark, odd_docs, tmp_path):
    folder = write_corpus_folder(odd_docs, tmp_path)
    docs = odd_docs
    ids_by_stage = {}
    with changed_settings(
        spark, {queries.TOKEN_FOLDER_CONF_KEY: str(tmp_path / "out")}
    ):
        for name, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == odd_docs.dtypes
            assert set(values(docs, "Score", "size", "n_words")) == {("mine",) * 3}
            docs = materialize(stage(spark, docs, folder))
            ids_by_stage[name] = Counter(values(docs, "doc_id"))
    filtered, deduped, cleaned, mixed, written = ids_by_stage.values()
    assert not filtered.keys() & {4, 5, 6} and (
        filtered[1],
        filtered[2],
        filtered[14],
    ) == (1, 1, 2)
    assert deduped < filtered and (deduped[1], deduped[2], deduped[14]) == (1, 0, 1)
    assert (
        cleaned < deduped
        and deduped[100]
        and not cleaned.keys() & range(100, 124)
        and cleaned[1]
    )
    assert mixed.keys() <= cleaned.keys() and max(mixed.values()) > 1
    assert written == mixed and list(tmp_path.glob("out/*/*.bin"))


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_folder(no_docs, tmp_path)).isEmpty()
