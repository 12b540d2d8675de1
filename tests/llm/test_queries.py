"""Tests for the corpus queries and pipeline on sample and empty tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright import cli
from martwright.llm import duckdb_sql, queries
from martwright.llm.__main__ import JOBS
from martwright.llm.tables import read_table
from martwright.session import run_concurrently
from martwright.sources.literals import values
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns, write_corpus
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
    get_sample_data_dir,
)

EXPECTED_COLUMNS = {
    queries.token_shards: "doc_id start n_tokens ids_crc32 copy_no",
    queries.page_texts: "page_id url text n_chars",
    queries.source_mix: "doc_id size source_size target taken source copies",
    queries.license_labels: "doc_id n_words n_base first_word last_word base_labels labels score",
    queries.benchmark_overlap: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.token_counts: "doc_id n_bytes n_tokens over_limit",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.near_duplicate_groups: "doc_id n_shingles component_id",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept "
    "n_removed_lines remaining_share",
    corpus_pipeline.run: "doc_id start n_tokens ids_crc32 copy_no",
}


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return dict(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )


def test_empty_tables_return_empty_results_with_expected_columns(spark, tmp_path):
    def run_query(query):
        result_df = query(spark, str(tmp_path))
        return " ".join(result_df.columns), result_df.count()

    write_corpus(tmp_path)
    results = run_concurrently(
        spark, *[partial(run_query, query) for query in EXPECTED_COLUMNS]
    )
    assert results == [(column_names, 0) for column_names in EXPECTED_COLUMNS.values()]


@pytest.mark.parametrize(
    "query",
    [queries.license_labels, queries.benchmark_overlap, queries.quality_verdicts],
)
def test_rule_based_queries_avoid_python_udfs_and_cross_joins(spark, data_dir, query):
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian",
        get_executed_plan(query(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert (
        assert_matches_sql(
            query(spark, data_dir),
            data_dir,
            getattr(duckdb_sql, query.__name__.upper()),
        )
        > 0
    )


def test_cli_runs_query_with_options(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_corpus(tmp_path, documents=[(1, "one"), (2, "one two")])
    output_path = str(tmp_path / "counts")
    cli.main(
        [
            "token_counts",
            "--data-dir",
            data_dir,
            "--limit",
            "1",
            "--output",
            output_path,
        ],
        JOBS,
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (1, 3, 1, False),
        (2, 7, 2, True),
    ]


def test_license_labels_and_benchmark_overlap_match_hand_computed_values(
    spark, tmp_path
):
    docs = [
        (1, "CC BY-NC. All rights reserved; cc by"),
        (2, None),
        (3, "under the MIT License"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=docs, benchmark=[(9, "by NC"), (10, "nc all")]
    )
    assert collect_sorted_rows(queries.license_labels(spark, data_dir)) == [
        (1, 8, 3, 0, 6, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 4, 0, None, None, "", "mit", 1.0),
    ]
    both_items_hash, empty_hash = (
        hashlib.sha256(ids).hexdigest() for ids in (b"10,9", b"")
    )
    expected_overlaps = [
        (1, 8, 3, 2, both_items_hash, True),
        (2, 0, 0, 0, empty_hash, False),
        (3, 4, 0, 0, empty_hash, False),
    ]
    assert (
        collect_sorted_rows(queries.benchmark_overlap(spark, data_dir))
        == expected_overlaps
    )


def test_base_quality_rules_fail_just_past_thresholds(spark, tmp_path):
    def build_text(n_unique, n_repeated=0):
        repeated_words = [f"r{i}" for i in range(n_repeated)]
        return " ".join(
            [*repeated_words, *[f"w{i}" for i in range(n_unique)], *repeated_words]
        )

    data_dir = write_corpus(
        tmp_path,
        documents=list(
            enumerate(
                [build_text(19), build_text(20), build_text(42, 9), build_text(41, 9)]
            )
        ),
    )
    actual = collect_sorted_rows(
        queries.quality_verdicts(spark, data_dir), "doc_id", "base_failed", "kept"
    )
    assert actual == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir, texts
):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    reference_model = brute_force.KatzBackoffModel(
        text for doc_id, text in texts.items() if not is_held_out[doc_id]
    )
    scores_df = queries.language_model_scores(spark, data_dir)
    actual = collect_sorted_rows(
        scores_df,
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    n_train_tokens = reference_model.words.total()
    assert actual == [
        pytest.approx(
            (
                doc_id,
                is_held_out[doc_id],
                n_train_tokens,
                *reference_model.figures(texts[doc_id]),
            )
        )
        for doc_id in texts
    ]
    assert (
        scores_df.where("held_out")
        .agg(F.sum("score") > 0.8 * F.sum("base_score"))
        .first()[0]
    )


def test_toxicity_is_accurate_on_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labeled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, data_dir, texts, tmp_path
):
    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes for df in stage_dfs
    )
    non_toxic, deduplicated, decontaminated, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs
    )

    labels = dict(
        collect_sorted_rows(read_table(spark, data_dir, "labels"), "doc_id", "toxic")
    )
    dropped_by_label = Counter(
        labels.get(doc_id) for doc_id in texts.keys() - dict(non_toxic).keys()
    )
    assert (
        dropped_by_label[1] >= 0.8 * sum(labels.values()) and dropped_by_label[0] <= 3
    )
    component_ids = brute_force.connected_components(
        dict(non_toxic), brute_force.find_similar_pairs(dict(non_toxic))
    )
    assert (
        deduplicated
        == [row for row in non_toxic if component_ids[row[0]] == row[0]]
        != non_toxic
    )
    benchmark_matches = brute_force.find_benchmark_matches(
        dict(deduplicated),
        collect_sorted_rows(read_table(spark, data_dir, "benchmark")),
    )
    assert (
        decontaminated
        == [row for row in deduplicated if not benchmark_matches[row[0]][0]]
        != deduplicated
    )
    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    assert collect_sorted_rows(
        result_df.drop("copy_no")
    ) == brute_force.compute_token_spans(mixed)


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [
        (doc_id, text, None)
        for doc_id, text in [
            (None, "no id"),
            *enumerate(EDGE_CASE_TEXTS),
            (50, "word " * 99_000),
        ]
    ]
    input_df = docs = with_clashing_columns(
        values(spark, [*rows, rows[4]], "doc_id bigint, text string, source string")
    )
    *filter_stages, (_, last_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = stage(spark, docs, write_corpus(tmp_path)).checkpoint()
        assert docs.columns == input_df.columns
    assert collect_sorted_rows(docs) == collect_sorted_rows(input_df.distinct())
    token_spans = collect_sorted_rows(
        last_stage(spark, docs, str(tmp_path)).drop("copy_no")
    )
    assert token_spans == brute_force.compute_token_spans([row[:2] for row in rows])
