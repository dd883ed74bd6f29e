"""Tests for the built-in corpus queries and the pipeline on sample and edge-case tables."""

import hashlib
from collections import Counter

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hinterland.llm import queries, queries_sql
from hinterland.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    assign_fold,
    make_labels_df,
    generate_text,
)
from tests.llm.test_personal_data import REFERENCE_PII_RULES, reference_pii_spans
from tests.support import assert_same_rows

EXPECTED_SCHEMAS = {
    queries.near_duplicate_groups: "fingerprint string, component_id bigint",
    queries.texts_without_repeats: "n_removed bigint, removed_chars bigint",
    queries.language_model_scores: "held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    queries.exact_duplicate_groups: "keep_id bigint, group_size bigint, kept boolean, text_sha256",
    queries.toxicity_scores: "held_out boolean, score double, predicted int",
    queries.contaminated_documents: "contaminated boolean, n_items bigint",
    queries.packed_pieces: "piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    queries.quality_scores: "held_out boolean, score double, predicted int",
    queries.document_languages: "held_out boolean, lang_pred string, score double",
    queries.personal_data_report: "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    corpus_pipeline.run: "piece int, start bigint, length bigint, ids_crc32 bigint",
}


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def held_out(
    result, ground_truth: pd.DataFrame, num_folds: int, fold: int
) -> pd.DataFrame:
    rows = result.toArrow().to_pandas()
    assert rows.held_out.tolist() == [
        assign_fold(doc_id, num_folds) == fold for doc_id in rows.doc_id
    ]
    return rows[rows.held_out].merge(ground_truth, on="doc_id")


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, data_folder, tmp_path, query
):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_folder}/{name}").empty_table(), tmp_path / name
        )
    result = query(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result.dtypes)).startswith(
        f"doc_id bigint, {EXPECTED_SCHEMAS[query]}"
    )
    assert result.collect() == []


def test_exact_duplicate_groups_match_reference_sql(spark, data_folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_folder}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries_sql.EXACT_DUPLICATE_GROUPS))
    assert_same_rows(queries.exact_duplicate_groups(spark, data_folder), expected)


def test_quality_model_held_out_accuracy(spark, data_folder):
    rows = held_out(
        queries.quality_scores(spark, data_folder), table(data_folder, "labels"), 4, 2
    )
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_toxicity_model_held_out_recall_and_false_positive_rate(spark, data_folder):
    rows = held_out(
        queries.toxicity_scores(spark, data_folder), table(data_folder, "labels"), 3, 1
    )
    positive_rate_by_label = rows.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.6 and positive_rate_by_label[0] < 0.03


def test_language_identification_held_out_accuracy(spark, data_folder):
    result = queries.document_languages(spark, data_folder)
    rows = held_out(result, table(data_folder, "documents"), 5, 0)
    assert (rows.lang_pred == rows.lang).mean() > 0.95


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_folder
):
    result = queries.language_model_scores(spark, data_folder)
    rows = held_out(result, table(data_folder, "documents"), 5, 1)
    assert rows.score.sum() > rows.base_score.sum()


def test_pii_report_counts_and_hashes_base_spans(spark, data_folder):
    texts = table(data_folder, "documents").set_index("doc_id").text
    for row in queries.personal_data_report(spark, data_folder).collect():
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    rows = [(n, generate_text(n, 20 + 3 * n)) for n in range(40)]
    rows += [
        (n, generate_text(n, 3 * n - 100).replace(" ", " ## ")) for n in range(40, 60)
    ]
    rows += [
        (60, rows[1][1] + "\n"),
        (61, rows[2][1].capitalize()),
        (62, generate_text(99, 60)),
        *EDGE_CASE_ROWS,
    ]
    data_dir, docs = str(tmp_path), make_corpus_df(spark, rows)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_by_id = {n: int(not 40 <= n < 60) for n, _ in rows if n is not None}
    make_labels_df(spark, "quality", labels_by_id).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = create_small_dataframe(
        spark, [(1, generate_text(99, 20))], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    dropped_ids_by_stage = {
        "quality": [None, *range(40, 60)],
        "exact_dedup": [1, 9001, 9002, 9006],
        "near_dedup": [61],
        "decontamination": [62],
    }

    remaining_ids = [doc_id for doc_id, _ in rows]
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        for doc_id in dropped_ids_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes and sorted(
            row.doc_id for row in docs.collect()
        ) == sorted(remaining_ids)

    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(remaining_ids)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_good_quality, []),
        (corpus_pipeline.drop_exact_copies, [9001, 9002, 9006]),
        (corpus_pipeline.drop_near_copies, [9002, 9003, 9006]),
        (corpus_pipeline.drop_benchmark_leaks, []),
    ],
)
def test_each_filter_stage_handles_edge_case_rows_in_isolation(
    spark, data_folder, stage, dropped
):
    # The last row's text is deliberately invalid UTF-8.
    invalid_utf8_df = make_corpus_df(spark, [(9008, "")]).withColumn(
        "text", F.expr("string(X'61FFC320E2')")
    )
    docs = make_corpus_df(spark, EDGE_CASE_ROWS).union(invalid_utf8_df)
    filtered_df = stage(spark, docs, data_folder)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
    dropped_rows = docs.exceptAll(filtered_df).select("doc_id").collect()
    assert Counter(row.doc_id for row in dropped_rows) == Counter([None, *dropped])
