import zlib

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm import queries
from loadcast.llm.quality import dual_coordinate_descent, fit_classifier
from tests.llm.made_up import make_documents_df, make_edge_case_rows, make_text, table


def make_labels_df(spark, rows):
    return table(spark, rows, {"doc_id": pa.int64(), "quality": pa.int32()})


def collect_scores(model, documents_df):
    return documents_df.select("text", model.score(documents_df.sparkSession)).collect()


def make_spam_text(seed):
    # Synthetic text, deliberately degraded with a spam phrase.
    return make_text(seed, 60).replace(" ", " buy now ", 15)


def test_predicts_held_out_labels(spark, sample_dir):
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    true_labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_model_is_independent_of_held_out_labels_and_row_order(
    spark, tiny_dir, tmp_path
):
    documents_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{tiny_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "quality", labels_df.quality.bitwiseXOR(queries.held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_model = queries.fit_quality_model(documents_df, tiny_dir)
    refit_model = queries.fit_quality_model(documents_df.repartition(5), tmp_path)
    assert baseline_model.bias == refit_model.bias and np.array_equal(
        baseline_model.weights, refit_model.weights
    )


def test_bounded_training_sample_handles_edge_case_rows_and_labels(spark):
    rows = [
        (seed, make_text(seed, 60) if seed % 2 else make_spam_text(seed))
        for seed in range(120)
    ]
    labels = [(seed, seed % 2) for seed in range(80)] + [
        (1, 1),
        (100, 0),
        (100, 1),
        (None, 1),
        (101, None),
        (9001, 0),
    ]
    documents_df = make_documents_df(spark, rows + make_edge_case_rows())
    scored_rows = collect_scores(
        fit_classifier(documents_df, make_labels_df(spark, labels), sample_rows=50),
        documents_df,
    )
    score_by_text = dict(scored_rows)
    assert (
        len(scored_rows) == len(rows + make_edge_case_rows())
        and len(set(scored_rows)) == len(score_by_text)
        and score_by_text[None] == score_by_text[""]
    )
    assert all(0 <= score <= 1 for score in score_by_text.values())
    assert all((score_by_text[text] >= 0.5) == doc_id % 2 for doc_id, text in rows[80:])


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([(9006, 1)], 0.95), ([(9006, 0)], 0.05)]
)
def test_fewer_than_two_classes_yield_constant_score(spark, marks, expected):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    assert {
        round(score, 2)
        for _, score in collect_scores(
            fit_classifier(documents_df, make_labels_df(spark, marks)), documents_df
        )
    } == {expected}


def test_empty_input_returns_no_rows(spark):
    documents_df = make_documents_df(spark, [])
    assert (
        collect_scores(
            fit_classifier(documents_df, make_labels_df(spark, [(1, 1)])), documents_df
        )
        == []
    )


def test_dual_coordinate_descent_finds_maximum_margin():
    rows = [np.array([0]), np.array([1])]
    signs = np.array([1.0, -1.0])
    weights, bias = dual_coordinate_descent(
        rows, signs, np.array([2.0, -3.0]), cost=10, tolerance=1e-8
    )
    assert [*weights, bias] == pytest.approx([1, 1, 0], abs=1e-6)
