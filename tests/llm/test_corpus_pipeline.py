import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from loadcast.llm import queries
from loadcast.llm.tokenizing import resolve_tokenizer_path
from loadcast.sources.workspace import stage
from tests.llm.made_up import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_text,
    assert_rows_equal,
)

BENCHMARK_TEXT = make_text("item", 30)
HIGH_QUALITY_DOCS = [(i, make_text(i, 150)) for i in range(40)]
# Deliberately corrupted text and an email address, both synthetic.
LOW_QUALITY_DOCS = [
    (100 + i, make_text(100 + i, 150).replace(" ", "!! ")) for i in range(20)
]
PII_DOC = (300, f"{make_text('private', 100)} kim@example.org")
DUPLICATE_DOCS = [
    (200, HIGH_QUALITY_DOCS[0][1]),
    (201, apply_random_edits(HIGH_QUALITY_DOCS[1][1], 0, 2)),
    HIGH_QUALITY_DOCS[2],
]
CONTAMINATED_DOC = (
    400,
    f"{make_text('leak', 100)} {apply_random_edits(BENCHMARK_TEXT, 0, 3)}",
)


def write_inputs(spark, data_dir, rows):
    input_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    labels = [(doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS[:30]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:15]
    ]
    input_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return input_df


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    write_inputs(
        spark,
        tmp_path,
        [
            *HIGH_QUALITY_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            PII_DOC,
            CONTAMINATED_DOC,
        ],
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY_FILE))
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = [
        (chunk.doc_id, tokenizer.decode(np.frombuffer(chunk.ids, "<u4")[:-1].tolist()))
        for chunk in chunks
    ]
    assert_rows_equal(
        decoded, [*HIGH_QUALITY_DOCS, (300, f"{make_text('private', 100)} [EMAIL]")]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, PII_DOC, *make_edge_case_rows()]],
    ids=["empty", "odd"],
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path, rows):
    input_df = write_inputs(spark, tmp_path, rows)
    *filtered_dfs, packed_df = (
        stage(transform(spark, input_df, str(tmp_path)))
        for _, transform in corpus_pipeline.STAGES
    )
    for filtered_df in filtered_dfs:
        assert filtered_df.dtypes == input_df.dtypes
        assert all(
            row.n_chars == (None if row.text is None else len(row.text))
            for row in filtered_df.collect()
        )
    assert (
        filtered_dfs[2].count()
        == filtered_dfs[3].count()
        == packed_df.filter("start = 0").count()
        == len(rows)
    )
