import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm import queries
from loadcast.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    summarise_leaks_per_document,
    smith_waterman,
)
from loadcast.sources.workspace import materialize
from tests.llm.made_up import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_text,
    assert_rows_equal,
    table,
    words,
)


def make_benchmark_df(spark, rows):
    return table(spark, rows, {"item_id": pa.int64(), "text": pa.string()})


def test_detects_exact_and_fuzzy_matches_and_keeps_clean_documents(spark):
    item = words("item", 40)
    template = "which of these answers is right"
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, None),
        (3, ""),
        (4, "two words"),
        (None, make_text("no id", 9)),
    ]
    items += [
        (100 + seed, f"{template} {make_text(f'item {seed}', 20)}")
        for seed in range(40)
    ]
    variants = [
        " ".join(item),
        ", “".join(word.capitalize() if word.isascii() else word for word in item),
        apply_random_edits(" ".join(item), 1, 9),
        " ".join(
            word if i % 6 else f"{word} indeed" for i, word in enumerate(item) if i % 11
        ),
        " ".join(item[20:] + item[:20]),
        " ".join(item[10:25]),
        make_text("no id", 9),
        items[-1][1],
    ]
    contaminated = [
        (i, f"{make_text(i, 100)} {variant} {make_text(i + 50, 100)}")
        for i, variant in enumerate(variants)
    ]
    contaminated += [
        (None, variants[0]),
        contaminated[0],
        (20, f"{make_text('far', 30_000)} {variants[0]}"),
    ]
    contaminated += [(1000 + i, variants[0]) for i in range(200)]
    clean = [
        (0, make_text("same id", 50)),
        (30, f"{make_text(1, 50)} {' '.join(item[:7])}"),
        (31, template),
        *make_edge_case_rows(),
    ]
    input_df = make_documents_df(spark, contaminated + clean)
    leaks = materialize(find_leaks(input_df, make_benchmark_df(spark, items)))

    decontaminated_df = drop_contaminated(input_df, leaks)
    assert decontaminated_df.columns == input_df.columns
    assert_rows_equal(decontaminated_df.select("doc_id", "text").collect(), clean)
    report = summarise_leaks_per_document(input_df, leaks).collect()
    assert_rows_equal(
        [row[:2] for row in report],
        [(row[0], row in contaminated) for row in contaminated + clean],
    )
    assert (1, True, 1, 1, 80, 1.0, 100, 140) in map(tuple, report)


def test_shared_passage_matches_every_item_containing_it(spark):
    passage = make_text("passage", 200)
    prefix = make_text("before", 20)
    suffix = make_text("after", 20)
    items = [(n, f"{passage} {make_text(f'question {n}', 10)}") for n in range(40)]
    items += [(n, f"{prefix} {n} {suffix}") for n in range(100, 140)]
    rows = [
        (1, f"{make_text(1, 100)} {passage}"),
        (2, f"{prefix} 999 {suffix}"),
        (3, " ".join(passage.split()[:12])),
    ]
    leaks = find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark, items))
    expected = [(1, n, 400, 100, 300) for n in range(40)] + [
        (2, n, 79, 0, 41) for n in range(100, 140)
    ]
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "score", "start", "end").collect(), expected
    )


def test_detects_all_verbatim_matches_in_sample_data(spark, sample_dir):
    items = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    verbatim_ids = {
        row.doc_id for row in rows if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(rows)
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, make_text(1, 20))]), ([(1, make_text(1, 20))], [])]
)
def test_empty_input_returns_no_leaks(spark, rows, items):
    assert (
        find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ).collect()
        == []
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=14).map(np.array)] * 2)
def test_smith_waterman_matches_naive_dynamic_programming(item, passage):
    score_matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = score_matrix[i, j] + (2 if item[i] == passage[j] else -1)
        score_matrix[i + 1, j + 1] = max(
            0, diagonal_score, score_matrix[i, j + 1] - 1, score_matrix[i + 1, j] - 1
        )
    score, start, end = smith_waterman(item, passage)
    assert score == score_matrix.max() == smith_waterman(item, passage[start:end])[0]
