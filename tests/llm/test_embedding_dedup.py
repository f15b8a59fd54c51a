import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm import queries
from loadcast.llm.embedding_dedup import cluster_embeddings
from tests.llm.made_up import brute_force_components, assert_rows_equal, table


def make_embeddings_df(spark, rows):
    return table(
        spark,
        rows,
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float64()),
            "label": pa.int32(),
        },
    )


def make_clustered_vectors(count, num_clusters, dim):
    """Generate vectors with a within-cluster cosine similarity of about 0.98."""
    rng = np.random.default_rng(3)
    return rng.normal(size=(num_clusters, dim))[
        np.arange(count) % num_clusters
    ] + 0.14 * rng.normal(size=(count, dim))


@pytest.mark.parametrize("band_rows", [1024, 16])
def test_sufficient_probes_match_brute_force(spark, band_rows):
    vectors = [
        *make_clustered_vectors(200, 40, 20).tolist(),
        *make_clustered_vectors(100, 1, 20).tolist(),
    ]
    rows = [(vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 20,
        *([bad_value, *vectors[0][1:]] for bad_value in (None, np.nan, np.inf)),
    ]
    rows += [(500 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        rows[4],
        (None, vectors[2], 0),
        (None, vectors[2], 7),
        (600, vectors[0], None),
        (601, vectors[0], None),
    ]
    rows += [
        (700, [1.0, 2.0], 0),
        (701, [2e30, 4e30], 0),
        (702, vectors[0] * 2, 0),
        (703, vectors[0] * 2, 0),
    ]

    def is_near_duplicate(i, j):
        (_, left, left_label), (_, right, right_label) = rows[i], rows[j]
        if (
            left_label is None
            or left_label != right_label
            or left in invalid_vectors
            or right in invalid_vectors
            or len(left) != len(right)
        ):
            return False
        return (
            np.dot(left, right) / (np.linalg.norm(left) * np.linalg.norm(right)) >= 0.98
        )

    ids = [row[0] for row in rows]
    expected = [
        (vec_id, n_links, component_id)
        for vec_id, (component_id, n_links) in zip(
            ids, brute_force_components(ids, is_near_duplicate)
        )
    ]
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, rows), probes=None, lists=12, band_rows=band_rows
    )
    assert_rows_equal(clusters_df.collect(), expected)


@pytest.mark.parametrize(("options", "recall"), [({}, 1.0), ({"probes": 16}, 0.99)])
def test_recall_with_many_lists(spark, options, recall):
    vectors = make_clustered_vectors(4000, 1500, 64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_links = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    embeddings_df = make_embeddings_df(
        spark,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())],
    )
    clusters_df = cluster_embeddings(
        embeddings_df, label_column=None, lists=200, **options
    )
    actual_links = np.array([row.n_links for row in sorted(clusters_df.collect())])
    assert (
        expected_links.sum() > 2000
        and (actual_links <= expected_links).all()
        and actual_links.sum() >= recall * expected_links.sum()
    )


@pytest.mark.parametrize("band_rows", [8192, 700])
def test_skewed_list_is_searched_exhaustively_in_blocks(spark, band_rows):
    vectors = np.vstack(
        [make_clustered_vectors(2500, 1, 32), -make_clustered_vectors(500, 100, 32)]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    component_ids = np.arange(len(vectors))
    while (
        component_ids
        != (
            propagated_ids := np.where(adjacency, component_ids, len(vectors)).min(
                axis=1
            )
        )
    ).any():
        component_ids = propagated_ids
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    expected = zip(
        range(len(vectors)),
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids.tolist(),
    )
    assert_rows_equal(
        cluster_embeddings(embeddings_df, lists=3, band_rows=band_rows).collect(),
        expected,
    )


def test_keeps_one_vector_per_cluster_on_sample_data(spark, tiny_dir):
    actual = queries.near_duplicate_embeddings(spark, tiny_dir).collect()
    assert len(actual) == spark.read.parquet(f"{tiny_dir}/embeddings.parquet").count()
    assert {row.vec_id for row in actual if row.kept} == {
        row.component_id for row in actual
    }


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(4, [1.0], 1)], [(4, 0, 4)])]
)
def test_empty_and_single_row_inputs_have_no_links(spark, rows, expected):
    assert_rows_equal(
        cluster_embeddings(make_embeddings_df(spark, rows)).collect(), expected
    )
