"""Find near-duplicate embeddings with an IVF-PQ index and verify them by exact cosine similarity.

Each distinct vector is a member of one inverted list and a query against the lists it probes. Within each label,
neighbouring lists are combined into *list groups* (the ``shelf`` column), and a query is shuffled to a group only once,
however many of its lists it probes. Oversized groups are split into member bands and query bands, and each pair of
bands forms a *tile*, a task of bounded size.

Within a tile, lookup tables give the asymmetric distance from each query to the PQ codes in the lists it probes. A pair
is pruned only if that distance exceeds the search radius by more than the member's quantisation error, so quantisation
causes no false negatives. The remaining candidates are reranked exactly.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from loadcast.functions.arrow import list_array_to_matrix
from loadcast.llm.components import (
    LINK_SUMMARY_SCHEMA,
    collapse_duplicates,
    assign_components,
    summarise_link_batches,
)
from loadcast.llm.corpus import ColumnBatch, map_batches, map_groups
from loadcast.llm.quantiser import Quantiser
from loadcast.operators.joins import attach, join_large
from loadcast.sources.workspace import stage

# Maximum total number of vector elements in the index's training sample.
MAX_SAMPLE_ELEMENTS = 1 << 22

# Maximum number of vector elements per band, so high-dimensional bands hold fewer than ``band_rows`` vectors.
MAX_BAND_ELEMENTS = 1 << 21

_IVF_LIST_SIZE = 256
_SUBSPACE_WIDTH = 8
_BLOCK_ROWS = 1024

# Inverted lists vary in length, so list groups are sized to leave headroom in their band.
_LIST_GROUP_FILL_FACTOR = 0.75


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    probes: int | None = None,
    lists: int | None = None,
    band_rows: int = 8192,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links`` and ``component_id`` for each input row.

    ``n_links`` counts links to other rows, and ``component_id`` is the smallest id in the row's connected component.
    Two rows with the same label (or any two rows if ``label_column`` is ``None``) are linked if their double-precision
    cosine similarity is at least ``threshold``. There are no false positives. Each vector probes every list whose
    boundary is within the search radius, so there are no false negatives either. With hundreds of dimensions this
    covers most lists; set ``probes`` to trade recall for speed. ``lists`` defaults to one per 256 vectors in the
    largest label. The index is trained on a hash-based sample of at most ``MAX_SAMPLE_ELEMENTS`` elements, but every
    vector is indexed.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different lengths are never linked. Duplicate rows are linked to each other. Rows with
    null ids are linked as usual, and ``component_id`` is null only if every id in the component is null. Empty input
    gives an empty result. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    label = col(label_column) if label_column else lit(0)
    vector = col(vector_column)
    is_valid = label.isNotNull() & _is_finite_nonzero(vector)
    digest = struct(
        xxhash64(label, vector).alias("a"), xxhash64(lit(1), label, vector).alias("b")
    )
    rows = stage(
        embeddings.select(
            monotonically_increasing_id().alias("row"),
            col(id_column).cast("long").alias("id"),
            when(is_valid, digest).alias("digest"),
            label.alias("label"),
            size(vector).alias("width"),
        )
    )
    nodes = collapse_duplicates(rows, "label", "width")
    vectors = embeddings.filter(is_valid).select(
        digest.alias("digest"), vector.alias("vector")
    )
    links = _find_links(nodes, vectors, threshold, probes, lists, band_rows)
    clustered = assign_components(rows.select("row", "id", "digest"), nodes, links)
    return clustered.select(col("id").alias("vec_id"), "n_links", "component_id")


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    return all_finite & exists(vector, lambda x: x != 0)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, avoiding overflow and underflow in squares without rounding."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _normalise_for_index(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalise vectors, then zero-pad or truncate them to ``width``. Neither resizing increases distances."""
    lengths = pc.list_value_length(vectors).to_numpy()
    points = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        scaled = _rescale_vectors(
            list_array_to_matrix(vectors.filter(lengths == length))
        )
        points[lengths == length, :length] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        )[:, :width]
    return points


def _fit_index(
    nodes: DataFrame, vectors: DataFrame, lists: int | None
) -> Quantiser | None:
    largest_group = (
        nodes.groupBy("label", "width").count().orderBy(desc("count"), "width").first()
    )
    if largest_group is None:
        return None
    eligible = vectors.filter(size("vector") == largest_group.width)
    max_rows = max(1, min(MAX_SAMPLE_ELEMENTS // largest_group.width, 1 << 16))
    fraction = max_rows / nodes.filter(col("width") == largest_group.width).count()
    # Filter first so that each task does not send its own ``max_rows`` rows to the global limit.
    prefiltered = eligible.filter(
        pmod("digest.b", lit(1 << 40)) < math.ceil(fraction * (1 << 40))
    )
    sample = (
        prefiltered.distinct().orderBy("digest").limit(max_rows).toArrow()["vector"]
    )
    n_subspaces = math.ceil(largest_group.width / _SUBSPACE_WIDTH)
    lists = lists or min(
        math.ceil(largest_group["count"] / _IVF_LIST_SIZE), math.ceil(len(sample) / 16)
    )
    points = _normalise_for_index(
        sample if len(sample) else eligible.limit(1).toArrow()["vector"],
        n_subspaces * _SUBSPACE_WIDTH,
    )
    return Quantiser.fit(points, max(lists, 1), n_subspaces)


def _find_links(
    nodes: DataFrame,
    vectors: DataFrame,
    threshold: float,
    probes: int | None,
    lists: int | None,
    band_rows: int,
) -> DataFrame:
    spark = nodes.sparkSession
    if (quantiser := _fit_index(nodes, vectors, lists)) is None:
        return spark.createDataFrame([], LINK_SUMMARY_SCHEMA)
    # The centroids are no larger than the sample. Broadcast plain arrays, which load on executors without this package.
    broadcast_model, (n_lists, width) = (
        spark.sparkContext.broadcast(tuple(quantiser)),
        quantiser.centres.shape,
    )
    radius = math.sqrt(2 - 2 * threshold) + 1e-5

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        index = Quantiser(*broadcast_model.value)
        for chunk in (
            batch.slice(start, 512)
            for batch in batches
            for start in range(0, len(batch), 512)
        ):
            points, n_groups = (
                _normalise_for_index(chunk["vector"], width),
                chunk["n_shelves"].to_numpy(),
            )
            list_ids, codes, errors = index.encode(points)
            probed = index.probes(points, list_ids, radius, probes)
            yield {
                **dict(zip(chunk.column_names, chunk.columns)),
                "home": list_ids,
                "code": [*map(bytes, codes)],
                "error": errors,
                "probed": [*map(bytes, np.packbits(probed, axis=1, bitorder="little"))],
                "home_shelf": list_ids * n_groups // n_lists,
                "shelves": [
                    np.unique(np.flatnonzero(mask) * n // n_lists)
                    for mask, n in zip(probed, n_groups)
                ],
            }

    def search(tile: pa.Table) -> ColumnBatch:
        tile = tile.sort_by("node")
        links = _search_tile(Quantiser(*broadcast_model.value), threshold, radius, tile)
        return summarise_link_batches(
            tile["node"].to_numpy(), tile["copies"].to_numpy(), links
        )

    band_size = least(lit(band_rows), ceil(MAX_BAND_ELEMENTS / col("width")))
    group_counts = nodes.groupBy("label", "width").agg(
        ceil(count("*") / (band_size * _LIST_GROUP_FILL_FACTOR)).alias("n_shelves")
    )
    node_metadata = nodes.select("digest", "node", "copies", "label", "width")
    node_metadata = attach(
        node_metadata,
        group_counts.filter("n_shelves > 1"),
        ["label", "width"],
        "left",
        spread=["node"],
    )
    distinct = join_large(
        vectors.dropDuplicates(["digest"]),
        node_metadata.fillna({"n_shelves": 1}),
        ["digest"],
    ).drop("digest")
    encoded_schema = "home long, code binary, error double, probed binary, home_shelf long, shelves array<long>"
    tiles = _build_tiles(
        stage(
            map_batches(
                distinct,
                encode,
                f"{distinct.schema.toNullable().toDDL()}, {encoded_schema}",
            )
        ),
        band_size,
    )
    return map_groups(
        tiles,
        ["label", "width", "shelf", "member_band", "query_band"],
        search,
        LINK_SUMMARY_SCHEMA,
    )


def _build_tiles(index: DataFrame, band_rows: Column) -> DataFrame:
    """Replicate each vector to every tile it takes part in, flagged with ``is_member``, ``is_query`` or both."""
    keys = ["label", "width", "shelf"]
    exploded = index.withColumn("shelf", explode("shelves")).withColumn(
        "at_home", expr("shelf = home_shelf")
    )
    member_bands = greatest(ceil(count_if("at_home") / band_rows), lit(1)).alias(
        "member_bands"
    )
    band_counts = exploded.groupBy(*keys).agg(
        member_bands, ceil(count("*") / band_rows).alias("query_bands")
    )
    banded = (
        attach(
            exploded,
            band_counts.filter("query_bands > 1"),
            keys,
            "left",
            spread=["node"],
        )
        .fillna({"member_bands": 1, "query_bands": 1})
        .withColumn("as_member", pmod(xxhash64("node"), "member_bands"))
        .withColumn("as_query", pmod(xxhash64("node"), "query_bands"))
    )

    def tile_key(member_band: Column, query_band: Column) -> Column:
        return struct(member_band.alias("member_band"), query_band.alias("query_band"))

    query_tiles = transform(
        sequence(lit(0), col("member_bands") - 1),
        lambda band: tile_key(band, col("as_query")),
    )
    member_tiles = transform(
        sequence(lit(0), col("query_bands") - 1),
        lambda band: tile_key(col("as_member"), band),
    )
    return (
        banded.select(
            "*",
            inline(
                when(col("at_home"), array_union(query_tiles, member_tiles)).otherwise(
                    query_tiles
                )
            ),
        )
        .withColumn(
            "is_member", col("at_home") & (col("member_band") == col("as_member"))
        )
        .withColumn("is_query", col("query_band") == col("as_query"))
        .drop(
            "member_bands",
            "query_bands",
            "as_member",
            "as_query",
            "at_home",
            "n_shelves",
            "home_shelf",
            "shelves",
        )
    )


def _binary_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1
    )


def _split_into_blocks(mask: np.ndarray) -> list[np.ndarray]:
    rows = np.flatnonzero(mask)
    return [
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    ]


def _search_tile(
    index: Quantiser, threshold: float, radius: float, tile: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the links between a tile's queries and members as row indices, one block of an inverted list at a time."""
    list_ids, errors, is_query, is_member = (
        tile[name].to_numpy() for name in ("home", "error", "is_query", "is_member")
    )
    codes = _binary_to_matrix(tile["code"])
    probed = _binary_to_matrix(tile["probed"])
    points = _normalise_for_index(tile["vector"], index.centres.shape[1])
    vectors = _rescale_vectors(list_array_to_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)

    def probes_list(rows: np.ndarray | slice, lists: np.ndarray) -> np.ndarray:
        return (probed[rows, lists >> 3] >> (lists & 7) & 1).astype(bool)

    for list_id in np.unique(list_ids[is_member]):
        query_mask = is_query & probes_list(slice(None), list_id)
        member_mask = is_member & (list_ids == list_id)
        for queries, members in product(
            _split_into_blocks(query_mask), _split_into_blocks(member_mask)
        ):
            is_candidate = (
                index.asymmetric_distances(points[queries], list_id, codes[members])
                <= (radius + errors[members]) ** 2
            )
            rows, columns = is_candidate.any(axis=1), is_candidate.any(axis=0)
            left = queries[rows]
            right = members[columns]
            is_candidate = is_candidate[np.ix_(rows, columns)]
            # If two vectors probe each other's lists, emit the link only from the lower index to avoid duplicates.
            is_candidate &= (left[:, None] < right) | ~probes_list(
                right, list_ids[left, None]
            )
            cosines = (
                vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
            )
            rows, columns = np.nonzero(is_candidate & (cosines >= threshold))
            yield left[rows], right[columns]
