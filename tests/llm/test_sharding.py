import zlib
from collections import Counter

import numpy as np

from loadcast.llm import queries
from loadcast.llm.sharding import (
    load_slot_map,
    measure_records,
    rebalance,
    build_shard_index,
    write_shards,
)
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    make_text,
    assert_rows_equal,
)


def compute_shard_imbalance(rows):
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    return np.ptp(shard_sizes) / shard_sizes.mean()


def assert_contiguous_positions(shard_positions):
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_sample_shards_are_balanced_and_colocate_identical_texts(spark, sample_dir):
    rows = queries.shard_layout(spark, sample_dir).collect()
    texts = [
        (row.doc_id, row.text.encode())
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(40)) and compute_shard_imbalance(
        rows
    ) < 0.02
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {text for _, text in texts}
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])


def test_rebalance_spreads_hot_key_and_minimises_data_movement(spark, output_dir):
    rows = [
        (doc_id, make_text(doc_id if doc_id % 3 else "hot", 30))
        for doc_id in range(3000)
    ]
    records_df = measure_records(make_documents_df(spark, rows))
    initial_map, rerun_map, scaled_up_map, scaled_down_map = (
        rebalance(records_df, output_dir, num_shards) for num_shards in (10, 10, 11, 4)
    )
    assert (
        rerun_map.shard_of_slot == initial_map.shard_of_slot
        and len(initial_map.spread_texts) == 1
    )
    is_moved = np.array(initial_map.shard_of_slot) != scaled_up_map.shard_of_slot
    assert np.dot(is_moved, scaled_up_map.slot_bytes) < 1.1 / 11 * sum(
        scaled_up_map.slot_bytes
    )
    assert all(
        compute_shard_imbalance(build_shard_index(records_df, slot_map).collect())
        < 0.02
        for slot_map in (scaled_up_map, scaled_down_map)
    )
    assert (load_slot_map(spark, output_dir, 1), load_slot_map(spark, output_dir)) == (
        initial_map,
        scaled_down_map,
    )


def test_written_shards_match_index_for_edge_case_rows(spark, tmp_path):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    records_df = measure_records(documents_df)
    slot_map = rebalance(records_df, f"{tmp_path}/map", 3)
    write_shards(documents_df, slot_map, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    index_df = build_shard_index(records_df, slot_map)
    assert_rows_equal(written_df.select("document.*").collect(), documents_df.collect())
    assert_rows_equal(
        written_df.select("document.doc_id", "shard").collect(),
        index_df.select("doc_id", "shard").collect(),
    )
    assert_contiguous_positions(
        [tuple(row) for row in index_df.select("shard", "position").collect()]
    )


def test_empty_input_yields_uniform_slot_map(spark, output_dir):
    records_df = measure_records(make_documents_df(spark, []))
    slot_map = rebalance(records_df, output_dir, 4)
    assert build_shard_index(records_df, slot_map).collect() == [] and set(
        Counter(slot_map.shard_of_slot).values()
    ) == {2048}
