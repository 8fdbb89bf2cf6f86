from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from caselake.llm.queries import DOCUMENT_SIZES_SQL, shard_layout
from caselake.llm.sharding import (
    SlotMap,
    assign_shards,
    number_within_shards,
    plan_shards,
    rebalance,
    write_shards,
)
from tests.builders import physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.sql_comparison import assert_matches_sql

TEXTS = [random_text(5 + seed % 60, seed) for seed in range(1500)]


def get_shard_sizes(assigned_df):
    return values(assigned_df.groupBy("shard").sum("size"), "sum(size)")


def assert_contiguous_positions(pairs):
    positions_by_shard = defaultdict(list)
    for shard, position in sorted(pairs):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_and_duplicates_are_colocated_unless_oversized(spark):
    df = documents(spark, [*TEXTS, *TEXTS[:100], *[random_text(40, -1)] * 800])
    slot_map = plan_shards(df, 8)
    assigned_df = assign_shards(df, slot_map)
    assert max(get_shard_sizes(assigned_df)) < 1.01 * min(get_shard_sizes(assigned_df))
    shards_per_text = Counter(
        text for text, _ in set(values(assigned_df, "text", "shard"))
    )
    assert Counter(shards_per_text.values()) == {1: len(TEXTS), 8: 1}
    assert "Exchange" not in physical_plan(assigned_df)


@pytest.mark.parametrize(("shards", "least_moved"), [(8, 0), (9, 1 / 9), (7, 1 / 8)])
def test_rebalance_data_movement_is_near_minimal(spark, shards, least_moved):
    df = documents(spark, TEXTS)
    initial_map = plan_shards(df, 8)
    rebalanced_map = rebalance(df, initial_map, shards)
    before, after = (
        values(assign_shards(df, slot_map), "doc_id", "virtual_slot", "size", "shard")
        for slot_map in (initial_map, rebalanced_map)
    )
    assert [row[:3] for row in before] == [row[:3] for row in after]
    moved_bytes = sum(
        old[2] for old, new in zip(before, after, strict=True) if old != new
    )
    assert moved_bytes / sum(row[2] for row in before) == pytest.approx(
        least_moved, abs=0.01
    )
    sizes = get_shard_sizes(assign_shards(df, rebalanced_map))
    assert len(sizes) == shards and max(sizes) < 1.02 * min(sizes)


def test_slot_map_versions_are_retained_and_never_overwritten(spark, tmp_path):
    df = documents(spark, [])
    directory = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, directory)
    initial_map = plan_shards(df, 2)
    rebalanced_map = rebalance(df, initial_map, 3)
    for slot_map in (initial_map, rebalanced_map):
        slot_map.save(spark, directory)
    assert (SlotMap.load(spark, directory, 1), SlotMap.load(spark, directory)) == (
        initial_map,
        rebalanced_map,
    )
    with pytest.raises(FileExistsError):
        rebalanced_map.save(spark, directory)
    assert number_within_shards(assign_shards(df, rebalanced_map)).collect() == []


@pytest.mark.usefixtures("tiny_tiles")
def test_edge_case_rows_get_contiguous_positions_and_are_written_once(spark, tmp_path):
    rows = [*EDGE_CASE_TEXTS, *TEXTS[:100], *[{"doc_id": None, "text": "tied"}] * 60]
    df = with_clashing_columns(documents(spark, rows), "position")
    path = str(tmp_path / "out")
    numbered_df = number_within_shards(assign_shards(df, plan_shards(df, 3)))
    write_shards(numbered_df, path)
    written_df = spark.read.parquet(path)
    assert_contiguous_positions(values(written_df, "shard", "position"))
    assert values(written_df, "doc_id", "text", "row") == values(
        df, "doc_id", "text", "row"
    )
    assert values(written_df.filter("doc_id < 2"), "size") == [1, 1]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(numbered_df, path)


def test_sample_corpus_shard_layout(spark, medium_tables):
    layout_df = shard_layout(spark, medium_tables)
    sizes_df = layout_df.select("doc_id", "size", "text_crc32")
    assert_matches_sql(sizes_df, medium_tables, DOCUMENT_SIZES_SQL)
    assert_contiguous_positions(values(layout_df, "shard", "slot"))
    assert len(get_shard_sizes(layout_df)) == 16 and max(
        get_shard_sizes(layout_df)
    ) < 1.01 * min(get_shard_sizes(layout_df))
