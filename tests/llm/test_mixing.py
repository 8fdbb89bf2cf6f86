import pytest
from pyspark.sql import functions as F

from caselake.llm.mixing import MixConfig, mix, plan_mix
from caselake.llm.queries import SOURCE_SIZES_SQL, STANDARD_MIX, source_mix
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split,
    with_clashing_columns,
)
from tests.sql_comparison import assert_matches_sql


def make_corpus(spark, documents_per_source, size=10):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return documents(
        spark,
        [{"text": random_text(size, n), "source": s} for n, s in enumerate(sources)],
    )


def totals_by_source(plan_df):
    sampled_size = F.sum(F.col("copies") * F.col("size"))
    return values(plan_df.groupBy("source", "source_size", "target").agg(sampled_size))


@pytest.mark.usefixtures("tiny_tiles")
def test_targets_match_hand_computed_values_with_cascading_caps(spark):
    df = make_corpus(spark, {None: 50, "é": 100, "a": 40, "Z": 10})
    # Allocating 3,000 words by weights 5, 2, 1, 5 caps Z and null first, then a; é gets the remainder.
    assert totals_by_source(plan_mix(df, STANDARD_MIX)) == [
        (None, 500, 1000, 1000),
        ("Z", 100, 200, 200),
        ("a", 400, 800, 800),
        ("é", 1000, 1000, 1000),
    ]


def test_per_source_weights_and_volume_exceeding_available_data(spark):
    df = make_corpus(spark, {"a": 10, "b": 10, "unlisted": 10, None: 10})
    plan_df = plan_mix(
        df, MixConfig({"a": 3, "b": 1, None: 1, "absent": 9}, volume=0.53)
    )
    assert [(row[0], row[3]) for row in totals_by_source(plan_df)] == [
        (None, 40),
        ("a", 130),
        ("b", 40),
        ("unlisted", 0),
    ]
    assert (
        values(mix(df, MixConfig({"a": 1}, volume=9, max_copies=3)), "source")
        == ["a"] * 30
    )


def test_sampling_is_proportional_to_priority_and_independent_of_partitioning(spark):
    df = make_corpus(spark, {"a": 3000}, size=2)
    config = MixConfig([1], volume=0.4)
    priority = F.col("doc_id") % 3 + 1
    plan_df = plan_mix(df, config, priority)
    sampling_rates = [
        rate for _, rate in values(plan_df.groupBy(priority).avg("copies"))
    ]
    assert sampling_rates == pytest.approx([0.2, 0.4, 0.6], abs=0.04)
    assert sum(sampling_rates) == pytest.approx(1.2)
    assert values(plan_mix(df.repartition(7), config, priority)) == values(plan_df)


def test_edge_case_rows_preserve_columns_and_tied_rows_get_equal_copies(spark):
    rows = [*EDGE_CASE_TEXTS, {"text": "", "source": "wordless"}]
    rows += [{"doc_id": None, "text": "a b", "source": "tied"}] * 4
    df = with_clashing_columns(documents(spark, rows), "target", "cutoff")
    plan_rows = plan_mix(df, MixConfig([1], volume=0.003), F.lit(None)).collect()
    assert len(plan_rows) == len(rows) and all(
        row.size == len(split(row.text)) for row in plan_rows
    )
    assert all(
        row.copies <= (2 if row.size else 0) and row.draw == "mine" for row in plan_rows
    )
    assert len({row.copies for row in plan_rows if row.source == "tied"}) == 1


def test_accepts_empty_input_and_rejects_empty_weights(spark):
    assert mix(documents(spark, []), STANDARD_MIX).collect() == []
    with pytest.raises(ValueError, match="weights"):
        MixConfig([])


def test_sample_source_totals_are_within_half_a_document_of_target(
    spark, medium_tables
):
    mixed_df = source_mix(spark, medium_tables)
    sizes_df = mixed_df.select("doc_id", "size", "source_size")
    assert_matches_sql(sizes_df, medium_tables, SOURCE_SIZES_SQL)
    source_stats = (
        mixed_df.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        1.5 * sum(r[0] for r in source_stats)
    )
    for size, target, sampled_size, max_doc_size in source_stats:
        assert target <= 2 * size and abs(sampled_size - target) <= max_doc_size / 2
