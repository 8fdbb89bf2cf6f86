import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caselake.llm import token_counts
from caselake.llm.token_counts import SegmentTree, apply_edits, index_tokens
from caselake.llm.vocabulary import read_vocabulary_file
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = st.lists(
    st.sampled_from([*"as1_.,'é日。😀 \n\t\u00a0\x1c", "  ", "'ll", "the", "\r\n"])
)
TEXTS = TEXT_FRAGMENTS.map("".join)


@pytest.fixture(scope="module")
def count():
    """Return a reference full-text token counter using `tokenizers` with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def measure():
    return token_counts._make_segmenter(
        read_vocabulary_file(token_counts.DEFAULT_RANKS), 2
    )


def edits(*changes):
    return F.array(
        *(
            F.struct(*map(F.lit, change)) if change else F.lit(None)
            for change in changes
        )
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    TEXTS, st.lists(st.tuples(st.integers(0, 30), st.integers(0, 9), TEXTS), max_size=6)
)
def test_token_count_and_subtree_sums_stay_correct_after_edits(
    count, measure, text, changes
):
    tree = SegmentTree.of(measure(text))
    for start, length, replacement in changes:
        expected = text[:start] + replacement + text[start + length :]
        change = {"start": start, "length": length, "replacement": replacement}
        text, tree, _ = token_counts._edit_document(measure, text, vars(tree), [change])
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(text),
            count(text),
        )
        for node in range(1, len(tree.tokens) // 2):
            assert (
                tree.tokens[node] == tree.tokens[2 * node] + tree.tokens[2 * node + 1]
            )


def test_edge_case_token_counts_match_full_text_encoding(spark, count):
    df = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "n_tokens", "token_tree"
    )
    actual = values(index_tokens(df, segment_chars=4), "doc_id", "n_tokens", "row")
    assert actual == [
        (n, count(text), "mine") for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]


def test_persisted_tree_limits_reencoding_to_edited_regions(spark, count, tmp_path):
    text = random_text(60_000, 1)
    path = str(tmp_path / "index")
    index_tokens(documents(spark, [text])).write.parquet(path)
    edited_df = apply_edits(
        spark.read.parquet(path).withColumn("edits", edits((100_000, 5, "new")))
    )
    (row,) = apply_edits(
        edited_df.withColumn("edits", edits((0, 0, "Title\n")))
    ).collect()
    assert row.text == f"Title\n{text[:100_000]}new{text[100_005:]}"
    assert row.n_tokens == count(row.text)
    assert 0 < row.reencoded_chars < 300


def test_null_and_out_of_range_edits_and_stale_trees(spark, count):
    changes = edits(None, (None, 1, "no"), (-3, 4, None), (99, None, "!"))
    indexed_df = index_tokens(
        documents(spark, ["abc def", None, "unedited", "stale"])
    ).withColumns(
        {
            "edits": F.when(F.col("doc_id") != 2, changes),
            "text": F.replace(
                "text", F.lit("stale"), F.lit("no longer the indexed text")
            ),
        }
    )
    rows = collect_by_id(apply_edits(indexed_df))
    expected = ["bc def!", "!", "unedited", "o longer the indexed text!"]
    assert [(rows[n].text, rows[n].n_tokens) for n in range(4)] == [
        (t, count(t)) for t in expected
    ]
    assert rows[2].reencoded_chars == 0


def test_empty_input(spark):
    indexed_df = index_tokens(documents(spark, [])).withColumn(
        "edits", edits((0, 0, "x"))
    )
    assert apply_edits(indexed_df).collect() == []
