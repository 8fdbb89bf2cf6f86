import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caselake.llm import bpe
from caselake.llm.arrays import to_list_array
from caselake.llm.queries import bpe_round_trip
from caselake.llm.transducer import Lexicon, compile_lexicon
from caselake.llm.vocabulary import parse_vocabulary, read_vocabulary_file
from caselake.plans.tables import load
from caselake.session import create_local_df
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def round_trip():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    )

    def encode_and_decode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return encode_and_decode


def build_mapped_lexicon(entries, folder):
    (folder / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon.open(str(folder / "lexicon"))


def look_up(lexicon, *words):
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.array([*map(len, words)])
    return to_list_array(*lexicon.look_up(data, lengths)).to_pylist()


def test_lexicon_lookup_matches_only_compiled_words(tmp_path):
    rng = random.Random(1)
    words = sorted(
        {bytes(rng.choices(b"ab\0\xff", k=rng.randint(1, 6))) for _ in range(900)}
    )
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randint(1, 4))) for word in words[::2]
    }
    actual = look_up(build_mapped_lexicon(entries, tmp_path), *words)
    assert actual == [list(entries.get(word, ())) for word in words]


def test_lexicon_shares_suffixes_after_output_pushing(tmp_path):
    lexicon = build_mapped_lexicon(
        {b"walking": (1, 9), b"talking": (2, 9), b"balking": (3, 8)}, tmp_path
    )
    # Three first-letter arcs, six shared arcs for "alking" and one end-of-word arc.
    assert len(lexicon.arc_keys) == 3 + 6 + 1
    assert not lexicon.arc_keys.flags.owndata
    assert look_up(lexicon, b"talking", b"talk", b"balking") == [[2, 9], [], [3, 8]]


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_round_trip_matches_reference_tokenizer_for_any_lexicon_size(
    spark, round_trip, lexicon_words
):
    rng = random.Random(2)
    char_ranges = [
        range(0x250),
        range(0x300, 0x3000),
        range(0xE000, 0x1FFFF),
        range(0x20, 0x7F),
    ]
    random_texts = [
        "".join(map(chr, rng.choices(char_range, k=3000))) for char_range in char_ranges
    ]
    latin_text = " ".join(
        f"a{chr(code_point)}B {chr(code_point) * 3}" for code_point in range(0x300)
    )
    long_word = "".join(rng.choices("etaoin", k=20_000))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *random_texts, latin_text, long_word]
    df = with_clashing_columns(documents(spark, texts), "token_ids", "decoded")
    codec = bpe.build_codec(df, lexicon_words=lexicon_words)
    rows = collect_by_id(bpe.decode(bpe.encode(df, codec), codec))
    for doc_id, text in enumerate(texts):
        assert (rows[doc_id].token_ids, rows[doc_id].decoded) == round_trip(text)


def test_handles_empty_corpus_and_invalid_token_ids(spark):
    codec = bpe.build_codec(documents(spark, []))
    assert bpe.encode(documents(spark, []), codec).collect() == []
    assert values(bpe.encode(documents(spark, [None]), codec), "token_ids") == [[]]
    rows = [{"token_ids": ids} for ids in (None, [], [0, None, -1, 10**6, 49407])]
    decoded_df = bpe.decode(create_local_df(spark, rows, "token_ids array<int>"), codec)
    assert values(decoded_df, "decoded") == ["", "", "! <|endoftext|>"]


def test_encodes_invalid_utf8_as_replacement_character(spark, round_trip):
    # Deliberately insert the byte 0xFF, which is invalid in UTF-8.
    df = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    encoded_df = bpe.encode(df, bpe.build_codec(df))
    assert values(encoded_df, "token_ids") == [round_trip("a\ufffdb")[0]]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        bpe.build_codec(documents(spark, []), "byte_bpe_50k.json")


def test_sample_corpus_digests_match_reference_tokenizer(
    spark, small_tables, round_trip
):
    def compute_expected(text):
        ids, decoded = round_trip(text)
        hash_inputs = " ".join(map(str, ids)), decoded
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs
        )

    texts = values(load(spark, small_tables, "documents"), "doc_id", "text")
    assert values(bpe_round_trip(spark, small_tables)) == [
        (n, *compute_expected(text)) for n, text in texts
    ]


def test_split_and_merge_use_bounded_memory_for_many_unseen_words(round_trip):
    rng = random.Random(3)
    chunks = ["".join(rng.choices("etaoinshr1-", k=10)) for _ in range(100_000)]
    vocabulary = parse_vocabulary(read_vocabulary_file(bpe.DEFAULT_TOKENIZER))
    tracemalloc.start()
    try:
        words, _ = vocabulary.split(pa.array(chunks))
        ids, _ = vocabulary.merge(*bpe._flatten_to_bytes(words))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.tolist() == round_trip(" ".join(chunks))[0]
    assert peak_bytes < 32 << 20
