"""BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding.

Frequent words are encoded once and compiled into a minimal transducer, which every executor
memory-maps. Encoding looks up each distinct word of a batch in the transducer and applies BPE
merges only on a miss. The token IDs never depend on the contents of the lexicon.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from caselake.llm.tasks import add_columns_in_arrow, map_slices, distribute_file
from caselake.llm.transducer import Lexicon, compile_lexicon
from caselake.llm.vocabulary import Vocabulary, parse_vocabulary, read_vocabulary_file
from caselake.llm.words import sanitize_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MAX_LEXICON_WORD_BYTES = 48
# Larger slices contain more repeated words, so deduplication saves more work.
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class BpeCodec:
    """A serialized tokenizer and its compiled lexicon."""

    tokenizer: bytes
    lexicon: bytes


def build_codec(
    documents: DataFrame,
    tokenizer_path: str = DEFAULT_TOKENIZER,
    lexicon_words: int = 100_000,
    text_column: str = "text",
) -> BpeCodec:
    """Build a codec whose lexicon holds the `lexicon_words` most frequent words in the corpus.

    Ties are broken by code point order. An empty corpus gives an empty lexicon. Raises ValueError
    unless the tokenizer is a lowercasing byte-level BPE with end-of-word markers.
    """
    tokenizer = read_vocabulary_file(tokenizer_path)
    vocabulary = parse_vocabulary(tokenizer)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def count_words(batch: pa.RecordBatch) -> dict:
        chunks, _ = _split_on_whitespace(batch["text"])
        words, chunk_indices = parse_vocabulary(tokenizer_bc.value).split(
            chunks.dictionary
        )
        words = words.dictionary_encode()
        word_counts = np.bincount(
            words.indices, np.bincount(chunks.indices)[chunk_indices]
        )
        return {"word": words.dictionary, "uses": word_counts.astype(np.int64)}

    texts = documents.select(sanitize_text(text_column).alias("text"))
    top_words = (
        map_slices(texts, "word string, uses long", count_words, _SLICE_BYTES)
        .filter(F.octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "word")
        .limit(lexicon_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    ids = to_list_array(*vocabulary.merge(*_flatten_to_bytes(top_words))).to_pylist()
    entries = dict(
        zip(top_words.cast(pa.binary()).to_pylist(), map(tuple, ids), strict=True)
    )
    entries |= {
        token.encode(): (token_id,) for token, token_id in vocabulary.added.items()
    }
    return BpeCodec(tokenizer, compile_lexicon(entries))


def encode(
    documents: DataFrame, codec: BpeCodec, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, matching the `tokenizers` library with `add_special_tokens=False`.

    Null, empty or blank text yields no IDs, and long text is never truncated. All rows are
    preserved, including duplicates. An existing `token_ids` column is replaced.
    """
    encoder = _make_encoder(documents.sparkSession, codec)

    def encode_texts(batch: pa.RecordBatch) -> dict:
        return {"token_ids": encoder(batch["text"])}

    inputs = {"text": sanitize_text(text_column)}
    return add_columns_in_arrow(
        documents, inputs, "token_ids array<int>", encode_texts, _SLICE_BYTES
    )


def decode(
    documents: DataFrame, codec: BpeCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`: the tokens, including special tokens, joined by spaces as in `tokenizers`.

    A null or empty list yields an empty string; null and unknown IDs are skipped. All rows are
    preserved. An existing `decoded` column is replaced.
    """
    decoder = _make_decoder(documents.sparkSession, codec)

    def decode_ids(batch: pa.RecordBatch) -> dict:
        return {"decoded": decoder(batch["ids"])}

    return add_columns_in_arrow(
        documents, {"ids": F.col(ids_column)}, "decoded string", decode_ids
    )


def round_trip(
    documents: DataFrame, codec: BpeCodec, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass, using one Python worker per task instead of two."""
    encoder, decoder = (
        factory(documents.sparkSession, codec)
        for factory in (_make_encoder, _make_decoder)
    )

    def encode_and_decode(batch: pa.RecordBatch) -> dict:
        ids = encoder(batch["text"])
        return {"token_ids": ids, "decoded": decoder(ids)}

    inputs = {"text": sanitize_text(text_column)}
    schema = "token_ids array<int>, decoded string"
    return add_columns_in_arrow(
        documents, inputs, schema, encode_and_decode, _SLICE_BYTES
    )


def _make_encoder(
    spark: SparkSession, codec: BpeCodec
) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer_bc = spark.sparkContext.broadcast(codec.tokenizer)
    lexicon_file = distribute_file(spark, codec.lexicon)

    def encode_batch(texts: pa.Array) -> pa.ListArray:
        vocabulary = parse_vocabulary(tokenizer_bc.value)
        lexicon = Lexicon.open(SparkFiles.get(lexicon_file))
        chunks, chunks_per_text = _split_on_whitespace(texts)
        words, chunk_indices = vocabulary.split(chunks.dictionary)
        words = words.dictionary_encode()
        words_per_chunk = np.bincount(chunk_indices, minlength=len(chunks.dictionary))

        ids_by_word = _encode_words(words.dictionary, lexicon, vocabulary)
        ids_by_chunk = _concat_lists_by_group(
            ids_by_word.take(words.indices), words_per_chunk
        )
        return _concat_lists_by_group(
            ids_by_chunk.take(chunks.indices), chunks_per_text
        )

    return encode_batch


def _make_decoder(
    spark: SparkSession, codec: BpeCodec
) -> Callable[[pa.ListArray], pa.Array]:
    tokens_bc = spark.sparkContext.broadcast(parse_vocabulary(codec.tokenizer).tokens)

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids, lengths = from_list_array(id_lists)
        is_known = (ids >= 0) & (ids < len(tokens_bc.value))
        tokens = tokens_bc.value.take(ids[is_known].astype(np.int32))
        lengths = np.diff(lengths_to_offsets(is_known)[lengths_to_offsets(lengths)])
        return pc.binary_join(to_list_array(tokens, lengths), " ")

    return decode_batch


def _split_on_whitespace(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary-encoded chunks and the count per text.

    No word spans more than one chunk.
    """
    chunks = pc.ascii_split_whitespace(texts)
    return chunks.flatten().dictionary_encode(), chunks.value_lengths().to_numpy()


def _encode_words(
    words: pa.Array, lexicon: Lexicon, vocabulary: Vocabulary
) -> pa.ListArray:
    data, lengths = _flatten_to_bytes(words)
    lexicon_ids, counts = lexicon.look_up(data, lengths)
    is_miss = counts == 0
    merged_ids, counts[is_miss] = vocabulary.merge(
        data[np.repeat(is_miss, lengths)], lengths[is_miss]
    )
    is_merged = np.repeat(is_miss, counts)
    ids = np.empty(len(is_merged), np.int32)
    ids[is_merged], ids[~is_merged] = merged_ids, lexicon_ids
    return to_list_array(ids, counts)


def _concat_lists_by_group(
    lists: pa.ListArray, lists_per_group: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(lists_per_group)), lists.values
    )


def _flatten_to_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = pc.binary_join(to_list_array(words, [len(words)]), "")[0].as_buffer()
    return np.frombuffer(joined, np.uint8), pc.binary_length(words).to_numpy().astype(
        np.int64
    )
