"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each text is split into segments at pre-token boundaries, so the segment counts sum to the text's
count. A segment tree, stored alongside the text, holds the character and token totals of every
subtree. An edit descends the tree to find the affected segments, re-encodes only those, and
propagates the new totals to the root.
"""

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.llm.tasks import add_columns_in_arrow
from caselake.llm.vocabulary import read_vocabulary_file
from caselake.llm.words import sanitize_text

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Byte-level BPE pre-tokens: contractions, and runs of one character class with any leading space.
PRE_TOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Positions where the two adjacent characters guarantee a pre-token boundary in any context.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.;:/\"，。、])")
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"

type Segment = tuple[int, int]


def index_tokens(
    documents: DataFrame,
    ranks_path: str = DEFAULT_RANKS,
    segment_chars: int = 128,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_tokens` and the `token_tree` that `apply_edits` uses to update the count.

    `ranks_path` is a `tiktoken` rank file; special tokens are encoded as ordinary text. Null or
    empty texts have 0 tokens, and long texts are not truncated. All rows are kept, including
    duplicates, and existing columns with either name are replaced.
    """
    ranks_bc = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary_file(ranks_path)
    )

    def index_batch(batch: pa.RecordBatch) -> dict:
        segmenter = _make_segmenter(ranks_bc.value, segment_chars)
        trees = [SegmentTree.of(segmenter(text)) for text in batch["text"].to_pylist()]
        return _tree_columns(trees)

    inputs = {"text": sanitize_text(text_column)}
    return add_columns_in_arrow(
        documents, inputs, f"n_tokens long, token_tree {_TREE_SCHEMA}", index_batch
    )


def apply_edits(
    documents: DataFrame,
    ranks_path: str = DEFAULT_RANKS,
    segment_chars: int = 128,
    text_column: str = "text",
    edits_column: str = "edits",
) -> DataFrame:
    """Edit indexed documents, update `n_tokens` and `token_tree`, and add `reencoded_chars`.

    Each row has a list of (start, length, replacement) edits with zero-based code point offsets.
    Each edit applies to the result of the previous one. Spans are clamped to the text, a null
    length means 0, and a null replacement or text is treated as empty. A null list, edit or start
    is a no-op. The tree is rebuilt if it is null or its character count does not match the text.
    All rows are kept.
    """
    ranks_bc = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary_file(ranks_path)
    )

    def edit_batch(batch: pa.RecordBatch) -> dict:
        segmenter = _make_segmenter(ranks_bc.value, segment_chars)
        results = (_edit_document(segmenter, **row) for row in batch.to_pylist())
        texts, trees, reencoded_chars = zip(*results, strict=True)
        return {
            text_column: texts,
            **_tree_columns(trees),
            "reencoded_chars": reencoded_chars,
        }

    edits = F.col(edits_column).cast(
        "array<struct<start:long,length:long,replacement:string>>"
    )
    inputs = {
        "text": sanitize_text(text_column),
        "stored": F.col("token_tree"),
        "edits": edits,
    }
    schema = f"`{text_column}` string, n_tokens long, token_tree {_TREE_SCHEMA}, reencoded_chars long"
    return add_columns_in_arrow(documents, inputs, schema, edit_batch)


class SegmentTree:
    """Array-backed segment tree of character and token counts.

    Node n has children 2n and 2n + 1, and the second half of each array holds the leaves. Leaves
    may be empty, which provides spare capacity for when an edit splits a segment.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, segments: list[Segment]) -> "SegmentTree":
        return cls(
            _build_sum_tree([chars for chars, _ in segments]),
            _build_sum_tree([n for _, n in segments]),
        )

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing a character position."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first_leaf: int, last_leaf: int, segments: list[Segment]) -> None:
        """Replace an inclusive leaf range with `segments`, rebuilding if they do not fit."""
        capacity = last_leaf + 1 - first_leaf
        if len(segments) > capacity:
            nodes = list(zip(self.chars, self.tokens, strict=True))
            leaves = [
                *nodes[len(nodes) // 2 : first_leaf],
                *segments,
                *nodes[last_leaf + 1 :],
            ]
            rebuilt = SegmentTree.of([leaf for leaf in leaves if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, (chars, tokens) in enumerate(
            segments + [(0, 0)] * (capacity - len(segments)), first_leaf
        ):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


def _edit_document(
    segmenter: Callable[[str], list[Segment]],
    text: str,
    stored: dict | None,
    edits: list | None,
) -> tuple[str, SegmentTree, int]:
    if stored and stored["chars"][1] == len(text):
        tree, reencoded_chars = SegmentTree(**stored), 0
    else:
        tree = SegmentTree.of(segmenter(text))
        reencoded_chars = len(text)
    for edit in edits or ():
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        stop = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        # Include one unedited character on each side so the region's boundaries stay safe splits.
        first_leaf, region_start = tree.locate(max(start - 1, 0))
        last_leaf, last_leaf_start = tree.locate(max(min(stop, len(text) - 1), 0))
        region_stop = last_leaf_start + tree.chars[last_leaf]
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[stop:region_stop]
        )
        tree.replace(first_leaf, last_leaf, segmenter(region))
        text = text[:region_start] + region + text[region_stop:]
        reencoded_chars += len(region)
    return text, tree, reencoded_chars


def _tree_columns(trees: list[SegmentTree]) -> dict:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "token_tree": [(tree.chars, tree.tokens) for tree in trees],
    }


@lru_cache(maxsize=2)
def _make_segmenter(
    ranks_file: bytes, segment_chars: int
) -> Callable[[str], list[Segment]]:
    """Build a function that splits text at safe boundaries into (chars, tokens) segment counts."""
    lines = (line.rpartition(b" ") for line in ranks_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    encode = tiktoken.Encoding(
        "ranks", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

    def segment_text(text: str) -> list[Segment]:
        segments, start = [], 0
        while start < len(text):
            should_split = len(text) - start >= 2 * segment_chars
            boundary = (
                _SAFE_SPLIT_PATTERN.search(text, start + segment_chars)
                if should_split
                else None
            )
            stop = boundary.start() if boundary else len(text)
            segments.append((stop - start, len(encode(text[start:stop]))))
            start = stop
        return segments

    return segment_text
