"""Small synthetic corpora and naive reference implementations of the operators."""

import random
import re

from pyspark.sql import functions as F

from caselake.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "123 456 !!!",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ e\u0301 no\u00a0break \x00 \x1c \u0085 \u2028",
    "日本語のテキスト、句読点。😀👩\u200d👩\u200d👧",
    "it's they'll I'M 'tis a<b <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "a" * 3000,
    "again " * 2000,
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id row node root other bucket block digest size rank count group order total value "
    "document original score weight priority draw copies first label vector"
).split()


def words(count, seed, vocab_size=5000):
    rng = random.Random(seed)
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def random_text(count, seed, vocab_size=5000):
    return " ".join(words(count, seed, vocab_size))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Build a documents DataFrame from strings or dicts; `doc_id` defaults to the 0-based index."""
    records = [
        {"doc_id": doc_id, **(row if isinstance(row, dict) else {"text": row})}
        for doc_id, row in enumerate(rows)
    ]
    return create_local_df(spark, records, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(df, *extra_cols):
    names = [
        name
        for name in (*INTERNAL_COLUMN_NAMES, *extra_cols, "a.b")
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit("mine") for name in names})


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def smallest_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}
