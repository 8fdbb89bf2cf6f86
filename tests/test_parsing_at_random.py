"""Fuzz the parsers against Python's standard library with thousands of randomly mutated inputs."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from caselake.functions.json_arrays import (
    json_field_types,
    json_object_count,
    parse_json_objects,
)
from caselake.functions.parsing import parse_timestamp, parse_whole_number
from caselake.session import create_local_df

ISO_TIME = re.compile(
    r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?)(?:\.(\d*))?)?)?)?"
)


def make_corrupted_text_df(spark, seed_inputs, mutation_chars):
    rng, texts = random.Random(1), set()
    for _ in range(8000):
        text = rng.choice(seed_inputs)
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(text) + 1)
            end = start + rng.choice([0, 0, 1, 1, 5, 100])
            text = text[:start] + rng.choice(["", "", *mutation_chars]) + text[end:]
        texts.add(text)
    return create_local_df(
        spark, [{"text": text} for text in texts], "text string"
    ).repartition(4)


def assert_matches_reference(df, expression, reference_fn):
    results = dict(df.select("text", expression).collect())
    assert {
        text: result for text, result in results.items() if result != reference_fn(text)
    } == {}
    assert (
        100
        < sum(result is not None for result in results.values())
        < len(results) - 100
    )


def test_parse_timestamp_matches_reference(spark):
    def parse_with_stdlib(text):
        if not (match := ISO_TIME.fullmatch(text.strip())):
            return None
        *fields, fraction = match.groups("0")
        try:
            return datetime(*map(int, fields), int(fraction.ljust(6, "0")[:6]))
        except ValueError:
            return None

    seed_inputs = ["2020-02-29 23:59:59.123", "2020-7-1T0:00:00", "2021-12-31"]
    assert_matches_reference(
        make_corrupted_text_df(spark, seed_inputs, "019:. T/x\t"),
        parse_timestamp("text"),
        parse_with_stdlib,
    )


def test_parse_whole_number_matches_reference(spark):
    def parse_with_stdlib(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text.strip()):
            return None
        number = int(Decimal(text))
        return number if -(2**31) <= number < 2**31 else None

    corrupted_df = make_corrupted_text_df(
        spark, ["120.9", "-0.5", "2147483647"], "089+-., e\t\n"
    )
    assert_matches_reference(
        corrupted_df, parse_whole_number("text"), parse_with_stdlib
    )


def test_json_array_parsers_match_reference(spark):
    def count_with_stdlib(text):
        try:
            items = json.loads(text)
        except ValueError:
            return None
        is_object_array = isinstance(items, list) and all(
            isinstance(item, dict) for item in items
        )
        return len(items) if is_object_array else None

    seed_inputs = [
        '[{"a":1,"b":"x\\"y","c":[1,{"d":null}]},{"e":-1.5e3,"f":true}]',
        "[{},{}]",
    ]
    corrupted_df = make_corrupted_text_df(spark, seed_inputs, "[]{},:\"'\\ 0-.e\n\0")
    assert_matches_reference(corrupted_df, json_object_count("text"), count_with_stdlib)
    assert_matches_reference(
        corrupted_df, F.array_size(parse_json_objects("text")), count_with_stdlib
    )
    assert_matches_reference(
        corrupted_df, F.array_size(json_field_types("text")), count_with_stdlib
    )
