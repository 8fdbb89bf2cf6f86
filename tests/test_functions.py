"""Tests for column expressions on synthetic and malformed input under different session configs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from caselake.functions import dates, numbers, parsing, text
from caselake.functions.json_arrays import (
    json_field_types,
    json_object_count,
    parse_json_objects,
)
from caselake.session import create_local_df

DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 5, 999_999)


@pytest.fixture(
    params=[("true", "America/New_York"), ("false", "UTC")], ids=["ansi", "lenient"]
)
def check(request, spark, configure):
    ansi_enabled, time_zone = request.param
    configure(
        {
            "spark.sql.ansi.enabled": ansi_enabled,
            "spark.sql.session.timeZone": time_zone,
        }
    )

    def check_examples(expression, examples, data_type="string"):
        input_df = create_local_df(
            spark, [{"x": value} for value in examples], f"x {data_type}"
        ).repartition(1)
        assert dict(input_df.select("x", expression).collect()) == examples

    return check_examples


def test_parse_timestamp_accepts_only_iso_by_default(check):
    unparseable = [
        "1/7/2020 0:00:00",
        "2020-02-30",
        "0000-01-01",
        "12345-01-01",
        "2020",
        "now",
    ]
    check(
        parsing.parse_timestamp("x"),
        {
            "2020-07-01": datetime(2020, 7, 1),
            "2020-7-1 0:05:09": datetime(2020, 7, 1, 0, 5, 9),
            "\t2020-07-01T23:59:59.5 \n": datetime(2020, 7, 1, 23, 59, 59, 500_000),
            "2021-03-14 02:30:05.999999": DST_GAP_TIMESTAMP,
            **dict.fromkeys(
                [*unparseable, "2020-07-01 24:00:00", "2020-07-01x", "", None]
            ),
        },
    )


def test_parse_timestamp_falls_back_to_extra_formats(check):
    check(
        parsing.parse_timestamp("x", parsing.DAY_FIRST_FORMATS),
        {
            "2020-07-01": datetime(2020, 7, 1),
            "1/7/2020 0:00:00": datetime(2020, 7, 1),
            " 31/12/2020 ": datetime(2020, 12, 31),
            "14/03/2021 2:30:00": datetime(2021, 3, 14, 2, 30),
            **dict.fromkeys(
                ["30/2/2020", "7/13/2020", "1/7/20", "1/7/0000", "1/7/2020 x", None]
            ),
        },
    )


def test_parse_whole_number_truncates_decimals(check):
    check(
        parsing.parse_whole_number("x"),
        {
            " 34 ": 34,
            "+007": 7,
            "120.99999999999999999999": 120,
            "-0.9": 0,
            "-1.9": -1,
            ".5": 0,
            "5.": 5,
            **dict.fromkeys(
                ["99999999999", "34,5", "1e2", "3 meses", ".", "-", "٣", "", None]
            ),
        },
    )


def test_parse_id_accepts_only_exact_64_bit_integers(check):
    unparseable = dict.fromkeys([str(2**63), "1.0", " 1", "true", None])
    check(parsing.parse_id("x"), {"-17": -17, str(2**63 - 1): 2**63 - 1, **unparseable})


def test_normalize_trims_ascii_spaces_only(check):
    examples = {
        " añil ": "AÑIL",
        "leve\xa0": "LEVE\xa0",
        "\tx": "\tX",
        "  ": "",
        None: "?",
    }
    check(text.normalize_or_default("x", "?"), examples)


def test_normalize_place_name_strips_accents_and_non_letters(check):
    check(
        text.normalize_place_name("x"),
        {"San Güeñá-2": "SANGUENA", "Añil": "ANIL", None: None},
    )


def test_run_stamp_truncates_to_seconds_and_ignores_time_zone(check):
    examples = {DST_GAP_TIMESTAMP: "20210314_023005", None: None}
    check(dates.run_stamp("x"), examples, "timestamp_ntz")


def test_seconds_between_uses_wall_clock_time(check):
    since_midnight = dates.seconds_between(
        dates.timestamp_ntz_literal(datetime(2021, 3, 14)), "x"
    )
    check(since_midnight, {DST_GAP_TIMESTAMP: Decimal("9005.999999")}, "timestamp_ntz")


def test_weeks_start_on_monday(check):
    sunday = datetime(2021, 1, 3, 23)
    monday = datetime(2021, 1, 4)
    examples = {sunday: date(2020, 12, 28), monday: date(2021, 1, 4)}
    check(dates.truncate_to_week("x"), examples, "timestamp_ntz")


def test_softplus_does_not_overflow(check):
    check(numbers.softplus("x"), {1000.0: 1000.0, -1000.0: 0.0}, "double")


def test_json_parsing_accepts_only_well_formed_arrays_of_objects(check):
    not_arrays_of_objects = [
        "{}",
        "null",
        "[1]",
        "[null]",
        "[[]]",
        '[{}, ""]',
        "",
        " ",
        None,
    ]
    malformed = [
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}][{}]",
        "[],[]",
        "[]]",
        "[{'a':1}]",
        '[{"a":NaN}]',
    ]
    bad_values = [
        '[{"a":"\\q"}]',
        '[{"a":"\n"}]',
        '[{"a":01}]',
        '[{"a":[tru]}]',
        '[{"a":1,}]',
    ]
    examples = {
        " [ ]\n": [],
        '[{"a":"\\u00f1","b":34,"c":null},{}]': [{"a": "ñ", "b": "34", "c": None}, {}],
        '[{"a":{"b":[true]}}]': [{"a": '{"b":[true]}'}],
    }
    rejected = dict.fromkeys(not_arrays_of_objects + malformed + bad_values)
    check(parse_json_objects("x"), examples | rejected)
    check(
        json_object_count("x"),
        {body: len(items) for body, items in examples.items()} | rejected,
    )


def test_json_field_types_ignores_json_syntax_inside_strings(check):
    long_text = '\\"x\\\\' * 20_000
    check(
        json_field_types("x"),
        {
            '[{"a":"34","b":-3.4}]': [[("a", "string"), ("b", "number")]],
            '[{"c":"[1]"}]': [[("c", "string")]],
            '[{"s":[],"":false,"n":null},{}]': [
                [("s", "array"), ("", "boolean"), ("n", None)],
                [],
            ],
            '[{"o":{"x":1,"x":2},"o":{}}]': [[("o", "object")]],
            f'[{{"a":"{long_text}"}}]': [[("a", "string")]],
            '[{"a":"cut': None,
        },
    )
