"""Unit tests for column functions, using hand-written expected values."""

import datetime as dt
import sys
import unicodedata

import pytest
from pyspark.sql.functions import array_size, col, lit, struct

from fleetlake.functions import clock, pages, patterns, text
from fleetlake.functions.gears import gear_number
from fleetlake.functions.geo import distance_km
from fleetlake.functions.json_text import extract_json_strings
from fleetlake.schemas import select_message_fields
from tests.awkward import NO_BREAK_SPACE, WIDE_SPACE
from tests.builders import T0, table
from tests.compare import get_physical_plan


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    df = table(spark, f"value {data_type}", [(value,) for value in cases]).repartition(
        1
    )
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_spaces_match_unicode_space_separators():
    characters = map(chr, range(sys.maxunicode))
    assert list(text.SPACES) == [
        c for c in characters if unicodedata.category(c) == "Zs"
    ]


def test_trim_removes_spaces_but_not_tabs(spark):
    cases = {
        " Make  One ": "Make  One",
        f" {WIDE_SPACE} Öl{NO_BREAK_SPACE}": "Öl",
        "\tA\n ": "\tA\n",
        " ": "",
        None: None,
    }
    assert evaluate(spark, text.trim_spaces, cases) == cases


def test_is_blank_never_returns_null(spark):
    cases = {
        None: True,
        "": True,
        NO_BREAK_SPACE: True,
        "\t": False,
        " V": False,
        "é": False,
    }
    assert evaluate(spark, text.is_blank, cases) == cases


def test_gear_number_parses_names_and_numeric_strings(spark):
    cases = {
        **dict.fromkeys(["REVERSE", f" reverse{NO_BREAK_SPACE}", "-1", "-0.5"], -1),
        **dict.fromkeys(
            ["Neutral", "0", "0e99", "1e-999999999", "0.49999999999999999999"], 0
        ),
        **dict.fromkeys(
            ["3", " 3\t", "03", "3.", "2.5", "+.3e1", "3.4999999999999999999999"], 3
        ),
        **dict.fromkeys(
            ["PARK", "", "\tneutral", f"3{NO_BREAK_SPACE}", "４", "0x10", "1d", None]
        ),
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999999999", "2147483647.5", "-2147483648.5"]
        ),
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    assert evaluate(spark, gear_number, cases) == cases


def test_partition_values_are_utc_and_null_for_out_of_range_timestamps(spark):
    cases = {
        T0: (dt.date(2026, 3, 16), 17),
        1_773_705_599_999: (dt.date(2026, 3, 16), 23),
        1_773_705_600_000: (dt.date(2026, 3, 17), 0),
        -1: (dt.date(1969, 12, 31), 23),
        clock.MIN_TIMESTAMP_MS: (dt.date.min, 0),
        clock.MAX_TIMESTAMP_MS: (dt.date.max, 23),
        **dict.fromkeys(
            [None, clock.MIN_TIMESTAMP_MS - 1, clock.MAX_TIMESTAMP_MS + 1], (None, None)
        ),
    }

    def get_partition_values(millis):
        return struct(clock.utc_date(millis), clock.utc_hour(millis))

    assert evaluate(spark, get_partition_values, cases, "long") == cases


def test_distance_handles_antimeridian_crossing(spark):
    def make_point(longitude):
        return struct(lit(0.0).alias("latitude"), longitude.alias("longitude"))

    cases = {179.5: 0.0, -179.5: 111.19493, -0.5: 20015.0868}
    actual = evaluate(
        spark,
        lambda x: distance_km(make_point(lit(179.5)), make_point(x)),
        cases,
        "double",
    )
    assert actual == pytest.approx(cases)


def test_page_must_be_valid_json_array_of_objects(spark):
    # Synthetic corrupt response bodies.
    invalid_bodies = [
        "",
        "{}",
        "null",
        "[1]",
        "[{},null]",
        "[[{}]]",
        "[{},]",
        '[{"a":',
        "[{}] x",
        "[{}]]",
    ]
    nonstandard_bodies = [
        "[{}][]",
        "[{}],[]",
        "[{'a':1}]",
        '[{"a":NaN}]',
        '[{"a":01}]',
        '[{"a":"x\t,"b":3}]',
    ]
    cases = {
        "[]": 0,
        ' [{}, {"a":[{"b":"]"}]}]\n': 2,
        **dict.fromkeys([None, *invalid_bodies, *nonstandard_bodies]),
    }
    assert evaluate(spark, pages.page_size, cases) == cases
    schema = select_message_fields("vin", "velocity")
    assert (
        evaluate(
            spark, lambda b: array_size(pages.parse_page_elements(b, schema)), cases
        )
        == cases
    )
    expected_keys = {body: {0: [], 2: ["a"]}.get(size) for body, size in cases.items()}
    assert evaluate(spark, pages.page_keys, cases) == expected_keys


def test_type_mismatch_nulls_only_the_affected_field(spark):
    schema = select_message_fields("vin", "velocity", "latitude", "wipersState")
    cases = {
        '[{"wipersState":true,"latitude":1.5,"velocity":8,"vin":" V"}]': (
            " V",
            8,
            1.5,
            True,
        ),
        '[{"vin":-12,"velocity":87.0,"latitude":3,"wipersState":"true"}]': (
            "-12",
            None,
            3.0,
            None,
        ),
        '[{"vin":2.5,"velocity":"87","latitude":"1","wipersState":true}]': (
            None,
            None,
            None,
            True,
        ),
        '[{"vin":true,"velocity":{"latitude":1},"VIN":"V"}]': (None, None, None, None),
        '[{"vin":98765432109876543210}]': ("98765432109876543210", None, None, None),
        f'[{{"vin": -{"9" * 39},"velocity":8}}]': ("-" + "9" * 39, 8, None, None),
        f'[{{"vin":{"12" * 200}}}]': ("12" * 200, None, None, None),
        '[{"vin":12345678901234567891.0}]': (None, None, None, None),
        '[{"vin":12345678901234567891e0}]': (None, None, None, None),
    }

    def parse_first_message(body):
        return struct(
            *pages.extract_element_fields(
                pages.parse_page_elements(body, schema)[0], schema
            )
        )

    assert evaluate(spark, parse_first_message, cases) == cases


def test_is_injection_requires_prefilter_token_and_pattern_match(spark):
    # Synthetic SQL injection payloads.
    cases = {
        **dict.fromkeys(["x' OR '1'='1", "a;b", "'\n'", "(SELECT", "(éDROP"], True),
        **dict.fromkeys(
            ["DROP TABLE t", "M3 (LWB)", "O'Neil", "drop --", "(DROP_", None], False
        ),
    }
    assert evaluate(spark, patterns.is_injection, cases) == cases
    without_prefilter = evaluate(
        spark, lambda v: patterns.is_injection(v, prefilter=False), cases
    )
    assert without_prefilter == cases | {"DROP TABLE t": True}


def test_empty_pattern_list_flags_any_value_with_prefilter_token(spark):
    cases = {"M3 (LWB)": True, "M3": False}
    assert (
        evaluate(spark, lambda value: patterns.is_injection(value, []), cases) == cases
    )


def test_repeated_regex_group_handles_very_long_input(spark):
    cases = {"'" + "a" * 200_000 + "'": True, "'" + "a" * 200_000: False, None: None}
    assert (
        evaluate(spark, lambda v: patterns.matches_any(v, ["'(''|[^'])*'"]), cases)
        == cases
    )


@pytest.mark.parametrize(
    ("pattern", "value", "matches"),
    [
        (r"\bDROP", "éDROP", True),
        ("a$", "a\n", False),
        ("a.b", "a\rb", True),
        ("[[:digit:]]", "7", True),
        ("(?P<n>a)", "a", True),
        ("(?i)é", "É", True),
        ("a{", "a{", True),
    ],
)
def test_patterns_follow_re2_semantics(spark, pattern, value, matches):
    cases = {value: matches}
    assert evaluate(spark, lambda v: patterns.matches_any(v, [pattern]), cases) == cases


def test_inline_flag_does_not_leak_into_next_pattern(spark):
    cases = {"A": True, "b": True, "B": False}
    assert (
        evaluate(spark, lambda v: patterns.matches_any(v, ["(?i)a", "b"]), cases)
        == cases
    )


def test_patterns_match_independently(spark):
    cases = {
        "(\N{LATIN SMALL LETTER LONG S}elect": True,
        "(SELECT": True,
        "(elect": False,
    }
    for extra_regexes in ([], [r"zzz\s"], ["zzz"]):
        regexes = ["(?i)select", *extra_regexes]
        assert (
            evaluate(spark, lambda v: patterns.matches_any(v, regexes), cases) == cases
        )
    ascii_regexes = [patterns.in_any_ascii_case("select"), r"zzz\s"]
    actual = evaluate(spark, lambda v: patterns.matches_any(v, ascii_regexes), cases)
    assert [value for value in cases if actual[value]] == ["(SELECT"]


@pytest.mark.parametrize(
    "listed", [patterns.INJECTION_PATTERNS, [";+"], ["zzz", "(;)"]]
)
def test_detects_injection_in_json_string_values(spark, listed):
    cases = {
        **dict.fromkeys(['"a;b"', '[1,{"k":["\\";"]}]', '{"k":"\\u003b"}'], True),
        **dict.fromkeys(['{";":"k"}', "[]", "4.5", '["\'","\'"]', None], False),
    }
    actual = evaluate(
        spark,
        lambda v: patterns.contains_injection(extract_json_strings(v), listed),
        cases,
    )
    assert actual == cases


def test_default_patterns_do_not_use_python_udf(spark):
    assert "Python" not in get_physical_plan(
        spark.range(1).where(patterns.is_injection(col("id")))
    )


def test_malformed_pattern_is_rejected_before_any_job_runs(spark):
    with pytest.raises(ValueError, match="malformed"):
        patterns.matches_any(col("value"), ["a)(b"])
