"""Tests for feed line parsing. All input lines, including the malformed ones, are synthetic."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewtally.functions import json_values
from reviewtally.operators.documents import (
    explode_document_fields,
    documents,
    parse_lines,
)
from reviewtally.operators.salvage import recover_titles
from reviewtally.operators.tallies import COUNT_SPECS
from tests.awkward_data import MALFORMED_LINES, EDGE_CASE_LINES
from tests.support import (
    make_df_from_columns,
    make_feed_rows,
    make_table_df,
    collect_tuples,
)


def parse_json_values(spark, extractor, cases: dict) -> dict:
    """Map each JSON value in the keys of `cases` to the result of applying `extractor` to it."""
    lines_df = make_df_from_columns(
        spark, value=cases, raw_line=[f'{{"a": {value}}}' for value in cases]
    )
    return dict(
        collect_tuples(
            parse_lines(lines_df, ["a"]).select("value", extractor(F.col("doc.a")))
        )
    )


def test_only_a_single_json_object_is_a_document(spark):
    parsed_df = parse_lines(
        make_df_from_columns(spark, raw_line=MALFORMED_LINES + EDGE_CASE_LINES),
        ["reference_name"],
    )
    assert {
        line
        for line, is_document in collect_tuples(
            parsed_df.select("raw_line", "is_document")
        )
        if is_document
    } == set(EDGE_CASE_LINES)


def test_fuzzed_lines_are_documents_only_if_valid_json(spark):
    rng = random.Random(1)
    valid_lines = [
        '{"a": [1, true, "x"], "b": {"$oid": "y"}, "c": 7}',
        '{"b":[[1],{"z":2}],"a":"s\\"t"}',
    ]

    def corrupt(line: str) -> str:
        index = rng.randrange(len(line))
        return (
            line[:index]
            + rng.choice(["", *'{}[]:,"\\ 0.\t'])
            + line[index + rng.randrange(2) :]
        )

    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    raw_lines = {
        corrupt(line)
        for _ in range(3_000)
        for line in (rng.choice(valid_lines), corrupt(rng.choice(valid_lines)))
    }
    # Corruption can produce an unquoted field name, which is allowed in a feed but rejected by the standard library.
    raw_lines = sorted(
        line for line in raw_lines if not re.search(r"[{,]\s*[\w$]+\s*:", line)
    )
    lines_df = make_df_from_columns(spark, raw_line=raw_lines)
    expected = {(line,) for line in raw_lines if is_json_object(line)}
    assert (
        set(collect_tuples(documents(lines_df, ["a", "b"]).select("raw_line")))
        == expected
    )
    assert (
        set(collect_tuples(explode_document_fields(lines_df).select("raw_line")))
        == expected
    )


def test_comment_keys_preserve_number_formatting(spark):
    cases = {
        "7": "7",
        '"7"': "7",
        '{"$numberLong": "7"}': "7",
        '{"$numberLong": "1", "$numberLong": "7"}': "7",
        "{$oid: 'a\"b'}": 'a"b',
        '{"$oid": ""}': "",
        "7.0": "7.0",
        "7.00": "7.00",
        "1e400": "1e400",
        "-0": "-0",
        '" 007"': " 007",
        "null": "null",
        "false": "false",
        "[1, 2]": "[1,2]",
        "[7.0]": "[7.0]",
        "[7.00, 1e3, [ ], {}, 'a b']": "[7.00,1e3,[],{},'a b']",
        '{"a": 1e3}': '{"a":1e3}',
        '{"$numberLong": 7.00}': "7.00",
        "{$numberLong: 1e400}": "1e400",
        '{"$oid": "a", "more": 1}': '{"$oid":"a","more":1}',
        '"{\\"$oid\\":\\"a\\"}"': '{"$oid":"a"}',
    }
    assert parse_json_values(spark, json_values.key_of, cases) == cases


def test_strings_are_distinguished_from_other_types_with_the_same_text(spark):
    cases = {
        "7": None,
        '"7"': "7",
        '"\\u0037"': "7",
        "true": None,
        "'true'": "true",
        "{}": None,
        '"{}"': "{}",
    }
    assert parse_json_values(spark, json_values.string_of, cases) == cases


def test_int_must_be_plain_and_fit_32_bits(spark):
    cases = {
        "-2147483648": -(2**31),
        "2147483648": None,
        '"5"': None,
        "5.0": None,
        '{"$numberLong": "5"}': None,
    }
    assert parse_json_values(spark, json_values.int_of, cases) == cases


def test_long_accepts_extended_json_integers_and_digit_strings(spark):
    cases = {
        '{"$numberLong": "-9223372036854775808"}': -(2**63),
        "9223372036854775808": None,
        '"007"': 7,
        '"+7"': None,
        '"7\\n"': None,
        '"７"': None,
        "7e0": None,
    }
    assert parse_json_values(spark, json_values.long_of, cases) == cases


def test_price_rounds_half_away_from_zero_and_is_null_on_overflow(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        '{"$numberDecimal": "-2.675"}': Decimal("-2.68"),
        "1e-999999999": Decimal("0.00"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1e999999999": None,
        '{"$numberDecimal": "NaN"}': None,
        '"12"': None,
    }
    assert parse_json_values(spark, json_values.price_of, cases) == cases


def test_date_requires_in_range_integer_epoch_millis(spark):
    cases = {
        '{"$date": -1}': datetime(1969, 12, 31, 23, 59, 59, 999_000),
        '{"$date": 9223372036854775807}': None,
        '{"$date": 1.0}': None,
        '{"$date": "1"}': None,
        "1": None,
    }
    assert parse_json_values(spark, json_values.timestamp_of, cases) == cases


def test_each_count_spec_rejects_only_lines_it_cannot_count(spark):
    cases = {
        "[]": ("malformed", "malformed", "malformed"),
        '{"reference_name": 7}': ("not_a_string", "not_a_string", None),
        '{"Reference_Name": "hp"}': (None, "null_title", None),
        '{"reference_name": "", "time_stamp": "x", "comment_id": []}': (
            None,
            None,
            None,
        ),
    }
    lines_df = make_table_df(
        spark, "feed_lines", make_feed_rows((0, line) for line in cases)
    )
    reasons = [
        dict(collect_tuples(spec.check(lines_df).select("raw_line", "reason")))
        for spec in COUNT_SPECS
    ]
    assert {
        line: tuple(reason_by_line[line] for reason_by_line in reasons)
        for line in cases
    } == cases


def test_very_long_line_is_fully_parsed(spark):
    line = json.dumps(
        {"body": 'a "quoted": 1, \\' * 100_000, "tags": list(range(50_000)), "a": "7"}
    )
    parsed_df = parse_lines(
        make_df_from_columns(spark, raw_line=[line, line[:-9]]), ["a"]
    )
    assert collect_tuples(
        parsed_df.select("is_document", json_values.string_of(F.col("doc.a")))
    ) == [(True, "7"), (False, None)]


def test_parses_huge_numbers_and_deep_nesting(spark):
    digits = "7" * 1_200
    long_number_line = f'{{"b": {digits}, "a": "x"}}'
    nested_line = f'{{"b": {"[" * 1_100}{"]" * 1_100}, "a": "x"}}'
    parsed_df = parse_lines(
        make_df_from_columns(spark, raw_line=[long_number_line, nested_line]), ["a"]
    )
    assert (
        collect_tuples(parsed_df.select(json_values.string_of(F.col("doc.a"))))
        == [("x",)] * 2
    )
    assert parse_json_values(spark, json_values.key_of, {digits: None}) == {
        digits: digits
    }
    fields_df = explode_document_fields(
        make_df_from_columns(spark, raw_line=[long_number_line])
    )
    assert ("b", "integer") in collect_tuples(
        fields_df.select("field_name", json_values.get_json_type(F.col("field")))
    )


def collect_recovered_titles(spark, raw_lines) -> dict[str, list[str]]:
    raw_lines = list(raw_lines)
    titles_by_line = {line: [] for line in raw_lines}
    titles_df = recover_titles(
        make_table_df(
            spark, "feed_lines", make_feed_rows((0, line) for line in raw_lines)
        )
    )
    for line_id, title in sorted(
        collect_tuples(titles_df.select("line_id", "reference_name"))
    ):
        titles_by_line[raw_lines[line_id]].append(title)
    return titles_by_line


def test_truncated_line_yields_its_last_title_only_if_complete(spark):
    prefix = '{"x": {"reference_name": "inner"}, "reference_name": "a\\"\\u00e9"'
    second_key = " reference_name : "
    middle = r""", n: [-1.5e+3, true, null, {'k\\': 'v\u0041'}, [], false], "o": {},"""
    line = f"{prefix}{middle}{second_key}'b', z: 1}}"
    second_title_start = len(prefix + middle + second_key) + 1

    def get_expected_titles(length: int) -> list[str]:
        return (
            ['a"é']
            if len(prefix) <= length < second_title_start
            else ["b"] if length >= second_title_start + 2 else []
        )

    cases = {line[:length]: get_expected_titles(length) for length in range(len(line))}
    assert collect_recovered_titles(spark, cases) == cases


def test_recovers_titles_only_from_complete_arrays_and_truncated_objects(spark):
    prefix = '{"reference_name": "a"'
    cases = {
        f"[{prefix}}}, 7, {json.dumps(prefix + '}')}, [{prefix}}}], {{reference_name: 'b'}}, {{}}]": [
            "a",
            "b",
        ],
        **dict.fromkeys(
            [
                f"[{prefix}}}",
                f"[{prefix}}}] x",
                f"[{prefix}}}],[]",
                "[]",
                '[{"reference_name": 7}]',
            ],
            [],
        ),
        **dict.fromkeys(
            [
                prefix + suffix
                for suffix in (
                    "}",
                    "} {",
                    ":",
                    " x",
                    ", b: tx",
                    ", b: 01",
                    ", b: [}",
                    ",,",
                )
            ],
            [],
        ),
        **dict.fromkeys(
            [prefix + ', b: "\\x', "x" + prefix, '{"reference_name": 7', "{:"], []
        ),
    }
    assert collect_recovered_titles(spark, cases) == cases


_EDGE_CASE_TEXT = st.text("\"'\\:,{}[] 70-.eE$联", max_size=6) | st.sampled_from(
    ["true", "null", "7", "{}", '{"a":1}']
)
_JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | _EDGE_CASE_TEXT
)
_JSON_VALUES = (
    _JSON_SCALARS
    | st.lists(_JSON_SCALARS, max_size=2)
    | st.dictionaries(st.sampled_from("ab"), _JSON_SCALARS)
)
_JSON_MEMBERS = st.lists(st.tuples(st.sampled_from("abA"), _JSON_VALUES), max_size=4)
_JSON_KIND_BY_TYPE = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
}


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(_JSON_MEMBERS, min_size=25, max_size=40))
def test_parsing_matches_standard_library(spark, objects):
    raw_lines = [
        "{"
        + ", ".join(f'"{name}": {json.dumps(value)}' for name, value in members)
        + "}"
        for members in objects
    ]
    lines_df = make_df_from_columns(spark, raw_line=raw_lines)
    field = F.col("doc.a")
    parsed_df = parse_lines(lines_df, ["a", "b"]).select(
        "raw_line", json_values.string_of(field), json_values.key_of(field)
    )
    for line, string, key in collect_tuples(parsed_df):
        value = json.loads(line).get("a")
        assert string == (value if isinstance(value, str) else None)
        assert (key if isinstance(value, str) else json.loads(key)) == value

    field_types_df = explode_document_fields(lines_df).select(
        "raw_line", "field_name", json_values.get_json_type(F.col("field"))
    )
    assert set(collect_tuples(field_types_df)) == {
        (line, name, _JSON_KIND_BY_TYPE.get(type(value), "object"))
        for line in raw_lines
        for name, value in json.loads(line).items()
    }
