"""Test column expressions against the Python standard library, using edge cases and generated input."""

import calendar
import datetime
import json
import math
import uuid
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factloom.functions import datetimes
from factloom.functions.ids import canonical_id, generate_uuid
from factloom.functions.json_text import extract_json_content, infer_json_kind
from factloom.functions.values import to_record_value, build_record_value
from factloom.schema import ENTITY
from factloom.session import session_settings
from tests.building import make_df, value

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
json_tokens = st.sampled_from([*'[]{}",:-.e 1\\', "0", '"a"', "true", "null"])


def evaluate_expression(spark, expression, inputs, input_type="string") -> list:
    df = make_df(spark, f"cell {input_type}", [(cell,) for cell in inputs])
    return df.select(expression(F.col("cell"))).toArrow().column(0).to_pylist()


@few_examples
@given(st.lists(st.uuids(), min_size=10, max_size=20))
def test_canonical_id_normalizes_all_supported_uuid_formats(spark, ids):
    expected_by_input = {
        text: str(uid)
        for uid in ids
        for text in (
            str(uid),
            uid.hex,
            uid.urn,
            f"{{{uid}}}".upper(),
            "-".join(uid.hex),
            f"{{uuid:{uid.hex}}}}}",
        )
    }
    assert evaluate_expression(spark, canonical_id, expected_by_input) == list(
        expected_by_input.values()
    )


def test_canonical_id_returns_null_for_malformed_ids(spark):
    valid = str(uuid.UUID(int=10**30))
    malformed = [
        None,
        "",
        valid[1:],
        valid + "0",
        "g" + valid[1:],
        " " + valid,
        valid + "\n",
        "URN:UUID:" + valid,
        "０" + valid[1:],
    ]
    assert evaluate_expression(spark, canonical_id, malformed) == [None] * len(
        malformed
    )


@few_examples
@given(st.lists(st.text(), min_size=30, max_size=60))
def test_generate_uuid_matches_uuid5(spark, names):
    expected = [str(uuid.uuid5(uuid.NAMESPACE_OID, f"entity:{name}")) for name in names]
    assert evaluate_expression(
        spark, lambda name: generate_uuid(ENTITY, name), [*names, None]
    ) == [*expected, None]


def test_is_well_formed_checks_datetime_format_only(spark):
    valid = ["2024", "2024-03", "2024-13-45", "2024-03-15 09:30", "0000-00-00 99:99:99"]
    malformed = ["", "24", "2024-3", "20240315", "2024\n", "２０２４"]
    malformed += ["2024-03-15 09", "2024-03-15T09:30", "2024-03-15 09:30:45.1"]
    assert evaluate_expression(spark, datetimes.is_well_formed, valid + malformed) == [
        True
    ] * len(valid) + [False] * len(malformed)


def test_calendar_validation_and_period_bounds(spark):
    years = (0, 1, 1582, 1900, 2000, 2023, 9999)
    days = [
        f"{year:04d}-{month:02d}-{day:02d}"
        for year in years
        for month in range(14)
        for day in (0, 10, 29, 31)
    ]
    times = [*days, *{day[:7] for day in days}, *{day[:4] for day in days}]
    times += [
        f"2024-03-10 {time_of_day}"
        for time_of_day in ("02:30", "23:59:59", "24:00", "10:60", "10:00:60", "10")
    ]

    def reference_bounds(text: str) -> dict | None:
        formats = {
            4: "%Y",
            7: "%Y-%m",
            10: "%Y-%m-%d",
            16: "%Y-%m-%d %H:%M",
            19: "%Y-%m-%d %H:%M:%S",
        }
        try:
            start = datetime.datetime.strptime(text, formats[len(text)])
        except (ValueError, KeyError):
            return None
        month = start.month if len(text) > 4 else 12
        day = start.day if len(text) > 7 else calendar.monthrange(start.year, month)[1]
        hour_minute = (start.hour, start.minute) if len(text) > 10 else (23, 59)
        end = datetime.datetime(
            start.year, month, day, *hour_minute, start.second if len(text) > 16 else 59
        )
        return {"first": str(start), "last": str(end)}

    def build_bounds_expr(col):
        bounds = F.struct(
            datetimes.first_second(col).alias("first"),
            datetimes.last_second(col).alias("last"),
        )
        return F.when(datetimes.is_real(col), bounds)

    assert evaluate_expression(spark, build_bounds_expr, times) == [
        reference_bounds(text) for text in times
    ]


def test_timestamp_ntz_formatting_ignores_dst(spark):
    dst_gap_time = datetime.datetime(2024, 3, 10, 2, 30, 5, 999_999)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = evaluate_expression(
            spark,
            lambda col: datetimes.format_datetime(col, "second"),
            [dst_gap_time],
            "timestamp_ntz",
        )
    assert actual == ["2024-03-10 02:30:05"]


def reference_json_value(text: str | None) -> dict | None:
    try:
        parsed = json.loads("null" if text is None else text, parse_constant=int)
    except ValueError:
        return value(text, "not_json")
    if isinstance(parsed, (list, dict)):
        return value(text, type(parsed).__name__)
    return value(
        float(parsed)
        if type(parsed) is int and not -(2**63) <= parsed < 2**63
        else parsed
    )


def json_value(text):
    return build_record_value(
        infer_json_kind(text), extract_json_content(text, infer_json_kind(text))
    )


def test_json_values_are_parsed_strictly(spark):
    # The malformed inputs are synthetic test data.
    texts = [
        *[
            None,
            "",
            " ",
            "null",
            " null\n",
            "1",
            " 42 ",
            "-0",
            "01",
            "1.",
            ".5",
            "+1",
            "1e2",
            "1.0",
            "1e999",
            "12,5",
        ],
        *[
            "9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808",
            "NaN",
            "Infinity",
            "1\x0b",
            "1 2",
        ],
        *[
            "true",
            "True",
            "true x",
            '"17"',
            '""',
            '"a" x',
            '"open',
            "'a'",
            '"a\tb"',
            r'"é😀\n\/"',
            r'"\x"',
        ],
        *[
            "[]",
            " [1, 2] ",
            "[1,]",
            "[1] x",
            "[1]]",
            "[1][2]",
            "[1],[2]",
            "[NaN]",
            "['a']",
            '["\t"]',
            "[01]",
            "[1",
        ],
        *[
            '[{"a":1,"a":2}]',
            "{}",
            '{"a":1}',
            '{"a":1} x',
            "{a:1}",
            '"' + "x\\n" * 50_000 + '"',
        ],
    ]
    assert evaluate_expression(spark, json_value, texts) == [
        reference_json_value(text) for text in texts
    ]


@few_examples
@given(st.lists(st.lists(json_tokens, max_size=7), min_size=200, max_size=300))
def test_json_parsing_matches_python_on_random_token_sequences(spark, token_sequences):
    texts = ["".join(tokens) for tokens in token_sequences]
    assert evaluate_expression(spark, json_value, texts) == [
        reference_json_value(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("cell_type", "cells", "expected"),
    [
        (
            "double",
            [0.0, math.inf, math.nan, None],
            [value(0.0), value(math.inf), None, None],
        ),
        ("bigint", [2**53 + 1], [value(2**53 + 1)]),
        ("tinyint", [0], [value(0)]),
        ("string", ["", "NaN"], [value(""), value("NaN")]),
        ("boolean", [False], [value(False)]),
        ("binary", [b""], [value(b"")]),
        (
            "array<string>",
            [[], ["é", None], None],
            [value("[]", "list"), value('["é",null]', "list"), None],
        ),
        ("decimal(3,1)", [Decimal("1.5")], [value("1.5", "decimal")]),
        ("date", [datetime.date(2024, 3, 1)], [value("2024-03-01", "date")]),
        ("struct<low:int>", [{"low": 1}], [value('{"low":1}', "dict")]),
    ],
)
def test_to_record_value_tags_values_by_data_type(spark, cell_type, cells, expected):
    data_type = make_df(spark, f"cell {cell_type}", []).schema["cell"].dataType
    assert (
        evaluate_expression(
            spark, lambda col: to_record_value(col, data_type), cells, cell_type
        )
        == expected
    )


def test_to_record_value_supports_mixed_type_variant_column(spark):
    texts = ["1", "1.5", '"1"', "true", '[1,"a"]', '{"a":1}', "null", None]
    variant_type = spark.sql("SELECT parse_json('1')").schema[0].dataType
    actual = evaluate_expression(
        spark, lambda text: to_record_value(F.parse_json(text), variant_type), texts
    )
    assert actual == [reference_json_value(text) for text in texts]
