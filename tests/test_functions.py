from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.errors import InvalidRequest
from tarn.functions.identifiers import type_to_ddl
from tarn.functions.json_text import with_parsed_json
from tarn.functions.times import (
    bound_to_millis,
    truncate_to_hour,
    parse_iso_time,
    seconds_between,
    timestamp_literal,
)
from tarn.functions.values import error_signature, matches_name_pattern, whole_number
from tests.builders import frame


def evaluate(spark, column_fn, texts):
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_json_parsing_requires_single_complete_value(spark):
    # The malformed inputs are synthetic.
    cases = {
        '{"k": 1}': (1, None),
        ' {"K": 1, "inner": {"k": 2}} ': (None, (2,)),
        '{"k": "1", "inner": {"k": 2}}': (None, (2,)),
        '{"inner": [1], "k": 3}': (3, None),
        '{"k": 1.0, "inner": {"k": 99999999999999999999}}': (None, (None,)),
        '{"k": 1, "inner": {"k": 2}': None,
        '{"k": 1, "inner": {"k": tru, "j": 1}}': None,
        '{"k": 1} and more': None,
        '{"k": 1}{"k": 2}': None,
        '{"k": 1}}': None,
        '{"k": 1},': None,
        '{"k": 1},"x":2': None,
        '{"k": 1},"whole":true} junk': None,
        '{"k": 1},{"k": 2}': None,
        '{"k": 1}],"x":[2': None,
        '{"k": 1},{}]} junk': None,
        '[{"k": 1}]': None,
        "{'k': 1}": None,
        "": None,
        None: None,
    }
    input_df = frame(spark, "text string", [(text,) for text in cases])
    parsed_df = with_parsed_json(
        input_df, "read", F.col("text"), "struct<k: bigint, inner: struct<k: bigint>>"
    )
    assert {
        text: value and (value.k, value.inner) for text, value in parsed_df.collect()
    } == cases


def test_json_validation_matches_strict_parser_for_corruption_at_any_offset(spark):
    def is_json(text):
        try:
            return json.loads(text) is not None
        except ValueError:
            return False

    valid_json = '{"k":1,"inner":{"text":"a","flag":false,"none":null},"list":[{"k":2,"other":{"flag":true}}]}'
    splits = [
        (valid_json[:offset], valid_json[offset:]) for offset in range(len(valid_json))
    ]
    texts = {
        prefix + corrupted_suffix
        for prefix, suffix in splits
        for corrupted_suffix in ("", suffix[1:], valid_json, "x" + suffix, "}" + suffix)
    }
    schema = "struct<k: int, inner: struct<text: string, flag: boolean>, list: array<struct<k: int>>>"
    parsed_df = with_parsed_json(
        frame(spark, "text string", [(text,) for text in texts]),
        "read",
        F.col("text"),
        schema,
    )
    assert {text for text, value in parsed_df.collect() if value is not None} == set(
        filter(is_json, texts)
    )


def test_parse_iso_time_requires_timezone_and_valid_date(spark):
    cases = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-04-01T00:30:00.250+02:00": datetime(2025, 3, 31, 22, 30, 0, 250000),
        "2025-04-01T00:00:00.123456789-0330": datetime(2025, 4, 1, 3, 30, 0, 123456),
        "2025-04-01T00:00:00": None,
        "2025-02-30T00:00:00Z": None,
        "2025-04-01T25:00:00Z": None,
        "2025-04-01T00:00:00Z\n": None,
        "last night": None,
    }
    assert evaluate(spark, parse_iso_time, cases) == cases


def test_time_arithmetic_ignores_session_timezone_dst(spark):
    before_dst_gap = timestamp_literal(datetime(2025, 3, 9, 1, 59, 59, 500000))
    in_dst_gap = timestamp_literal(datetime(2025, 3, 9, 2, 30))
    row = (
        spark.range(1)
        .select(
            seconds_between(before_dst_gap, in_dst_gap), truncate_to_hour(in_dst_gap)
        )
        .first()
    )
    assert tuple(row) == (1800.5, datetime(2025, 3, 9, 2))


def test_date_bounds_convert_to_epoch_millis():
    assert bound_to_millis("1970-01-02") == 86_400_000
    assert bound_to_millis("1970-01-01T00:00:01.500GMT") == 1500
    assert bound_to_millis("1970-01-01T01:00:00+01:00") == 0
    with pytest.raises(InvalidRequest):
        bound_to_millis("yesterday")


def test_whole_number_parses_only_valid_integers(spark):
    cases = {
        "12": 12,
        "-3": -3,
        "007": 7,
        "1.0": None,
        " 1": None,
        "1e3": None,
        "": None,
        "9" * 20: None,
    }
    assert evaluate(spark, whole_number, cases) == cases


def test_name_patterns_match_full_names_case_insensitively(spark):
    cases = {
        "RAW_x": True,
        "rawxx": False,
        "a_raw_x": False,
        "100%": True,
        "1000": False,
        "a.c": True,
        "abc": False,
    }
    assert (
        evaluate(
            spark, lambda name: matches_name_pattern(name, "raw_*|100%|a.c"), cases
        )
        == cases
    )


def test_error_signature_masks_variable_tokens(spark):
    cases = {
        "Table 'a.b1' lost task 3.0 on node-07\n\tat Frame": "Table ? lost task #.# on node-#",
        "can't read x86_64": "can't read #_#",
        "'' größe2b": "? größ#",
        None: None,
    }
    assert evaluate(spark, error_signature, cases) == cases


def test_type_to_ddl_round_trips(spark):
    schema = StructType.fromDDL(
        "a map<string, array<struct<`odd name`: decimal(12,2), `b``c`: int>>>"
    )
    assert StructType.fromDDL(f"a {type_to_ddl(schema['a'].dataType)}") == schema
