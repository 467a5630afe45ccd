"""Tests for line parsing and validation. All malformed input here is synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewise.domain import REPORT_FIELDS
from lanewise.operators.parsing import (
    parse_invalid_lines,
    parse_invalid_or_matching,
    parse_lines,
    find_rejections,
)
from tests.support import assert_rows

FIELDS = ("time_s", "xway", "lane")

ACCEPTED = {
    "5,7,90,1,4": (5, 1, 4),
    "5,7,90,1,4,0,10,1,9": (5, 1, 4),
    "5,x, ,1,4,0,10,1": (5, 1, 4),
    "+5,7,90,-1,00000000000000000004,0": (5, -1, 4),
    "2147483647,7,90,-2147483648,4,": (2147483647, -2147483648, 4),
}
REJECTED = {
    "": (0, "empty"),
    "5,7,90,1": (4, "missing"),
    "5,7,90,1,": (4, "empty"),
    "time_s,vid,spd,xway,lane": (0, "not_integer"),
    " 5,7,90,1,4": (0, "not_integer"),
    "5,7,90,1,4 ": (4, "not_integer"),
    "5,7,90,1,4\n": (4, "not_integer"),
    "5.0,7,90,1,4": (0, "not_integer"),
    '5,7,90,"1",4': (3, "not_integer"),
    "5,7,90,+,4": (3, "not_integer"),
    "5,7,90,\u0661,4": (3, "not_integer"),
    "5;7;90;1;4": (0, "not_integer"),
    "2147483648,7,90,x,4": (0, "overflow"),
    "5,7,90,1,-" + "9" * 20_000: (4, "overflow"),
}


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_parses_valid_lines(spark):
    parsed_df = parse_lines(make_lines_df(spark, ACCEPTED), FIELDS)
    assert_rows(parsed_df, [(line, *values) for line, values in ACCEPTED.items()])


def test_rejected_lines_report_first_error(spark):
    invalid_df = parse_invalid_lines(make_lines_df(spark, ACCEPTED | REJECTED), FIELDS)
    assert_rows(
        find_rejections(invalid_df, FIELDS),
        [(line, *error) for line, error in REJECTED.items()],
    )


def reference_parse_field(line, name):
    tokens = line.split(",") + [""] * len(REPORT_FIELDS)
    token = tokens[REPORT_FIELDS.index(name)]
    is_valid = re.fullmatch("[+-]?[0-9]+", token) and -(2**31) <= int(token) < 2**31
    return int(token) if is_valid else None


field_texts = st.one_of(
    st.sampled_from("0144"),
    st.integers(-(2**32), 2**32).map(str),
    st.text("04+- .\t\n\0é", max_size=3),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(field_texts, min_size=4, max_size=7).map(",".join), min_size=40)
)
def test_fast_path_keeps_all_invalid_or_matching_lines(spark, lines):
    reference_rows = [
        (line, *(reference_parse_field(line, name) for name in FIELDS))
        for line in lines
    ]
    filtered_df = parse_invalid_or_matching(
        F.col("lane") == 4, make_lines_df(spark, lines), FIELDS
    )
    assert_rows(
        filtered_df, [row for row in reference_rows if None in row or row[-1] == 4]
    )
