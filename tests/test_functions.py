"""Tests for column expressions, checked against Python's built-in parsing and formatting."""

import math
import random
import struct
from datetime import date

import pytest

from stakemap.functions import places, values
from stakemap.operators.cleaning import replace_null_markers, coerce_numbers
from tests.support import make_timestamp, column, make_table


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, data_type="string"):
        df = make_table(spark, f"x {data_type}", [(value,) for value in inputs])
        return column(df.select(expression.alias("y")), "y")

    return evaluate_expression


def test_null_markers_require_exact_match(evaluate):
    non_markers = ["na", " NA", "NA ", "Null", " ", "0"]
    inputs = [*values.NULL_MARKERS, None, *non_markers]
    assert evaluate(values.marker_to_null("x"), inputs) == [None] * 20 + non_markers


def test_null_markers_are_configurable(spark):
    df = make_table(spark, "symbol string", [("NA",), ("it's\\",), ("",)])
    assert column(replace_null_markers(df, ["", "it's\\"]), "symbol") == [
        "NA",
        None,
        None,
    ]
    assert column(replace_null_markers(df, []), "symbol") == ["NA", "it's\\", ""]


def test_to_number_parses_valid_numbers(evaluate):
    inputs = [
        "12",
        "12.",
        ".5",
        "1E+3",
        " 10 ",
        "\t-1e-2\r\n",
        "+7",
        "InF",
        "-infinity",
        "1e999",
    ]
    assert evaluate(values.to_number("x"), inputs) == [
        float(number) for number in inputs
    ]


def test_to_number_returns_null_for_invalid_numbers(evaluate):
    inputs = [
        "1,000",
        "5%",
        "1d",
        "1f",
        "1_000",
        "0x1p3",
        "NaN",
        "+nan",
        ".",
        "1e",
        "1 2",
    ]
    inputs += ["１", " ", "1\xa0", "\x001", None]
    assert set(evaluate(values.to_number("x"), inputs)) == {None}


def test_numeric_measures_are_cast_to_double(spark):
    df = make_table(spark, "Marketcap bigint, Weight double", [(10, math.nan)])
    assert tuple(coerce_numbers(df).first()) == (10.0, None)


def test_location_labels_keep_separators_for_null_fields(spark):
    locations = [
        ("Dublin", None, "Ireland"),
        (None, None, None),
        ("\u3000\tA", " B ", "C\xa0"),
    ]
    df = make_table(spark, "city string, state string, country string", locations)
    assert df.select(
        places.location_label(), places.location_lookup_key()
    ).collect() == [
        ("Dublin, , Ireland", "Dublin, , Ireland"),
        (", , ", ", ,"),
        ("\u3000\tA,  B , C\xa0", "A,  B , C"),
    ]


def test_converts_timestamps_to_utc_dates(evaluate):
    timestamps = [
        make_timestamp(1),
        make_timestamp(1, 23.999),
        make_timestamp(1, -0.001),
        make_timestamp(-20000, 12),
    ]
    assert evaluate(values.to_utc_date("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert timestamps[-1].date() < date(1970, 1, 1)


def _generate_edge_case_doubles() -> list[float]:
    rng = random.Random(1)
    rounding_ties = [
        float(f"{rng.randrange(10 ** rng.randint(0, 17))}5e-3") for _ in range(1500)
    ]
    rounding_ties += [
        float(f"{rng.randint(100, 999)}5e{rng.randint(-30, 30)}") for _ in range(1500)
    ]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in rounding_ties[::10]
        for direction in (0, math.inf)
    ]
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(100)]
    edge_cases = [
        0.0,
        0.005,
        0.125,
        2.675,
        9.995,
        1e-5,
        1e12,
        1e15 + 0.125,
        1e16,
        1e18,
        2.0**63,
        1e23,
    ]
    samples = [
        *rounding_ties,
        *near_ties,
        *random_doubles,
        *edge_cases,
        9.995e9,
        1.005e-300,
        1.797e308,
        math.inf,
    ]
    return [
        sample * rng.choice([1, -1]) for sample in samples if not math.isnan(sample)
    ] + [-0.0, -0.001]
