import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderloom.functions import numeric, tails, text, times
from tests.support import textbook


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate(expression, data_type, inputs):
        return [
            row[0]
            for row in table(f"x {data_type}", zip(inputs)).select(expression).collect()
        ]

    return evaluate


def test_null_markers_require_exact_match(apply):
    assert set(apply(text.null_if_marker("x"), "string", text.MISSING_MARKERS)) == {
        None
    }
    non_markers = [" NA", "na", "Null", " ", "none"]
    assert apply(text.null_if_marker("x"), "string", non_markers) == non_markers


def test_strip_removes_only_unicode_whitespace(apply):
    unpadded = ["", "a", "é", "~x", "a \t b", "\U0001f600", "\u200b", "à", "\x00a\x7f"]
    padded = [
        left + value + right
        for value in unpadded
        for left in ("", *text.WHITE_SPACE)
        for right in ("", left)
    ]
    padded += [value + right for value in unpadded for right in text.WHITE_SPACE]
    assert apply(text.strip("x"), "string", [*padded, None]) == [
        *map(str.strip, padded),
        None,
    ]


def test_name_normalization_matches_in_python_and_spark(apply):
    names = {
        " Order ID ": "order_id",
        "Price (R$)": "price_r",
        "Nº do Lote, v2": "n_do_lote_v2",
        "__": "",
    }
    assert list(map(text.normalize_name, names)) == list(names.values())
    assert apply(text.normalized_name(F.col("x")), "string", names) == list(
        names.values()
    )


def test_parse_time_accepts_three_formats_and_returns_null_for_invalid_input(apply):
    timestamp = dt.datetime(2023, 10, 2, 10, 56, 33)
    valid_inputs = ["2023-10-02 10:56:33", "2023-10-02T10:56:33", "2023-10-02"]
    assert apply(times.parse_time("x"), "string", valid_inputs) == [
        timestamp,
        timestamp,
        dt.datetime(2023, 10, 2),
    ]
    invalid_inputs = [
        "2023-02-30",
        "2023-10-02 25:00:00",
        "0000-00-00 00:00:00",
        "2023",
        "12345",
        "now",
        "",
        None,
    ]
    assert set(apply(times.parse_time("x"), "string", invalid_inputs)) == {None}


def test_durations_and_calendar_labels_ignore_session_timezone_dst(table):
    dst_gap_time = dt.datetime(2023, 9, 3, 0, 30)
    timestamps_df = table(
        "a timestamp_ntz, b timestamp_ntz",
        [(dst_gap_time - dt.timedelta(1.5), dst_gap_time)],
    )
    labels = [
        label_fn(F.col("b"))
        for label_fn in (times.month_label, times.quarter_label, times.weekday_name)
    ]
    row = timestamps_df.select(
        times.days_between("a", "b"), times.days_between("b", "a"), *labels
    ).first()
    assert tuple(row) == (1.5, -1.5, "2023-09", "2023Q3", "Sunday")


def test_parse_number_accepts_only_finite_decimals(apply):
    valid_cases = {"12": 12.0, "-1.50": -1.5, "+.5": 0.5, "7.": 7.0, "1E2": 100.0}
    assert apply(numeric.parse_number(F.col("x")), "string", valid_cases) == list(
        valid_cases.values()
    )
    invalid_inputs = [
        "12 cm",
        "1,5",
        "inf",
        "NaN",
        "1e999",
        "3d",
        "0x1p3",
        ".",
        "",
        "\u0663",
    ]
    assert set(apply(numeric.parse_number(F.col("x")), "string", invalid_inputs)) == {
        None
    }


def test_parse_integer_rejects_non_integer_literals_and_overflow(apply):
    inputs = ["5", "+05", "-3", "5.0", "1e1", "3000000000"]
    assert apply(numeric.parse_integer(F.col("x"), "int"), "string", inputs) == [
        5,
        5,
        -3,
        None,
        None,
        None,
    ]


def test_round_half_even_operates_on_scaled_double(apply):
    halfway_values = [0.125, 1.015, 2.665, 2.675, None]
    assert apply(numeric.round_half_even(F.col("x"), 2), "double", halfway_values) == [
        0.12,
        1.01,
        2.66,
        2.68,
        None,
    ]


def test_clip_upper_preserves_nulls(apply):
    assert apply(
        numeric.clip_upper(F.col("x"), 60.0), "double", [10.0, 70.0, None]
    ) == [10.0, 60.0, None]


@pytest.mark.parametrize("partitions", [1, 3])
def test_money_sum_is_exact_regardless_of_partitioning(table, partitions):
    amounts_df = table("x double", zip([0.1, 0.2, 0.3, None])).repartition(partitions)
    assert amounts_df.agg(numeric.money_sum("x")).first()[0] == 0.6


def test_great_circle_distance(table):
    coordinates_df = table(
        "a double, b double, c double, d double",
        [(-23.5, -46.6) * 2, (10, 0, -10, 180), (1, 1, 1, None)],
    )
    distances = [
        row[0]
        for row in coordinates_df.select(
            numeric.great_circle_km(*map(F.col, "abcd"))
        ).collect()
    ]
    assert distances == [0.0, pytest.approx(math.pi * 6371), None]


@pytest.mark.parametrize(
    ("tail", "expected", "cases"),
    [
        (
            tails.t_tail,
            textbook.t_tail,
            [(0.0, 5.0), (-1.3, 2.5), (4.2, 1.0), (30.0, 4000.0), (2.0, 1e6)],
        ),
        (
            tails.f_tail,
            textbook.f_tail,
            [(13.0, 2.0, 6.0), (0.4, 4.0, 3000.0), (150.0, 4.0, 30000.0)],
        ),
        (
            tails.chi_square_tail,
            textbook.chi_square_tail,
            [(6.0, 2.0), (0.5, 7.0), (900.0, 7.0)],
        ),
    ],
)
def test_tail_probabilities_match_numerical_integration(table, tail, expected, cases):
    column_names = "abc"[: len(cases[0])]
    actual_df = table(
        ", ".join(f"{name} double" for name in column_names), cases
    ).select(tail(*map(F.col, column_names)))
    expected_values = [expected(*case) for case in cases]
    assert [row[0] for row in actual_df.collect()] == pytest.approx(
        expected_values, rel=1e-7, abs=0
    )


def test_tail_probability_propagates_null_and_flushes_tiny_values_to_zero(apply):
    assert apply(
        tails.chi_square_tail(F.col("x"), F.lit(2)), "double", [None, 1390.0, 0.0]
    ) == [None, 0.0, 1.0]


def test_t_critical_values(apply):
    zero_dof_value, *critical_values = apply(
        tails.t_critical(F.col("x"), 0.95), "bigint", [0, 1, 10, 10**7]
    )
    assert zero_dof_value is None
    assert critical_values == pytest.approx(
        [math.tan(0.475 * math.pi), 2.228138852, 1.959964222], rel=1e-8
    )
