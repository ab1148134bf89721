import datetime as dt

import pytest

from orderloom.operators.cleaning import (
    clean_table,
    normalize_columns,
    normalize_missing_values,
)
from orderloom.operators.profiling import (
    compute_key_coverage,
    check_key_uniqueness,
    count_missing_values,
    profile_table,
)
from tests.support.comparing import assert_same_rows


def test_deduplicates_after_null_normalization_and_before_trimming(table):
    rows = [
        (1.0, "a"),
        (1.0, "a"),
        (1.0, "a "),
        (float("nan"), "NA"),
        (None, ""),
        (2.0, " NA "),
        (3.0, " "),
    ]
    cleaned_df = clean_table(
        normalize_missing_values(table("x double, t string", rows))
    )
    assert_same_rows(
        cleaned_df, [(1.0, "a"), (1.0, "a"), (None, None), (2.0, "NA"), (3.0, "")]
    )


def test_missing_timestamp_column_is_skipped(table):
    cleaned_df = clean_table(
        table("at string", [("\t2023-10-02 ",)]), times=["at", "absent"]
    )
    assert_same_rows(cleaned_df, [(dt.datetime(2023, 10, 2),)])


def test_dedup_by_key_matches_full_row_dedup_when_key_determines_row(table):
    raw_df = table(
        "id string, t string",
        [("a", None), ("a", None), ("b", " x"), ("b", " x"), ("c", "x")],
    )
    assert_same_rows(clean_table(raw_df, key="id"), clean_table(raw_df))


def test_colliding_column_names_are_rejected(table):
    assert normalize_columns(table("`Order.Id` int, ` Price ` int", [])).columns == [
        "order_id",
        "price",
    ]
    with pytest.raises(ValueError, match="order_id"):
        normalize_columns(table("`Order Id` int, order_id int", []))


def test_profiles_treat_nulls_as_equal(table):
    keys_df = table("k string", zip(["a", "a", "a", None, None, "A"]))
    assert_same_rows(profile_table(keys_df), [(6, 1, "k", 2, 3)])
    assert_same_rows(check_key_uniqueness(keys_df, "k"), [(6, 2, 2, 3, 3)])
    assert_same_rows(count_missing_values(keys_df), [("k", 2, 100 / 3)])


def test_key_coverage_counts_each_left_row_once_and_never_matches_null_keys(table):
    left_df = table("k string", zip(["a", "a", "b", None]))
    right_df = table("j string", zip(["a", "a", "c", "c", None]))
    assert_same_rows(
        compute_key_coverage(left_df, "k", right_df, "j"), [(4, 1, 2, 1, 1)]
    )
