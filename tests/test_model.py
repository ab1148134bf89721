"""Tests for the order model, using a dataset small enough to verify by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom import OrderModel
from orderloom.model.columns import LINE_COLUMNS, MASTER_COLUMNS
from orderloom.model.features import review_label
from tests.support.comparing import assert_same_rows
from tests.support.marketplace import order, write_parquet

TABLES = {
    "orders": [
        order("full"),
        order("full"),
        order("bare", received=None),
        order("on-time", received="2023-10-20 00:00:00"),
        order("late", " delivered\xa0", received="2023-10-20 00:00:01"),
        order("shipped", "shipped", received="2023-11-01"),
        order("unknown", None),
    ],
    "customers": [
        ("customer-full", "p1", 1, "own", None),
        ("customer-late", "p1", 1, " ", "RJ"),
        ("customer-shipped", "p2", 9, None, "NA"),
    ],
    "geolocation": [
        (1, 1.0, 10.0, "b", "SP"),
        (1, 1.0, 10.0, "b", "SP"),
        (1, 3.0, float("nan"), "a", None),
    ],
    "order_items": [
        ("full", 1, "translated", "s1", None, Decimal("0.10"), Decimal("0.30")),
        ("full", 2, "nameless", "s2", None, Decimal("0.20"), None),
        ("late", 1, "absent", None, None, None, None),
        (None, 1, "translated", "s1", None, Decimal("9"), None),
    ],
    "payments": [
        ("full", 1, "credit_card", 3, Decimal("0.40")),
        ("full", 2, "voucher", 1, Decimal("0.10")),
        ("full", 3, "voucher", 1, Decimal("0.10")),
    ],
    "reviews": [
        ("r1", "full", 4, None, "no_comment", None, None),
        ("r2", "full", 5, None, " ", None, None),
    ],
    "products": [
        ("translated", "cama", "1", "1", "1", "1", "2", "3", "4"),
        ("untranslated", "Cama", "1", "1", "1", "4", "2", "3", "4"),
        ("unreadable", "cama", "1", "1", "1", "12 cm", "2", "3", "4"),
        ("nameless", None, "1", "1", "1", None, "2", "3", None),
    ],
    "sellers": [("s1", 1, None, None), ("s2", None, None, "RJ")],
    "translation": [("cama", "bed")],
}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> OrderModel:
    return OrderModel.open(
        spark, write_parquet(tmp_path_factory.mktemp("by_hand"), TABLES)
    )


@pytest.fixture(scope="module")
def master(model):
    rows = model.master().collect()
    assert len(rows) == 6
    rows_by_id = {row.order_id: row for row in rows}
    return lambda order_id, *columns: [rows_by_id[order_id][name] for name in columns]


def test_fact_tables_match_declared_schemas(model):
    assert model.master().dtypes == list(MASTER_COLUMNS.items())
    assert model.lines.dtypes == list(LINE_COLUMNS.items())


def test_child_tables_are_aggregated_without_join_fan_out(master):
    assert master(
        "full",
        "item_count",
        "unique_products",
        "payment_records",
        "payment_types_count",
    ) == [2, 2, 3, 2]
    assert master("full", "order_value", "payment_gap_value") == [0.6, 0.0]
    assert master("full", "review_score", "review_label", "review_has_comment") == [
        4.5,
        "excellent",
        1,
    ]


def test_primary_values_use_mode_and_break_ties_by_smallest_value(master):
    primary_values = master(
        "full",
        "payment_type_primary",
        "primary_product_category",
        "primary_seller_state",
    )
    assert primary_values == ["voucher", "bed", "RJ"]


def test_order_without_child_rows_distinguishes_nulls_from_zeros(master):
    assert (
        master("bare", "item_count", "payment_gap_value", "review_has_comment")
        == [None] * 3
    )
    assert master("bare", "order_value", "review_score", "review_label") == [
        0.0,
        0.0,
        "no_review",
    ]
    assert master("late", "item_count", "total_price", "avg_item_price") == [
        1,
        0.0,
        None,
    ]


def test_late_flag_requires_delivery_after_start_of_estimated_date(master):
    late_flags = [
        master(order_id, "is_late_delivery")[0]
        for order_id in ("on-time", "late", "bare", "shipped", "unknown")
    ]
    assert late_flags == [0, 1, 0, 0, 0]


def test_customer_location_falls_back_to_geo_lookup_only_when_null(master):
    location_columns = (
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "customer_city",
        "customer_state",
    )
    assert master("full", *location_columns) == [2.0, 10.0, "a", "own", "SP"]
    assert master("late", *location_columns) == [2.0, 10.0, "a", "", "RJ"]
    assert master("shipped", *location_columns) == [None] * 5


def test_delivered_orders_convert_blank_strings_to_null(model):
    expected = [("full", "own"), ("bare", None), ("on-time", None), ("late", None)]
    assert_same_rows(model.delivered("customer_city"), expected)


def test_missing_product_metadata_is_flagged_before_imputation(model):
    columns = (
        "product_category_name_clean",
        "product_weight_g",
        "product_volume_cm3",
        "product_has_missing_metadata",
    )
    expected = [
        ("bed", 1.0, 24.0, 0),
        ("Cama", 4.0, 24.0, 0),
        ("bed", 2.5, 24.0, 0),
        ("unknown", 2.5, 24.0, 1),
    ]
    assert_same_rows(model.products.select(*columns), expected)


def test_review_label_bins_include_upper_bound(table):
    labels = {
        -0.1: None,
        0.0: "no_review",
        0.1: "no_review",
        2.0: "poor",
        2.5: "neutral",
        4.0: "good",
        6.0: None,
    }
    scores_df = table("score double", zip(labels))
    assert_same_rows(scores_df.select("score", review_label("score")), labels.items())


def test_each_master_column_can_be_selected_independently(model):
    for name, data_type in MASTER_COLUMNS.items():
        assert model.master(name).dtypes[-1] == (name, data_type)


def test_subset_model_matches_filtered_full_model(spark, odd_dir):
    full_model = OrderModel.open(spark, odd_dir)
    order_filter = F.col("order_id") < "o0100"
    subset_model = full_model.narrowed_to(
        full_model.loaded("orders").filter(order_filter)
    )
    assert_same_rows(subset_model.master(), full_model.master().filter(order_filter))
