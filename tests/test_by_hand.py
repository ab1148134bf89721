"""Check reports against hand-computed results on small synthetic datasets, without using the reference SQL."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from orderloom import OrderModel
from orderloom.jobs import release
from orderloom.plans import (
    exploration,
    fulfilment,
    kpis,
    marts,
    promises,
    quality,
    tables,
)
from orderloom.sources.csv_input import scan_csv
from tests.support.comparing import assert_same_rows, to_tuples
from tests.support.marketplace import order, write_parquet

KM_PER_DEGREE = 6371 * math.pi / 180


def day(day_number: int) -> dt.date:
    """Convert a day number to a date, where day 1 is 2024-01-01."""
    return dt.date(2023, 12, 31) + dt.timedelta(day_number)


def make_dated_order(order_id: str, status: str, *days: int | None) -> tuple:
    return (
        order_id,
        f"customer-{order_id}",
        status,
        *[day_number and str(day(day_number)) for day_number in days],
    )


def make_order_item(
    order_id: str,
    item_id: int,
    product_id: str,
    seller_id: str,
    price: int,
    freight: int = 0,
) -> tuple:
    return (
        order_id,
        item_id,
        product_id,
        seller_id,
        str(day(10)),
        Decimal(price),
        Decimal(freight),
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write four delivered orders, one open and one canceled. The SP and RJ zip prefixes are one degree apart.

    order  customer  state  purchased  days  late  value  score  paid     main category
    a      ann       SP     day 1      4     no    100    5      100.00   toys (books are 60 of the value)
    b      bob       SP     day 28     10    yes   50     1      50.01    books
    c      ann       SP     day 29     2     no    30     -      29.99    toys
    d      ann       RJ     day 35     6     no    20     4      -        toys
    """
    customer_by_order = {
        "a": "ann",
        "b": "bob",
        "c": "ann",
        "d": "ann",
        "e": "eve",
        "f": "fay",
    }
    raw_tables = {
        "orders": [
            make_dated_order("a", "delivered", 1, 2, 3, 5, 9),
            make_dated_order("b", "delivered", 28, 28, 35, 38, 36),
            make_dated_order("c", "delivered", 29, 29, 30, 31, 31),
            make_dated_order("d", "delivered", 35, 34, 42, 41, 45),
            make_dated_order("e", "shipped", 35, 36, 38, None, 39),
            make_dated_order("f", "canceled", 40, None, None, 41, 50),
        ],
        "customers": [
            (
                f"customer-{order_id}",
                customer,
                1 + (order_id == "d"),
                "town",
                None if order_id == "d" else "SP",
            )
            for order_id, customer in customer_by_order.items()
        ],
        "geolocation": [(1, 0.0, 0.0, "town", "SP"), (2, 0.0, 1.0, "town", "RJ")],
        "sellers": [("s1", 1, "town", "SP"), ("s2", 1, "town", "SP")],
        "products": [("toy", "toys", *["1"] * 7), ("book", "books", *["1"] * 7)],
        "order_items": [
            *[
                make_order_item("a", 1, "toy", "s1", 15, 5),
                make_order_item("a", 2, "toy", "s1", 20),
                make_order_item("a", 3, "book", "s2", 60),
            ],
            *[
                make_order_item("b", 1, "book", "s2", 50),
                make_order_item("c", 1, "toy", "s1", 30),
                make_order_item("d", 1, "toy", "s1", 20),
            ],
            make_order_item("e", 1, "toy", "s1", 7),
        ],
        "payments": [
            ("a", 1, "credit_card", 4, Decimal(100)),
            ("b", 1, "credit_card", 1, Decimal("50.01")),
            ("c", 1, "boleto", 1, Decimal("29.99")),
            ("e", 1, "boleto", 1, Decimal(7)),
            ("f", 1, "barter", 1, Decimal(9)),
        ],
        "reviews": [
            (f"review-{order_id}", order_id, score, None, None, None, None)
            for order_id, score in zip("abd", (5, 1, 4))
        ],
    }
    return write_parquet(tmp_path_factory.mktemp("shop"), raw_tables)


# Each case is (report, columns to select, expected rows). An empty string selects all columns.
HAND_COMPUTED_CASES = [
    (
        kpis.kpi_monthly,
        "",
        [
            ("2024-01", 180.0, 3, 60.0, 0.3333, 2.0, 5.3333),
            ("2024-02", 20.0, 1, 20.0, 0.0, 4.0, 6.0),
        ],
    ),
    (
        kpis.kpi_by_category,
        "",
        [
            ("toys", 150.0, 3, 50.0, 3.0, 0.0, 4.0),
            ("books", 50.0, 1, 50.0, 1.0, 1.0, 10.0),
        ],
    ),
    (
        kpis.kpi_by_state,
        "",
        [
            ("SP", 3, 180.0, 60.0, 2.0, 0.3333, 5.3333),
            ("RJ", 1, 20.0, 20.0, 4.0, 0.0, 6.0),
        ],
    ),
    (
        kpis.kpi_by_payment_type,
        "",
        [
            ("credit_card", 2, 150.0, 75.0, 2.5, 66.67, 83.33),
            ("boleto", 1, 30.0, 30.0, 1.0, 33.33, 16.67),
        ],
    ),
    (
        kpis.dashboard_dataset,
        "order_id month_avg_order_value month_late_delivery_rate month_avg_review_score month_avg_delivery_days",
        [
            *[(order_id, 60.0, 0.3333, 2.0, 5.3333) for order_id in "abc"],
            *[(order_id, 20.0, 0.0, 4.0, 6.0) for order_id in "def"],
        ],
    ),
    (exploration.payment_summary, "", [("credit_card", 2, 75.0), ("boleto", 1, 30.0)]),
    (exploration.top_states_by_orders, "", [(1, "SP", 3, 75.0), (2, "RJ", 1, 25.0)]),
    (
        marts.category_item_sales,
        "",
        [("toys", 4, 3, 90.0, 150.0, 60.0), ("books", 2, 2, 110.0, 50.0, -60.0)],
    ),
    (
        marts.seller_scorecard,
        "",
        [
            ("s1", "SP", 4, 90.0, 2, 3, 0.0, 3.0, 10 / 3),
            ("s2", "SP", 2, 110.0, 1, 2, 0.5, 3.0, 4.0),
        ],
    ),
    (
        marts.shipping_lane_performance,
        "",
        [("SP", "SP", 4, 0.0, 4.0, 0.25), ("SP", "RJ", 1, KM_PER_DEGREE, 6.0, 0.0)],
    ),
    (
        marts.customer_value_profile,
        "",
        [
            ("ann", 3, 0, 150.0, day(1), day(35), 0, 0),
            ("bob", 1, 1, 50.0, day(28), day(28), 7, 1),
        ],
    ),
    (
        marts.cohort_retention,
        "",
        [("2024-01", "2024-01", 2, 180.0, 1.0), ("2024-01", "2024-02", 1, 20.0, 0.5)],
    ),
    (
        marts.daily_state_trend,
        "",
        [
            ("SP", day(1), 1, 100.0, 1, 100.0, 0.0),
            ("SP", day(28), 1, 50.0, 2, 150.0, 0.5),
            ("SP", day(29), 1, 30.0, 2, 80.0, 0.5),
            ("RJ", day(35), 1, 20.0, 1, 20.0, 0.0),
        ],
    ),
    (
        marts.nearest_seller_coverage,
        "",
        [(1, 3, 16 / 3, "s1", 0.0, 2), (2, 1, 6.0, "s1", KM_PER_DEGREE, 0)],
    ),
    (
        marts.products_bought_together,
        "",
        [("toy", "book", 1, 1, 1 / 3, 2 / 3), ("book", "toy", 1, 1, 1 / 2, 2 / 3)],
    ),
    (
        promises.review_score_by_delay,
        "",
        [(-4, 2, 2, 4.5, 0.0), (0, 1, 0, None, None), (2, 1, 1, 1.0, 1.0)],
    ),
    (
        promises.delivery_promise_by_state,
        "",
        [("SP", 3, 0.0, 2.0, 2), ("RJ", 1, -4.0, -4.0, -4)],
    ),
    (
        promises.delivery_time_survival,
        "",
        [
            (2, 5, 1, 0.2),
            (4, 4, 1, 0.4),
            (5, 3, 0, 0.4),
            (6, 2, 1, 0.7),
            (10, 1, 1, 1.0),
        ],
    ),
    (fulfilment.late_delivery_causes, "", [("b", "SP", "SP", 2.0, "handover", 6.0)]),
    (
        quality.payment_reconciliation,
        "order_id payment_gap_value finding",
        [
            ("b", 0.01, "overpaid"),
            ("c", -0.01, "underpaid"),
            ("d", None, "no_payment"),
            ("f", 9.0, "no_items"),
        ],
    ),
    (
        quality.lifecycle_violations,
        "order_id violation",
        [
            ("d", "approved_before_purchase"),
            ("d", "received_before_carrier"),
            ("f", "receipt_without_delivered"),
        ],
    ),
    (
        tables.table_manifest,
        "table_name row_count column_count",
        [
            *[
                ("geo_lookup", 2, 5),
                ("customers_clean", 6, 9),
                ("sellers_clean", 2, 8),
                ("products_clean", 2, 13),
            ],
            *[
                ("reviews_clean", 3, 8),
                ("order_items_enriched", 7, 26),
                ("order_items_rollup", 5, 11),
            ],
            *[
                ("payments_rollup", 5, 6),
                ("reviews_rollup", 3, 5),
                ("order_master", 6, 50),
            ],
        ],
    ),
]


@pytest.mark.parametrize(
    ("report", "columns", "rows"),
    HAND_COMPUTED_CASES,
    ids=[case[0].__name__ for case in HAND_COMPUTED_CASES],
)
def test_report_matches_hand_computed_rows(spark, shop, report, columns, rows):
    assert_same_rows(report(spark, shop).select(columns.split() or "*"), rows)


def test_headline_metrics(spark, shop):
    (row,) = to_tuples(exploration.exploration_headlines(spark, shop))
    assert row[:7] == (4, day(1), day(35), "2024-01", 3, 40.0, 50.0)


def test_cube_counts_distinct_customers_per_cell(spark, shop):
    cube_df = kpis.kpi_drilldown_cube(spark, shop).filter(
        "grain IN ('total', 'state+product_category')"
    )
    expected = [
        (None, None, 4, 2, 200.0, 50.0, 0.25, 2.5, 5.5),
        ("SP", "toys", 2, 1, 130.0, 65.0, 0.0, 2.5, 3.0),
        ("SP", "books", 1, 1, 50.0, 50.0, 1.0, 1.0, 10.0),
        ("RJ", "toys", 1, 1, 20.0, 20.0, 0.0, 4.0, 6.0),
    ]
    assert_same_rows(cube_df.drop("grain", "month"), expected)


def test_backlog_tracks_orders_by_fulfilment_stage(spark, shop):
    backlog_df = fulfilment.open_order_backlog(spark, shop).filter(
        f"customer_state = 'SP' AND backlog_date >= '{day(34)}'"
    )
    expected = [
        (day(34), "with_seller", 1, 0, 50.0),
        *[
            (day(day_number), "in_transit", 1, int(day_number >= 36), 50.0)
            for day_number in (35, 36, 37)
        ],
        (day(35), "awaiting_approval", 1, 0, 7.0),
        *[(day(day_number), "with_seller", 1, 0, 7.0) for day_number in (36, 37)],
        *[
            (day(day_number), "in_transit", 1, int(day_number >= 39), 7.0)
            for day_number in (38, 39, 40)
        ],
    ]
    assert_same_rows(backlog_df.drop("customer_state"), expected)


def test_quality_gate_quarantines_with_reasons_and_supports_reruns(
    spark, shop, tmp_path
):
    release.master_quality_gate(spark, shop, str(tmp_path))
    outcomes_df = release.release_export(spark, str(tmp_path)).drop("order_value")
    released_rows = [(order_id, "released", None) for order_id in "abcde"]
    assert_same_rows(
        outcomes_df, [*released_rows, ("f", "quarantined", "payment_type_primary")]
    )
    failure_counts = dict(
        scan_csv(spark, str(tmp_path / release.FAILURES_EXPORT)).collect()
    )
    assert failure_counts == dict.fromkeys(release.build_validation_rules(), 0) | {
        "payment_type_primary": 1
    }


def test_clean_table_samples_show_the_first_rows_of_each_table(
    spark, odd_dir, empty_dir
):
    expected = []
    clean_table_names = ("customers_clean", "sellers_clean", "products_clean")
    for name in (
        *clean_table_names,
        "order_items_rollup",
        "payments_rollup",
        "reviews_rollup",
    ):
        df = getattr(tables, name)(spark, odd_dir)
        rows = sorted(to_tuples(df), key=lambda row: row[0])
        for position, row in enumerate(rows[:3], 1):
            for column, value in zip(df.columns, row, strict=True):
                value = float(value) if isinstance(value, int) else value
                typed_values = [
                    value if isinstance(value, dtype) else None
                    for dtype in (str, float, dt.datetime)
                ]
                expected.append(
                    (name, position, row[0], column, *typed_values, len(rows), len(row))
                )
    assert_same_rows(tables.clean_table_samples(spark, odd_dir), expected)
    assert tables.clean_table_samples(spark, empty_dir).isEmpty()


def test_seller_state_kpis_require_at_least_100_orders(spark, tmp_path):
    order_ids = [
        f"{state}{i}"
        for state, count in (("SP", 100), ("RJ", 99))
        for i in range(count)
    ]
    raw_tables = {
        "orders": [
            make_dated_order(
                order_id, "delivered", 1, 2, 4, 12 if order_id == "SP0" else 8, 9
            )
            for order_id in order_ids
        ],
        "order_items": [
            make_order_item(order_id, 1, "toy", order_id[:2], 10)
            for order_id in order_ids
        ],
        "sellers": [(state, 1, "town", state) for state in ("SP", "RJ")],
    }
    assert_same_rows(
        kpis.kpi_by_seller_state(spark, write_parquet(tmp_path, raw_tables)),
        [("SP", 100, 7.04, 2.0, 0.01, 0.0)],
    )


def test_delivery_time_outliers_are_detected_per_state(spark, tmp_path):
    days_by_state = {"SP": (1, 2, 3, 4, 8), "AM": (6, 7, 8, 9, 12)}
    days_by_order = {
        f"{state}{days}": days
        for state in days_by_state
        for days in days_by_state[state]
    }
    raw_tables = {
        "orders": [
            order(order_id, purchased=str(day(0)), received=str(day(days)))
            for order_id, days in days_by_order.items()
        ],
        "customers": [
            (f"customer-{order_id}", order_id, 1, "town", order_id[:2])
            for order_id in days_by_order
        ],
    }
    assert_same_rows(
        marts.state_delivery_outliers(
            spark, write_parquet(tmp_path, raw_tables)
        ).select("order_id"),
        [("SP8",)],
    )


def test_promise_shift_is_the_minimum_that_meets_the_on_time_target(spark, raw_dir):
    gaps = defaultdict(list)
    orders_df = OrderModel.open(spark, raw_dir).delivered(
        "customer_state", "estimated_delivery_gap_days"
    )
    for _, state, gap in orders_df.dropna().collect():
        gaps[state].append(gap)
    shifts = dict(
        promises.delivery_promise_by_state(spark, raw_dir)
        .select("customer_state", "shift_days")
        .collect()
    )
    assert shifts.keys() == gaps.keys()
    for state, shift in shifts.items():
        on_time_at_shift, on_time_below_shift = (
            sum(gap <= limit for gap in gaps[state]) for limit in (shift, shift - 1)
        )
        assert (
            100 * on_time_below_shift < 95 * len(gaps[state]) <= 100 * on_time_at_shift
        )
