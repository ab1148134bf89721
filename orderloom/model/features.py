"""Derived order-level features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import to_cents, to_indicator, null_to_zero
from orderloom.functions.text import quoted
from orderloom.functions.times import (
    days_between,
    month_label,
    quarter_label,
    weekday_name,
)

# Review labels with their (low, high] score ranges. Unreviewed orders score 0.
REVIEW_LABELS = (
    ("no_review", -0.1, 0.1),
    ("poor", 0.1, 2),
    ("neutral", 2, 3),
    ("good", 3, 4),
    ("excellent", 4, 5),
)

# The rollup columns required by each feature in add_value_features.
VALUE_FEATURE_INPUTS = {
    "order_value": {"total_price", "total_freight"},
    "payment_gap_value": {"total_price", "total_freight", "payment_value_total"},
    "review_score": {"review_score"},
    "review_label": {"review_score"},
}


def add_lifecycle_features(orders: DataFrame) -> DataFrame:
    """Add calendar fields, durations in days and status flags to cleaned orders.

    The estimated delivery date is midnight at the start of the promised day, so a delivery during that day
    counts as late. A delivered order without a valid delivery timestamp does not.
    """
    purchase_col = "order_purchase_timestamp"
    delivery_col = "order_delivered_customer_date"
    purchase_date = F.col(purchase_col).cast("date")
    days_past_estimate = days_between("order_estimated_delivery_date", delivery_col)
    is_delivered = F.col("order_status") == "delivered"
    return orders.withColumns(
        {
            "order_purchase_date": purchase_date,
            "order_purchase_month": month_label(purchase_date),
            "order_purchase_quarter": quarter_label(purchase_date),
            "order_purchase_year": F.year(purchase_date),
            "purchase_weekday": weekday_name(purchase_date),
            "delivery_days": days_between(purchase_col, delivery_col),
            "approval_lag_days": days_between(purchase_col, "order_approved_at"),
            "carrier_lag_days": days_between(
                "order_approved_at", "order_delivered_carrier_date"
            ),
            "estimated_delivery_gap_days": days_past_estimate,
            "is_delivered": to_indicator(is_delivered),
            "is_canceled": to_indicator(F.col("order_status") == "canceled"),
            "is_late_delivery": to_indicator(is_delivered & (days_past_estimate > 0)),
        }
    )


def review_label(score_col: str) -> Column:
    """Map review scores to labels. Null scores count as 0; out-of-range scores map to null."""
    score = f"coalesce({quoted(score_col)}, 0)"
    cases = [
        f"WHEN {score} > {low} AND {score} <= {high} THEN '{label}'"
        for label, low, high in REVIEW_LABELS
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def add_value_features(orders: DataFrame) -> DataFrame:
    """Add order value, payment gap and review features, skipping any whose input columns are missing."""
    value_cents = to_cents("total_price") + to_cents("total_freight")
    gap_cents = to_cents("payment_value_total") - value_cents
    features = {
        "order_value": value_cents / 100,
        "payment_gap_value": F.when(
            F.col("payment_value_total").isNotNull(), gap_cents / 100
        ),
        "review_score": null_to_zero("review_score"),
        "review_label": review_label("review_score"),
    }
    available_cols = set(orders.columns)
    return orders.withColumns(
        {
            name: feature
            for name, feature in features.items()
            if VALUE_FEATURE_INPUTS[name] <= available_cols
        }
    )
