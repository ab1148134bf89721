"""Schemas (ordered columns and types) of the model's two fact tables, also used to read exports back."""

from orderloom.sources.tables import ORDER_TIMESTAMP_COLUMNS, PRODUCT_ATTRIBUTES

_LOCATION_COLUMNS = {
    "zip_code_prefix": "bigint",
    "geolocation_lat": "double",
    "geolocation_lng": "double",
    "geolocation_city": "string",
    "geolocation_state": "string",
}

ORDER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "timestamp_ntz"),
}
CUSTOMER_COLUMNS = {
    "customer_unique_id": "string",
    **_LOCATION_COLUMNS,
    "customer_city": "string",
    "customer_state": "string",
}
ITEM_ROLLUP_COLUMNS = {
    "item_count": "bigint",
    "unique_products": "bigint",
    "unique_sellers": "bigint",
    "total_price": "double",
    "total_freight": "double",
    "avg_item_price": "double",
    "max_item_price": "double",
    "primary_product_category": "string",
    "primary_seller_state": "string",
    "contains_missing_product_metadata": "int",
}
PAYMENT_ROLLUP_COLUMNS = {
    "payment_records": "bigint",
    "payment_value_total": "double",
    "payment_installments_max": "int",
    "payment_type_primary": "string",
    "payment_types_count": "bigint",
}
REVIEW_ROLLUP_COLUMNS = {
    "review_score": "double",
    "review_has_comment": "int",
    "review_created_at": "timestamp_ntz",
    "review_answered_at": "timestamp_ntz",
}
LIFECYCLE_FEATURES = {
    "order_purchase_date": "date",
    "order_purchase_month": "string",
    "order_purchase_quarter": "string",
    "order_purchase_year": "int",
    "purchase_weekday": "string",
    "delivery_days": "double",
    "approval_lag_days": "double",
    "carrier_lag_days": "double",
    "estimated_delivery_gap_days": "double",
    "is_delivered": "int",
    "is_canceled": "int",
    "is_late_delivery": "int",
}

MASTER_COLUMNS = {
    **ORDER_COLUMNS,
    **CUSTOMER_COLUMNS,
    **ITEM_ROLLUP_COLUMNS,
    **PAYMENT_ROLLUP_COLUMNS,
    **REVIEW_ROLLUP_COLUMNS,
    **LIFECYCLE_FEATURES,
    "order_value": "double",
    "payment_gap_value": "double",
    "review_label": "string",
}

LINE_COLUMNS = {
    "order_id": "string",
    "order_item_id": "bigint",
    "product_id": "string",
    "seller_id": "string",
    "shipping_limit_date": "timestamp_ntz",
    "price": "double",
    "freight_value": "double",
    "product_category_name": "string",
    **dict.fromkeys(PRODUCT_ATTRIBUTES, "double"),
    "product_category_name_english": "string",
    "product_category_name_clean": "string",
    "product_volume_cm3": "double",
    "product_has_missing_metadata": "int",
    **_LOCATION_COLUMNS,
    "seller_city": "string",
    "seller_state": "string",
}

# Master table columns shown in previews and missing-value counts, because most reports depend on them.
KEY_FIELDS = (
    "order_id",
    "order_status",
    "customer_state",
    "primary_product_category",
    "primary_seller_state",
    "order_value",
    "payment_type_primary",
    "review_score",
    "delivery_days",
    "estimated_delivery_gap_days",
    "is_late_delivery",
)

# The statuses of in-progress orders, and all statuses that the data dictionary allows.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
ORDER_STATUSES = (*OPEN_STATUSES, "delivered", "canceled", "unavailable")

# The payment types that the data dictionary allows.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")
