"""Schemas of the marketplace's raw source tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from orderloom.functions.text import quoted

MONEY_TYPE = "decimal(18,2)"

# Order lifecycle timestamps, followed by the estimated delivery date.
ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Numeric attributes delivered as strings. "lenght" is the source system's spelling.
PRODUCT_ATTRIBUTES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


@dataclass(frozen=True)
class SourceTable:
    """Definition of a raw source table.

    ``columns`` is the raw schema, in which the timestamp columns listed in ``times`` are still strings. ``key`` is
    the deduplication key, set only where the source system guarantees that rows sharing it are duplicates.
    """

    name: str
    columns: Mapping[str, str]
    times: tuple[str, ...] = ()
    key: str | None = None


ORDERS = SourceTable(
    "orders",
    dict.fromkeys(
        ["order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS], "string"
    ),
    times=ORDER_TIMESTAMP_COLUMNS,
    key="order_id",
)
CUSTOMERS = SourceTable(
    "customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    key="customer_id",
)
GEOLOCATION = SourceTable(
    "geolocation",
    {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
)
ORDER_ITEMS = SourceTable(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
    },
    times=("shipping_limit_date",),
)
PAYMENTS = SourceTable(
    "payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY_TYPE,
    },
)
REVIEWS = SourceTable(
    "reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    times=("review_creation_date", "review_answer_timestamp"),
)
PRODUCTS = SourceTable(
    "products",
    dict.fromkeys(
        ["product_id", "product_category_name", *PRODUCT_ATTRIBUTES], "string"
    ),
    key="product_id",
)
SELLERS = SourceTable(
    "sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    key="seller_id",
)
TRANSLATION = SourceTable(
    "translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
    key="product_category_name",
)

# Incremental extracts of the orders export, with the full row for each new or changed order.
ORDER_UPDATES = SourceTable(
    "order_updates",
    {"update_id": "bigint", "extracted_at": "timestamp_ntz", **ORDERS.columns},
    times=ORDER_TIMESTAMP_COLUMNS,
    key="update_id",
)

_MODEL_INPUTS = (
    ORDERS,
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    PRODUCTS,
    SELLERS,
    TRANSLATION,
)

# The names of the nine tables that the order model is built from.
SOURCE_NAMES = tuple(table.name for table in _MODEL_INPUTS)
TABLES = {table.name: table for table in (*_MODEL_INPUTS, ORDER_UPDATES)}
