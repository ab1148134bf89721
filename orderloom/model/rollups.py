"""Items, payments and reviews aggregated to one row per order, to prevent join fan-out."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import to_cents, to_indicator
from orderloom.functions.text import strip
from orderloom.operators.ranking import aggregate_by_key
from orderloom.operators.tallies import (
    distinct_count,
    most_frequent,
    count_values_by_key,
)

# Placeholders for missing review text.
NO_TITLE = "no_title"
NO_COMMENT = "no_comment"

ITEM_TOTALS = (
    "item_count",
    "total_price",
    "total_freight",
    "avg_item_price",
    "max_item_price",
)

# Order composition measures, each mapped to the item column whose value counts it requires.
ITEM_MIX_MEASURES = {
    "unique_products": "product_id",
    "unique_sellers": "seller_id",
    "primary_product_category": "product_category_name_clean",
    "primary_seller_state": "seller_state",
    "contains_missing_product_metadata": "product_category_name_clean",
}


def aggregate_items(items: DataFrame, measures: Collection[str]) -> DataFrame:
    """Compute :data:`ITEM_TOTALS` and the requested :data:`ITEM_MIX_MEASURES` per order in a single pass.

    ``items`` must include the product and seller columns that those measures require.
    """
    mix_aggs = {
        "unique_products": distinct_count("product_id"),
        "unique_sellers": distinct_count("seller_id"),
        "primary_product_category": most_frequent("product_category_name_clean"),
        "primary_seller_state": most_frequent("seller_state"),
        "contains_missing_product_metadata": F.max("incomplete"),
    }
    mix_aggs = {
        name: expr.alias(name) for name, expr in mix_aggs.items() if name in measures
    }
    additive_aggs = {
        "item_count": F.count("order_item_id"),
        "price_count": F.count("price"),
        "price_cents": F.sum(to_cents("price")),
        "freight_cents": F.sum(to_cents("freight_value")),
    }
    base_aggs = additive_aggs | {"max_price": F.max("price")}
    if "contains_missing_product_metadata" in mix_aggs:
        base_aggs["incomplete"] = F.max("product_has_missing_metadata")
    if mix_aggs:
        by_order = count_values_by_key(
            items,
            "order_id",
            sorted({ITEM_MIX_MEASURES[name] for name in mix_aggs}),
            **base_aggs,
        ).groupBy("order_id")
        sum_aggs = [F.sum(name).alias(name) for name in additive_aggs]
        orders = by_order.agg(
            *sum_aggs, F.max("max_price").alias("max_price"), *mix_aggs.values()
        )
    else:
        orders = aggregate_by_key(items, "order_id", **base_aggs)
    return orders.selectExpr(
        "order_id",
        "item_count",
        "price_cents / 100 AS total_price",
        "freight_cents / 100 AS total_freight",
        "try_divide(price_cents / 100, price_count) AS avg_item_price",
        "CAST(max_price AS DOUBLE) AS max_item_price",
        *mix_aggs,
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Compute the total paid, maximum installments and most frequent payment type per order."""
    per_type = count_values_by_key(
        payments,
        "order_id",
        ["payment_type"],
        records=F.count("payment_sequential"),
        paid_cents=F.sum(to_cents("payment_value")),
        installments=F.max("payment_installments"),
    )
    return per_type.groupBy("order_id").agg(
        F.sum("records").alias("payment_records"),
        (F.sum("paid_cents") / 100).alias("payment_value_total"),
        F.max("installments").alias("payment_installments_max"),
        most_frequent("payment_type").alias("payment_type_primary"),
        distinct_count("payment_type").alias("payment_types_count"),
    )


def hash_review_text(raw_df: DataFrame) -> DataFrame:
    """Replace raw review text with SHA-256 hashes, which suffice to detect duplicates, nulls and comments."""
    title = "review_comment_title"
    message = "review_comment_message"
    when_placeholder = F.when(strip(message) == NO_COMMENT, F.col(message))
    return raw_df.withColumns(
        {
            title: F.sha2(title, 256),
            message: when_placeholder.otherwise(F.sha2(message, 256)),
        }
    )


def fill_review_text(reviews: DataFrame) -> DataFrame:
    """Fill null titles and messages with placeholders, and flag reviews that have a comment."""
    filled = reviews.fillna(
        {"review_comment_title": NO_TITLE, "review_comment_message": NO_COMMENT}
    )
    return filled.withColumn(
        "review_has_comment",
        to_indicator(F.col("review_comment_message") != NO_COMMENT),
    )


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Compute the mean score, comment flag and time range per order from :func:`fill_review_text` output."""
    return (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.avg("review_score").alias("review_score"),
            F.max("review_has_comment").alias("review_has_comment"),
            F.min("review_creation_date").alias("review_created_at"),
            F.max("review_answer_timestamp").alias("review_answered_at"),
        )
    )
