"""The order data model, built by joining the nine source tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import strip
from orderloom.model import dimensions, rollups
from orderloom.model.columns import (
    CUSTOMER_COLUMNS,
    ITEM_ROLLUP_COLUMNS,
    PAYMENT_ROLLUP_COLUMNS,
    REVIEW_ROLLUP_COLUMNS,
    MASTER_COLUMNS,
)
from orderloom.model.features import (
    VALUE_FEATURE_INPUTS,
    add_lifecycle_features,
    add_value_features,
)
from orderloom.operators.cleaning import (
    clean_table,
    normalize_missing_values,
    trim_partition_key,
    trim_string_columns,
)
from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize, materialize_bucketed, run_concurrently
from orderloom.sources.raw import RawFolder
from orderloom.sources.tables import SOURCE_NAMES, TABLES

# Tables whose rows each belong to a single order, mapped to their join key with the orders table.
_ORDER_JOIN_KEYS = {
    "customers": "customer_id",
    "order_items": "order_id",
    "payments": "order_id",
    "reviews": "order_id",
}

# Bucket key for each large table: the first column it is grouped or joined on after loading.
_BUCKET_KEYS = {
    "orders": "customer_id",
    "customers": "customer_id",
    "geolocation": "geolocation_zip_code_prefix",
    "order_items": "product_id",
    "payments": "order_id",
    "reviews": "order_id",
}

# The number of possible five-digit zip prefixes. Above this, Spark chooses the join strategy.
MAX_BROADCAST_LOCATIONS = 100_000


class OrderModel:
    """The tables of the order model, derived from one set of raw tables.

    ``scan`` returns a raw table by name, as :meth:`RawFolder.scan` does. It is only called for the tables that
    a result needs, so ``model.delivered("order_value")`` reads only orders and items.

    With ``trust_keys``, tables whose key the source guarantees are deduplicated by that key, which lets Spark
    prune unused columns. Without it only exact duplicates are dropped, so key violations stay visible.

    Derived tables such as :attr:`products` are cached properties. Assign a materialized copy to use it instead.
    """

    def __init__(self, scan: Callable[[str], DataFrame], trust_keys: bool = True):
        self._scan = cache(scan)
        self._trust_keys = trust_keys
        self._stored: dict[str, DataFrame] = {}
        self._bucketed_by: dict[str, str] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, raw_dir: str, trust_keys: bool = True
    ) -> OrderModel:
        """Create a model from the raw tables in ``raw_dir``."""
        return cls(RawFolder(spark, raw_dir).scan, trust_keys)

    def narrowed_to(self, orders: DataFrame) -> OrderModel:
        """Return a model restricted to the given cleaned orders, filtering related tables right after the scan."""

        def scan_filtered(name: str) -> DataFrame:
            if name not in _ORDER_JOIN_KEYS:
                return self._scan(name)
            join_keys = orders.select(
                F.col(_ORDER_JOIN_KEYS[name]).alias("_link")
            ).distinct()
            keyed = self._scan(name).withColumn("_link", strip(_ORDER_JOIN_KEYS[name]))
            return lookup_join(keyed, join_keys, "_link", "left_semi").drop("_link")

        filtered_model = OrderModel(scan_filtered, self._trust_keys)
        filtered_model._stored["orders"] = orders
        filtered_model.locations = self.locations
        return filtered_model

    def for_counting(self) -> OrderModel:
        """Return a model with lazy :attr:`locations`, so Spark can eliminate joins that don't affect row counts."""
        lazy_model = OrderModel(self._scan, self._trust_keys)
        lazy_model.locations = dimensions.zip_locations(
            lazy_model.loaded("geolocation")
        )
        return lazy_model

    def materialize_shared(
        self, spark: SparkSession, num_buckets: int | None = None
    ) -> None:
        """Materialize the tables shared by the master and other exports, so no large table is loaded twice.

        Large tables are scanned straight into ``num_buckets`` buckets, by default one per shuffle partition. They
        are then deduplicated, aggregated and joined without a shuffle. Reviews are stored with their text hashed.
        """
        num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

        def materialize_table(name: str) -> None:
            table = (
                self._load_bucketed(name, num_buckets)
                if name in _BUCKET_KEYS
                else materialize(self.loaded(name))
            )
            if name == "reviews":
                self._review_digests = table
            else:
                self._stored[name] = table
            if name == "products":
                self.products = materialize(self.products)
            elif name == "geolocation":
                locations = materialize(dimensions.zip_locations(table))
                self.locations = (
                    F.broadcast(locations)
                    if locations.count() <= MAX_BROADCAST_LOCATIONS
                    else locations
                )

        run_concurrently(
            spark,
            {
                name: partial(materialize_table, name)
                for name in SOURCE_NAMES
                if name != "translation"
            },
        )
        self.lines, _ = materialize_bucketed(self.lines, "order_id", num_buckets)
        self._stored["lines"] = self.lines
        self._stored["order_items"] = self.lines.select(*TABLES["order_items"].columns)

    def loaded(self, name: str) -> DataFrame:
        """Return a deduplicated source table with trimmed strings and parsed timestamps."""
        return (
            self._stored[name]
            if name in self._stored
            else self._load(name, self._scan(name))
        )

    def without_free_text(self, name: str) -> DataFrame:
        """Return :meth:`loaded` with review text replaced by hashes, preserving rows and nulls."""
        return self._review_digests if name == "reviews" else self.loaded(name)

    def distinct_values(self, name: str, *columns: str) -> DataFrame:
        """Return the distinct combinations of trimmed key columns, without first deduplicating full rows."""
        return trim_string_columns(self._scan(name).select(*columns)).distinct()

    @cached_property
    def locations(self) -> DataFrame:
        """One row per zip prefix, materialized on first use.

        Customers and sellers then share one pass over the largest source table, and Spark knows the result is
        small in time to avoid shuffling them for the join.
        """
        return materialize(dimensions.zip_locations(self.loaded("geolocation")))

    @cached_property
    def _zip_states(self) -> DataFrame:
        if "locations" in vars(self):
            return self.locations
        return materialize(dimensions.zip_states(self.loaded("geolocation")))

    def states(self, role: str) -> DataFrame:
        """Return the id and state of each ``customer`` or ``seller``; cheaper than resolving full locations."""
        return dimensions.resolve_states(
            self.loaded(f"{role}s"), self._zip_states, role
        )

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer id, with its location."""
        return dimensions.locate(self.loaded("customers"), self.locations, "customer")

    @cached_property
    def sellers(self) -> DataFrame:
        """One row per seller, with its location."""
        return dimensions.locate(self.loaded("sellers"), self.locations, "seller")

    @cached_property
    def product_labels(self) -> DataFrame:
        """One row per product, with its category; cheaper than :attr:`products`, as it skips median imputation."""
        return dimensions.categorize_products(
            self.loaded("products"), self.loaded("translation")
        )

    @cached_property
    def products(self) -> DataFrame:
        """One row per product, with its category and imputed attributes."""
        return dimensions.add_product_measures(self.product_labels)

    @cached_property
    def reviews(self) -> DataFrame:
        """One row per review, with placeholders for missing text."""
        return rollups.fill_review_text(self.loaded("reviews"))

    @cached_property
    def _review_digests(self) -> DataFrame:
        return self._load("reviews", rollups.hash_review_text(self._scan("reviews")))

    def reviews_per_order(self) -> DataFrame:
        """Aggregate reviews by order id. Review text is hashed right after the scan, so it is never shuffled."""
        return rollups.aggregate_reviews(rollups.fill_review_text(self._review_digests))

    @cached_property
    def lines(self) -> DataFrame:
        """One row per order item, with all product and seller columns."""
        amounts = {
            name: F.col(name).cast("double") for name in ("price", "freight_value")
        }
        items = self.loaded("order_items").withColumns(amounts)
        with_products = lookup_join(
            items,
            self.products,
            "product_id",
            in_place="order_items" in self._bucketed_by,
        )
        return lookup_join(with_products, self.sellers, "seller_id")

    def items_per_order(
        self, measures: Collection[str] = tuple(ITEM_ROLLUP_COLUMNS)
    ) -> DataFrame:
        """Aggregate order items by order id, including ids missing from the orders table."""
        items = self._stored.get("lines")
        if items is None:
            items = self.loaded("order_items")
            if (
                "primary_product_category" in measures
                or "contains_missing_product_metadata" in measures
            ):
                items = lookup_join(items, self.product_labels, "product_id")
            if "primary_seller_state" in measures:
                items = lookup_join(items, self.states("seller"), "seller_id")
        return rollups.aggregate_items(items, measures).select("order_id", *measures)

    def master(self, *columns: str) -> DataFrame:
        """Return one row per order of any status, with ``order_id`` and the given columns (all 50 by default)."""
        return self._joined(self.loaded("orders"), _resolve_columns(columns))

    def delivered(self, *columns: str) -> DataFrame:
        """Return :meth:`master` with :func:`filter_delivered` applied, pushing the status filter down to the scan."""
        orders = self._stored.get("orders")
        if orders is None:
            orders = self._load(
                "orders",
                self._scan("orders").filter(strip("order_status") == "delivered"),
            )
        joined = self._joined(
            orders, _resolve_columns([*_resolve_columns(columns), "is_delivered"])
        )
        return filter_delivered(joined).selectExpr(*_resolve_columns(columns))

    def _trusted_key(self, name: str) -> str | None:
        return TABLES[name].key if self._trust_keys else None

    def _load(
        self, name: str, raw_df: DataFrame, stripped: Collection[str] = ()
    ) -> DataFrame:
        return clean_table(
            raw_df, TABLES[name].times, self._trusted_key(name), stripped
        )

    def _load_bucketed(self, name: str, num_buckets: int) -> DataFrame:
        key = self._trusted_key(name) or _BUCKET_KEYS[name]
        raw_df = (
            rollups.hash_review_text(self._scan(name))
            if name == "reviews"
            else self._scan(name)
        )
        materialized, is_bucketed = materialize_bucketed(
            trim_partition_key(raw_df, key), key, num_buckets
        )
        if is_bucketed:
            self._bucketed_by[name] = key
        return self._load(name, materialized, stripped=[key])

    def _joined(self, orders: DataFrame, columns: Collection[str]) -> DataFrame:
        required_cols = {
            source
            for name in columns
            for source in VALUE_FEATURE_INPUTS.get(name, [name])
        }
        # Plan customers first: if they need full locations, the seller state lookup reuses them.
        customers = self._customers_with(required_cols.intersection(CUSTOMER_COLUMNS))
        bucketed_by_customer = self._bucketed_by.get("orders") == "customer_id"
        if customers is not None and bucketed_by_customer:
            orders = lookup_join(orders, customers, "customer_id", in_place=True)
        # The rollups have one row per order and are co-partitioned, so these joins need no shuffle.
        if item_measures := [
            name for name in ITEM_ROLLUP_COLUMNS if name in required_cols
        ]:
            orders = orders.join(
                self.items_per_order(item_measures), "order_id", "left"
            )
        if required_cols.intersection(PAYMENT_ROLLUP_COLUMNS):
            orders = orders.join(
                rollups.aggregate_payments(self.loaded("payments")), "order_id", "left"
            )
        if required_cols.intersection(REVIEW_ROLLUP_COLUMNS):
            orders = orders.join(self.reviews_per_order(), "order_id", "left")
        if customers is not None and not bucketed_by_customer:
            orders = lookup_join(orders, customers, "customer_id")
        return add_value_features(add_lifecycle_features(orders)).selectExpr(*columns)

    def _customers_with(self, columns: set[str]) -> DataFrame | None:
        if columns == {"customer_unique_id"}:
            return self.loaded("customers")
        if columns == {"customer_state"}:
            return self.states("customer")
        return self.customers if columns else None


def filter_delivered(master: DataFrame) -> DataFrame:
    """Return delivered orders as downstream jobs read their export: empty strings and null markers become null."""
    orders = master.filter(F.col("is_delivered") == 1)
    # order_id is never a null marker. Skipping it lets downstream joins reuse the partitioning on it.
    return normalize_missing_values(orders, skip=["order_id"])


def _resolve_columns(columns: Collection[str]) -> list[str]:
    return list(dict.fromkeys(["order_id", *(columns or MASTER_COLUMNS)]))
