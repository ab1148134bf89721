"""Location, customer, seller and product dimensions for orders and order items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import to_indicator
from orderloom.operators.cleaning import parse_numbers
from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import fill_with_medians
from orderloom.operators.tallies import most_frequent, count_values_by_key
from orderloom.sources.tables import PRODUCT_ATTRIBUTES, PRODUCTS

UNKNOWN_CATEGORY = "unknown"


def aggregate_geolocation_points(points: DataFrame) -> DataFrame:
    """Compute coordinate sums and counts per zip prefix, city and state, usable as streaming state."""
    return count_values_by_key(
        points.withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix"),
        "zip_code_prefix",
        ["geolocation_city", "geolocation_state"],
        points=F.count("*"),
        lat_sum=F.sum("geolocation_lat"),
        lat_count=F.count("geolocation_lat"),
        lng_sum=F.sum("geolocation_lng"),
        lng_count=F.count("geolocation_lng"),
    )


def locations_from_tally(tallied: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_geolocation_points` output into one location per prefix, with its ``point_count``."""
    return tallied.groupBy("zip_code_prefix").agg(
        F.try_divide(F.sum("lat_sum"), F.sum("lat_count")).alias("geolocation_lat"),
        F.try_divide(F.sum("lng_sum"), F.sum("lng_count")).alias("geolocation_lng"),
        most_frequent("geolocation_city").alias("geolocation_city"),
        most_frequent("geolocation_state").alias("geolocation_state"),
        F.sum("points").alias("point_count"),
    )


def zip_locations(points: DataFrame) -> DataFrame:
    """Return the mean coordinates and the most frequent city and state for each zip prefix."""
    return locations_from_tally(aggregate_geolocation_points(points)).drop(
        "point_count"
    )


def locate(df: DataFrame, locations: DataFrame, role: str) -> DataFrame:
    """Join customers or sellers, depending on ``role``, to their location by zip prefix.

    Existing city and state values take precedence; the location only fills nulls.
    """
    keyed = df.withColumnRenamed(f"{role}_zip_code_prefix", "zip_code_prefix")
    joined = lookup_join(keyed, locations, "zip_code_prefix")
    fallbacks = {
        f"{role}_city": "geolocation_city",
        f"{role}_state": "geolocation_state",
    }
    return joined.select(
        *[name for name in joined.columns if name not in fallbacks],
        *[
            F.coalesce(name, fallback).alias(name)
            for name, fallback in fallbacks.items()
        ],
    )


def zip_states(points: DataFrame) -> DataFrame:
    """Return the most frequent state for each zip prefix, as in :func:`zip_locations`."""
    state_counts = count_values_by_key(
        points, "geolocation_zip_code_prefix", ["geolocation_state"]
    )
    by_prefix = state_counts.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")
    )
    return by_prefix.agg(most_frequent("geolocation_state").alias("geolocation_state"))


def resolve_states(df: DataFrame, states: DataFrame, role: str) -> DataFrame:
    """Return the id and state of each customer or seller, resolved as in :func:`locate`.

    Rows that already have a state need no lookup. They use a hash of their id as the join key, which avoids
    skew from common zip prefixes.
    """
    state, key = F.col(f"{role}_state"), f"{role}_id"
    join_key = F.when(state.isNull(), F.col(f"{role}_zip_code_prefix")).otherwise(
        F.xxhash64(key)
    )
    joined = lookup_join(
        df.withColumn("zip_code_prefix", join_key), states, "zip_code_prefix"
    )
    return joined.select(
        key, F.coalesce(state, "geolocation_state").alias(f"{role}_state")
    )


def categorize_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add a reporting category to cleaned products and flag those with missing metadata."""
    metadata_cols = ["product_category_name", *PRODUCT_ATTRIBUTES]
    return lookup_join(products, translation, "product_category_name").withColumns(
        {
            "product_category_name_clean": F.coalesce(
                "product_category_name_english",
                "product_category_name",
                F.lit(UNKNOWN_CATEGORY),
            ),
            "product_has_missing_metadata": to_indicator(
                F.greatest(*[F.isnull(name) for name in metadata_cols])
            ),
        }
    )


def add_product_measures(products: DataFrame) -> DataFrame:
    """Parse the numeric attributes of categorized products, impute nulls with medians and derive the volume."""
    imputed = fill_with_medians(
        parse_numbers(products, PRODUCT_ATTRIBUTES), PRODUCT_ATTRIBUTES
    )
    volume = (
        F.col("product_length_cm")
        * F.col("product_height_cm")
        * F.col("product_width_cm")
    )
    return imputed.select(
        *PRODUCTS.columns,
        "product_category_name_english",
        "product_category_name_clean",
        volume.alias("product_volume_cm3"),
        "product_has_missing_metadata",
    )
