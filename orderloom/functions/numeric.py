"""Numeric parsing, exact monetary arithmetic and rounding for reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import quoted

EARTH_RADIUS_KM = 6371.0

# Types that can be inferred for a string column, from narrowest to widest.
VALUE_KINDS = ("empty", "integer", "float", "text")

_INTEGER = r"^ *[+-]?\d+ *\z"
_DECIMAL = r"^ *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it is malformed or overflows ``data_type``."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, returning null for invalid input such as ``12 cm``, ``1,5`` or ``inf``."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(number), number)


def is_finite(number: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def infer_value_kind(text: Column) -> Column:
    """Aggregate a string column to the narrowest type in :data:`VALUE_KINDS` that fits all non-null values."""
    kind_index = (
        F.when(text.rlike(_INTEGER), 1)
        .when(text.rlike(_DECIMAL), 2)
        .when(text.isNotNull(), 3)
    )
    return F.get(F.lit(list(VALUE_KINDS)), F.coalesce(F.max(kind_index), F.lit(0)))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def to_cents(amount_col: str) -> Column:
    """Convert a monetary column to integer cents so sums are independent of partitioning. Nulls become 0."""
    return F.expr(
        f"coalesce(CAST(rint(CAST({quoted(amount_col)} AS DOUBLE) * 100) AS BIGINT), 0)"
    )


def money_sum(amount_col: str) -> Column:
    """Sum a monetary column exactly to the cent, returning 0 if there are no values."""
    return null_to_zero(F.sum(to_cents(amount_col))) / 100


def stable_mean(number: Column) -> Column:
    """Compute a numerically stable mean, so row order affects neither the last bit nor how ties round.

    Multiples of 1/1024 sum exactly, and the floating-point error from summing the remainders is negligible.
    """
    quantized = F.rint(number * 1024) / 1024
    return F.try_divide(F.sum(quantized) + F.sum(number - quantized), F.count(number))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def round_half_even(number: Column, digits: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy.

    Spark's ``round`` and ``bround`` use the decimal representation instead, so they round 1.015 to 1.02 even
    though the underlying double is below the midpoint.
    """
    scale = 10.0**digits
    return F.rint(number * scale) / scale


def clip_upper(number: Column, upper_bound: Column | float) -> Column:
    """Clip values to ``upper_bound``. Unlike ``least``, this preserves nulls."""
    return F.when(number > upper_bound, upper_bound).otherwise(number)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Compute the haversine distance in km between coordinates in degrees. Identical points give exactly 0."""
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lng_term = (
        F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(clip_upper(F.abs(lat_term + lng_term), 1.0)))
    )
