"""Predictive models: late-delivery risk scoring, customer segmentation and order volume forecasting."""

import datetime as dt
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numeric import to_indicator, is_finite, null_to_zero
from orderloom.functions.times import days_between
from orderloom.model import OrderModel
from orderloom.operators.ranking import aggregate_by_key, percent_of_total
from orderloom.plans.marts import customer_value_profile, build_shipments
from orderloom.runtime import materialize, run_concurrently

# Default training cutoffs (exclusive).
RISK_CUTOFF = dt.date(2024, 5, 1)
FORECAST_START = dt.date(2024, 9, 2)

# Weekly exponential decay factors. The level drifts, so its weights decay faster than those of the seasonality.
LEVEL_DECAY = 0.8
SEASONAL_DECAY = 0.98


def build_purchase_facts(model: OrderModel) -> DataFrame:
    """Return delivered orders with a known late-delivery label and the attributes available at purchase time."""
    purchase_cols = (
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "item_count",
        "total_freight",
    )
    location_cols = ("customer_state", "geolocation_lat", "geolocation_lng")
    delivered = model.delivered(
        "is_late_delivery",
        "estimated_delivery_gap_days",
        *purchase_cols,
        *location_cols
    )
    orders = materialize(
        delivered.dropna(
            subset=["order_purchase_timestamp", "estimated_delivery_gap_days"]
        )
    )
    routes = aggregate_by_key(
        build_shipments(model, orders),
        "order_id",
        farthest_km=F.max("distance_km"),
        crosses_states=F.bool_or(F.col("seller_state") != F.col("customer_state")),
    )
    return orders.select(
        "order_id", "is_late_delivery", "customer_state", *purchase_cols
    ).join(routes, "order_id", "left")


def score_late_risk(facts: DataFrame, cutoff: dt.date) -> DataFrame:
    """Fit a logistic regression on :func:`build_purchase_facts` rows before ``cutoff`` and score the rest."""
    orders = materialize(facts)
    is_train = F.col("order_purchase_timestamp").cast("date") < cutoff
    train = _with_risk_features(orders.filter(is_train))
    holdout = _with_risk_features(orders.filter(~is_train))
    if train.isEmpty():
        return holdout.select(
            "order_id", "is_late_delivery", F.lit(0.5).alias("late_probability")
        )
    estimator = LogisticRegression(
        labelCol="is_late_delivery", family="binomial", regParam=0.01, tol=1e-5
    )
    probability = vector_to_array(F.col("probability"))[1].alias("late_probability")
    return (
        estimator.fit(train)
        .transform(holdout)
        .select("order_id", "is_late_delivery", probability)
    )


def _with_risk_features(orders: DataFrame) -> DataFrame:
    """Add the ``features`` vector. All transformations are stateless and tolerate missing or unseen values."""
    distance_km = F.when(is_finite(F.col("farthest_km")), F.col("farthest_km"))
    numeric_features = {
        "promised_days": _safe_log1p(
            days_between("order_purchase_timestamp", "order_estimated_delivery_date")
        ),
        "items": _safe_log1p(F.col("item_count")),
        "freight_per_item": _safe_log1p(F.try_divide("total_freight", "item_count")),
        "distance": F.sqrt(null_to_zero(distance_km)),
        "distance_unknown": to_indicator(distance_km.isNull()),
        "interstate": to_indicator(F.col("crosses_states")),
    }
    hasher = FeatureHasher(
        inputCols=["customer_state"], outputCol="destination", numFeatures=512
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "destination"], outputCol="features"
    )
    return assembler.transform(hasher.transform(orders.withColumns(numeric_features)))


def _safe_log1p(value: Column) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def late_delivery_risk(
    spark: SparkSession, raw_dir: str, cutoff: dt.date = RISK_CUTOFF
) -> DataFrame:
    """Return the late-delivery probability and actual outcome for orders purchased on or after ``cutoff``."""
    return score_late_risk(
        build_purchase_facts(OrderModel.open(spark, raw_dir)), cutoff
    )


def cluster_customers(
    profiles: DataFrame, num_segments: int = 4, num_runs: int = 4
) -> DataFrame:
    """Cluster customers with k-means on standardized recency, log frequency and log spend.

    A single initialization can waste a cluster on a few outliers, so the lowest-cost model of ``num_runs`` is kept.
    Segments are numbered from 1 in ascending order of spend.
    """
    output_cols = ["customer_unique_id", "recency_days", "order_count", "total_spend"]
    rfm_features = F.array(
        "recency_days",
        _safe_log1p(F.col("order_count")),
        _safe_log1p(F.col("total_spend")),
    )
    # Spark's k-means fails if asked for more clusters than there are distinct points.
    k = profiles.select(rfm_features).distinct().limit(num_segments).count()
    if k < 2:
        return profiles.select(*output_cols, F.lit(1).alias("segment"))

    customers = profiles.select(
        *output_cols, array_to_vector(rfm_features).alias("traits")
    )
    scaled = (
        StandardScaler(inputCol="traits", outputCol="features")
        .fit(customers)
        .transform(customers)
    )
    weighted_points = materialize(
        scaled.groupBy("features").agg(F.count("*").alias("persons"))
    )
    estimators = [
        KMeans(k=k, weightCol="persons", seed=seed, initSteps=k, maxIter=100, tol=0.005)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        {
            estimator.uid: partial(estimator.fit, weighted_points)
            for estimator in estimators
        },
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][::-1].tolist()
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return best_model.transform(scaled).select(*output_cols, segment.alias("segment"))


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cluster customers into up to four marketing segments based on their RFM profiles."""
    return cluster_customers(customer_value_profile(spark, raw_dir))


def forecast_volume(
    orders: DataFrame, start: dt.date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily orders per state from the history before ``start``, with actuals and a seasonal naive baseline.

    The forecast is the state's exponentially smoothed weekly volume, distributed using national day-of-week
    seasonality because small states have too few orders to estimate their own. The baseline repeats the last
    week of the history.
    """
    state_col = "customer_state"
    purchase_date = F.col("order_purchase_date")
    order_count = F.col("orders")
    valid_orders = orders.dropna(subset=[state_col, "order_purchase_date"])
    daily = materialize(
        valid_orders.groupBy(state_col, purchase_date).agg(F.count("*").alias("orders"))
    )
    history = daily.filter(purchase_date < start).withColumns(
        {
            "weeks_ago": F.floor((F.datediff(F.lit(start), purchase_date) - 1) / 7),
            "weekday": F.weekday(purchase_date),
        }
    )
    # Weeks without orders have no rows but still carry weight, so sum the weights as a closed-form geometric series.
    total_weight = (1 - F.pow(LEVEL_DECAY, F.max("weeks_ago") + 1)) / (1 - LEVEL_DECAY)
    levels = aggregate_by_key(
        history,
        state_col,
        weekly=F.sum(order_count * F.pow(LEVEL_DECAY, "weeks_ago")) / total_weight,
    )
    weekday_weights = aggregate_by_key(
        history,
        "weekday",
        weight=F.sum(order_count * F.pow(SEASONAL_DECAY, "weeks_ago")),
    )
    seasonality = weekday_weights.select(
        "weekday", percent_of_total("weight").alias("weekday_pct")
    )

    forecast_dates = F.explode(
        F.sequence(F.lit(start), F.lit(start + dt.timedelta(horizon_days - 1)))
    )
    last_week = history.filter(F.col("weeks_ago") == 0).select(
        state_col, "weekday", order_count.alias("baseline")
    )
    actuals = daily.filter(purchase_date >= start).select(
        state_col, purchase_date.alias("forecast_date"), order_count.alias("actual")
    )
    return (
        levels.withColumn("forecast_date", forecast_dates)
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(seasonality, "weekday", "left")
        .join(last_week, [state_col, "weekday"], "left")
        .join(actuals, [state_col, "forecast_date"], "left")
        .select(
            state_col,
            "forecast_date",
            null_to_zero("actual").alias("actual_orders"),
            null_to_zero("baseline").alias("baseline_orders"),
            (F.col("weekly") * null_to_zero("weekday_pct") / 100).alias(
                "forecast_orders"
            ),
        )
    )


def order_volume_forecast(
    spark: SparkSession, raw_dir: str, start: dt.date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily orders (all statuses) per state for capacity planning and backtesting."""
    return forecast_volume(
        OrderModel.open(spark, raw_dir).master("customer_state", "order_purchase_date"),
        start,
    )
