"""Data marts of delivered orders by category, seller, route, customer and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import to_cents, great_circle_km, money_sum
from orderloom.functions.text import null_if_marker
from orderloom.model import OrderModel
from orderloom.operators.baskets import top_cooccurring_items
from orderloom.operators.distributions import find_outlier_rows
from orderloom.operators.joins import lookup_join
from orderloom.operators.proximity import find_nearest_sites
from orderloom.operators.quantiles import build_frequency_table, compute_quantiles
from orderloom.operators.ranking import aggregate_by_key
from orderloom.runtime import materialize


def category_item_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare line-item revenue per category with the KPIs' attribution of whole orders to their primary category.

    A multi-category order counts in each of its categories. ``revenue_shift`` is the revenue a category gains
    from primary-category attribution.
    """
    model = OrderModel.open(spark, raw_dir)
    category = F.col("product_category")
    line_items = lookup_join(
        model.loaded("order_items"), model.product_labels, "product_id"
    )
    order_categories = line_items.groupBy(
        "order_id", F.col("product_category_name_clean").alias("product_category")
    ).agg(
        F.count("*").alias("lines"),
        F.sum(to_cents("price") + to_cents("freight_value")).alias("cents"),
    )
    # Line items are pre-aggregated, so each window partition has one row per category regardless of order size.
    rank_window = Window.partitionBy("order_id").orderBy(
        category.isNull(), F.desc("lines"), category
    )
    order_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The KPIs read the delivered export, where blank or null-marker categories become null and get no revenue.
    is_credited = (F.row_number().over(rank_window) == 1) & null_if_marker(
        "product_category"
    ).isNotNull()
    credited = order_categories.join(
        model.delivered("order_id"), "order_id", "left_semi"
    ).withColumn(
        "credited_cents",
        F.when(is_credited, F.sum("cents").over(order_window)).otherwise(0),
    )
    return aggregate_by_key(
        credited,
        "product_category",
        line_count=F.sum("lines"),
        order_count=F.count("*"),
        item_revenue=F.sum("cents") / 100,
        credited_revenue=F.sum("credited_cents") / 100,
        revenue_shift=(F.sum("credited_cents") - F.sum("cents")) / 100,
    )


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute revenue, missed shipping deadlines, late delivery rate and mean review score per seller.

    Rates count each of the seller's orders once, regardless of its number of line items.
    """
    model = OrderModel.open(spark, raw_dir)
    outcome_cols = ("is_late_delivery", "review_score", "carrier_lag_days")
    orders = model.delivered("order_delivered_carrier_date", *outcome_cols)
    missed_deadline = F.col("order_delivered_carrier_date") > F.col(
        "shipping_limit_date"
    )
    seller_orders = (
        lookup_join(model.loaded("order_items"), orders, "order_id", "inner")
        .groupBy("seller_id", "order_id", *outcome_cols)
        .agg(
            F.count("*").alias("lines"),
            F.sum(to_cents("price") + to_cents("freight_value")).alias("cents"),
            F.count_if(missed_deadline).alias("missed"),
        )
    )
    aggregations = {
        "line_count": F.sum("lines"),
        "revenue": F.sum("cents") / 100,
        "missed_limit_lines": F.sum("missed"),
        "order_count": F.count("*"),
        "late_delivery_rate": F.avg("is_late_delivery"),
        "avg_review_score": F.avg("review_score"),
        "avg_carrier_lag": F.avg("carrier_lag_days"),
    }
    scorecard = aggregate_by_key(seller_orders, "seller_id", **aggregations).join(
        model.sellers, "seller_id", "left"
    )
    return scorecard.select("seller_id", "seller_state", *aggregations)


def build_shipments(model: OrderModel, orders: DataFrame) -> DataFrame:
    """Return one row per order and seller, with ``seller_state`` and the seller-to-customer ``distance_km``.

    ``orders`` must be master table rows that include the customer's coordinates.
    """
    sellers = model.sellers.selectExpr(
        "seller_id",
        "seller_state",
        "geolocation_lat AS seller_lat",
        "geolocation_lng AS seller_lng",
    )
    order_sellers = model.distinct_values(
        "order_items", "order_id", "seller_id"
    ).dropna()
    shipments = lookup_join(
        lookup_join(order_sellers, sellers, "seller_id"), orders, "order_id", "inner"
    )
    coordinates = map(
        F.col, ("seller_lat", "seller_lng", "geolocation_lat", "geolocation_lng")
    )
    return shipments.withColumn("distance_km", great_circle_km(*coordinates))


def shipping_lane_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute mean distance, median delivery time and late rate per lane (seller state to customer state)."""
    model = OrderModel.open(spark, raw_dir)
    lane_cols = ["seller_state", "customer_state"]
    outcome_cols = ("delivery_days", "is_late_delivery")
    orders = model.delivered(
        "customer_state", "geolocation_lat", "geolocation_lng", *outcome_cols
    )
    shipments = materialize(
        build_shipments(model, orders)
        .dropna(subset=lane_cols)
        .select(*lane_cols, "distance_km", *outcome_cols)
    )
    lane_stats = shipments.groupBy(*lane_cols).agg(
        F.count("*").alias("shipment_count"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.avg("is_late_delivery").alias("late_delivery_rate"),
    )
    medians = compute_quantiles(
        build_frequency_table(shipments, ["delivery_days"], lane_cols),
        median_delivery_days=0.5,
    )
    return lane_stats.join(medians, lane_cols, "left").select(
        *lane_cols,
        "shipment_count",
        "avg_distance_km",
        "median_delivery_days",
        "late_delivery_rate",
    )


def build_rfm_profiles(delivered: DataFrame) -> DataFrame:
    """Build one RFM profile per customer, ignoring undated orders. Recency is relative to the latest purchase overall."""
    totals = aggregate_by_key(
        delivered.dropna(subset="order_purchase_timestamp"),
        "customer_unique_id",
        order_count=F.count("*"),
        late_orders=F.sum("is_late_delivery"),
        total_spend=money_sum("order_value"),
        first_purchase_date=F.min("order_purchase_date"),
        last_purchase_date=F.max("order_purchase_date"),
        first_order_late=F.min_by(
            "is_late_delivery", F.struct("order_purchase_timestamp", "order_id")
        ),
    )
    profiles = materialize(totals)
    recency = F.datediff(
        profiles.agg(F.max("last_purchase_date")).scalar(), "last_purchase_date"
    )
    return profiles.select(
        *profiles.columns[:-1], recency.alias("recency_days"), "first_order_late"
    )


def customer_value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute recency, frequency and spend per ``customer_unique_id``, and whether the first order was late."""
    columns = (
        "order_purchase_timestamp",
        "order_purchase_date",
        "order_value",
        "is_late_delivery",
    )
    return build_rfm_profiles(
        OrderModel.open(spark, raw_dir).delivered("customer_unique_id", *columns)
    )


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly active customers, revenue and retention rate for each first-purchase-month cohort."""
    customer_key = "customer_unique_id"
    month_col = "order_purchase_month"
    orders = (
        OrderModel.open(spark, raw_dir)
        .delivered(customer_key, month_col, "order_value")
        .dropna()
    )
    # Pre-aggregate so the window sees one row per customer and month, regardless of order count.
    customer_months = orders.groupBy(customer_key, month_col).agg(
        F.sum(to_cents("order_value")).alias("cents")
    )
    cohorts = (
        customer_months.withColumn(
            "cohort_month", F.min(month_col).over(Window.partitionBy(customer_key))
        )
        .groupBy("cohort_month", month_col)
        .agg(
            F.count("*").alias("active_persons"),
            (F.sum("cents") / 100).alias("revenue"),
        )
    )
    cohort_size = F.max("active_persons").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention_rate", F.col("active_persons") / cohort_size)


def daily_state_trend(spark: SparkSession, raw_dir: str, days: int = 28) -> DataFrame:
    """Compute daily orders and revenue per state, with rolling totals and late rate over ``days`` calendar days."""
    group_cols = ["customer_state", "order_purchase_date"]
    orders = OrderModel.open(spark, raw_dir).delivered(
        *group_cols, "order_value", "is_late_delivery"
    )
    daily = (
        orders.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("order_count"),
            F.sum(to_cents("order_value")).alias("cents"),
            F.sum("is_late_delivery").alias("late"),
        )
    )
    rolling_window = (
        Window.partitionBy("customer_state")
        .orderBy(F.unix_date("order_purchase_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_order_count = F.sum("order_count").over(rolling_window)
    return daily.select(
        *group_cols,
        "order_count",
        (F.col("cents") / 100).alias("revenue"),
        rolling_order_count.alias(f"order_count_{days}d"),
        (F.sum("cents").over(rolling_window) / 100).alias(f"revenue_{days}d"),
        (F.sum("late").over(rolling_window) / rolling_order_count).alias(
            f"late_delivery_rate_{days}d"
        ),
    )


def state_delivery_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find delivery time outliers using per-state IQR fences, so remote states are not over-flagged."""
    orders = OrderModel.open(spark, raw_dir).delivered(
        "customer_state", "delivery_days"
    )
    return find_outlier_rows(orders, "delivery_days", ["customer_state"])


def nearest_seller_coverage(
    spark: SparkSession, raw_dir: str, radius_km: int = 100
) -> DataFrame:
    """Return order count, mean delivery time, nearest seller and nearby seller count per geocoded zip prefix."""
    model = OrderModel.open(spark, raw_dir)
    coord_cols = ["geolocation_lat", "geolocation_lng"]
    has_finite_coords = " AND ".join(
        f"abs({name}) < double('inf')" for name in coord_cols
    )
    orders = model.delivered("zip_code_prefix", *coord_cols, "delivery_days").filter(
        has_finite_coords
    )
    aggregations = [
        F.count("*").alias("order_count"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    ]
    demand = materialize(
        orders.groupBy("zip_code_prefix", *coord_cols).agg(*aggregations)
    )
    sellers = model.sellers.filter(has_finite_coords).select("seller_id", *coord_cols)
    nearest_sellers = find_nearest_sites(
        demand.select("zip_code_prefix", *coord_cols), sellers, radius_km
    )
    nearby_count_col = f"sellers_within_{radius_km}km"
    nearest_sellers = nearest_sellers.toDF(
        "zip_code_prefix", "nearest_seller_id", "nearest_seller_km", nearby_count_col
    )
    return (
        demand.drop(*coord_cols)
        .join(nearest_sellers, "zip_code_prefix", "left")
        .fillna({nearby_count_col: 0})
    )


def products_bought_together(
    spark: SparkSession, raw_dir: str, partners: int = 5
) -> DataFrame:
    """Return each product's most frequently co-purchased products in delivered orders, with confidence and lift."""
    model = OrderModel.open(spark, raw_dir)
    order_products = model.distinct_values(
        "order_items", "order_id", "product_id"
    ).dropna()
    pairs = top_cooccurring_items(
        lookup_join(
            order_products, model.delivered("order_id"), "order_id", "left_semi"
        ),
        partners,
    )
    return pairs.toDF(
        "product_id",
        "partner_product_id",
        "position",
        "orders_together",
        "confidence",
        "lift",
    )
