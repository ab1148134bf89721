import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom import OrderModel
from orderloom.plans import predictions
from orderloom.plans.predictions import FORECAST_START, RISK_CUTOFF
from orderloom.runtime import materialize
from tests.support.comparing import assert_same_rows

PROFILE_SCHEMA = "customer_unique_id string, recency_days int, order_count bigint, total_spend double"


@pytest.fixture(scope="module")
def odd_facts(spark, odd_dir):
    return materialize(
        predictions.build_purchase_facts(OrderModel.open(spark, odd_dir))
    )


def test_late_risk_scores_have_no_target_leakage(odd_facts):
    label = F.col("is_late_delivery")
    flipped_label = F.when(
        F.col("order_purchase_timestamp").cast("date") >= RISK_CUTOFF, 1 - label
    ).otherwise(label)
    score_dfs = [
        predictions.score_late_risk(facts_df, RISK_CUTOFF).drop("is_late_delivery")
        for facts_df in (
            odd_facts,
            odd_facts.withColumn("is_late_delivery", flipped_label),
        )
    ]
    assert_same_rows(*score_dfs, tolerance=1e-6)
    assert score_dfs[0].toPandas().late_probability.between(0, 1).all()


def test_late_risk_handles_single_class_or_empty_training_data(odd_facts):
    on_time_scores_df = predictions.score_late_risk(
        odd_facts.withColumn("is_late_delivery", F.lit(0)), RISK_CUTOFF
    )
    assert set(on_time_scores_df.toPandas().late_probability) == {0.0}
    assert set(
        predictions.score_late_risk(odd_facts, dt.date(2000, 1, 1))
        .toPandas()
        .late_probability
    ) == {0.5}


@pytest.mark.parametrize(
    "spends", [[], [5.0], [-3.0, 0.0, 9.0], [1.0] * 300 + [1.01, 1.02, 900.0]], ids=len
)
def test_few_distinct_customer_profiles_get_one_segment_each(table, spends):
    profiles_df = table(
        PROFILE_SCHEMA, [(f"p{i}", 3, 1, spend) for i, spend in enumerate(spends)]
    )
    spend_segment_pairs = {
        (max(row.total_spend, 0), row.segment)
        for row in predictions.cluster_customers(profiles_df).collect()
    }
    assert sorted(spend_segment_pairs) == list(
        zip(sorted({max(spend, 0) for spend in spends}), range(1, 5))
    )


def test_forecast_repeats_weekly_seasonality_without_lookahead(table):
    def get_order_count(day_offset: int) -> int:
        return (FORECAST_START + dt.timedelta(day_offset)).weekday()

    training_rows = [
        ("SP", FORECAST_START + dt.timedelta(day_offset))
        for day_offset in range(-35, 0)
        for _ in range(get_order_count(day_offset))
    ]
    non_training_rows = [("SP", FORECAST_START)] * 99 + [
        ("RJ", FORECAST_START),
        (None, dt.date(2024, 9, 1)),
        ("SP", None),
    ]
    orders_df = table(
        "customer_state string, order_purchase_date date",
        training_rows + non_training_rows,
    )
    forecast = (
        predictions.forecast_volume(orders_df, FORECAST_START)
        .orderBy("forecast_date")
        .toPandas()
    )
    assert list(forecast.forecast_orders) == pytest.approx(
        [get_order_count(day_offset) for day_offset in range(28)]
    )
    assert list(forecast.actual_orders) == [99] + [0] * 27
