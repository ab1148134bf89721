"""Hypothesis tests computed from Spark aggregates. Each test returns a single row.

Statistics that are undefined because of too few groups or zero variance are null instead of raising an error.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import null_to_zero
from orderloom.functions.tails import chi_square_tail, f_tail, t_tail
from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import compute_mean_ranks
from orderloom.operators.ranking import aggregate_by_key

SIGNIFICANCE_LEVEL = 0.05

# Cohen's conventional labels, each with its minimum absolute effect size.
EFFECT_SIZE_THRESHOLDS = (
    ("Large", 0.8),
    ("Medium", 0.5),
    ("Small", 0.2),
    ("Negligible", 0.0),
)


def welch_test(
    df: DataFrame, value_col: str, samples: Mapping[str, Column]
) -> DataFrame:
    """Test whether the mean of ``value_col`` is greater in the first of two samples, and compute the effect size.

    ``samples`` maps each sample name to its filter condition. The result contains ``n_<name>``,
    ``mean_<name>`` and ``std_<name>``, Welch's one-sided t-test, and Cohen's d based on the unweighted mean of
    the two variances.
    """
    agg_exprs, summary_cols = [], []
    for name, condition in samples.items():
        sample = F.when(condition, F.col(value_col))
        agg_exprs += [
            F.count(sample).alias(f"n_{name}"),
            F.avg(sample).alias(f"mean_{name}"),
            _sample_variance(sample).alias(f"variance_{name}"),
        ]
        summary_cols += [
            f"n_{name}",
            f"mean_{name}",
            F.sqrt(f"variance_{name}").alias(f"std_{name}"),
        ]

    (n1, mean1, variance1), (n2, mean2, variance2) = (
        [F.col(f"{stat}_{name}") for stat in ("n", "mean", "variance")]
        for name in samples
    )
    se1_sq = F.try_divide(variance1, n1)
    se2_sq = F.try_divide(variance2, n2)
    is_testable = variance1 + variance2 > 0
    dof = (se1_sq + se2_sq) ** 2 / (se1_sq**2 / (n1 - 1) + se2_sq**2 / (n2 - 1))
    stats_df = df.agg(*agg_exprs).withColumns(
        {
            "mean_diff": mean1 - mean2,
            "t": F.when(is_testable, (mean1 - mean2) / F.sqrt(se1_sq + se2_sq)),
            "dof": F.when(is_testable, dof),
            "cohens_d": F.when(
                is_testable, (mean1 - mean2) / F.sqrt((variance1 + variance2) / 2)
            ),
        }
    )
    effect_labels = [
        F.when(F.abs("cohens_d") >= threshold, label)
        for label, threshold in EFFECT_SIZE_THRESHOLDS
    ]
    return stats_df.withColumn("p", t_tail(F.col("t"), F.col("dof"))).select(
        *summary_cols,
        *["mean_diff", "t", "dof", "p"],
        (F.col("p") < SIGNIFICANCE_LEVEL).alias("reject"),
        "cohens_d",
        F.coalesce(*effect_labels).alias("effect_label"),
    )


def one_way_anova(
    df: DataFrame, value_col: str, group_col: str, min_rows: int = 1
) -> DataFrame:
    """Test whether the mean of ``value_col`` differs between non-null groups with at least ``min_rows`` rows."""
    sample = F.col(value_col)
    n = F.col("n")
    mean = F.col("mean")
    group_stats_df = aggregate_by_key(
        df,
        group_col,
        rows=F.count("*"),
        n=F.count(sample),
        mean=F.avg(sample),
        variance=_sample_variance(sample),
    ).filter((F.col("rows") >= min_rows) & (n > 0))
    global_window = Window.partitionBy()
    grand_mean = F.sum(n * mean).over(global_window) / F.sum(n).over(global_window)
    sum_squares_df = group_stats_df.withColumn("offset", mean - grand_mean).agg(
        F.count("*").alias("group_count"),
        null_to_zero(F.sum(n)).alias("n"),
        F.sum(n * F.col("offset") ** 2).alias("between"),
        F.sum((n - 1) * F.col("variance")).alias("within"),
    )
    is_testable = (F.col("group_count") > 1) & (F.col("within") > 0)
    dof_between = F.when(is_testable, F.col("group_count") - 1)
    dof_within = F.when(is_testable, n - F.col("group_count"))
    return sum_squares_df.select(
        "group_count",
        "n",
        dof_between.alias("dof_between"),
        dof_within.alias("dof_within"),
        (F.col("between") / dof_between / (F.col("within") / dof_within)).alias("f"),
    ).withColumn("p", f_tail(F.col("f"), F.col("dof_between"), F.col("dof_within")))


def kruskal_wallis(counts: DataFrame, group_col: str) -> DataFrame:
    """Run the Kruskal-Wallis H test on the per-group frequency table of a single column.

    H is computed as the between-group fraction of the rank variance, times n - 1. This is equivalent to
    the standard tie-corrected formula but avoids its n^3 terms.
    """
    frequency = F.col("frequency")
    valid_df = counts.dropna(subset=[group_col, "value"])
    pooled_df = valid_df.groupBy("column_name", "value").agg(
        F.sum(frequency).alias("frequency")
    )
    ranked_df = lookup_join(
        valid_df,
        compute_mean_ranks(pooled_df).select("value", "rank", "value_count"),
        "value",
        "inner",
    )
    deviation = F.col("rank") - (F.col("value_count") + 1) / 2
    group_stats_df = aggregate_by_key(
        ranked_df,
        group_col,
        n=F.sum(frequency),
        sum=F.sum(frequency * deviation),
        squares=F.sum(frequency * deviation**2),
    )
    is_testable = (F.count("*") > 1) & (F.sum("squares") > 0)
    ss_between = F.sum(F.col("sum") ** 2 / F.col("n"))
    return group_stats_df.agg(
        F.count("*").alias("group_count"),
        null_to_zero(F.sum("n")).alias("n"),
        F.when(is_testable, (F.sum("n") - 1) * ss_between / F.sum("squares")).alias(
            "h"
        ),
        F.when(is_testable, F.count("*") - 1).alias("dof"),
    ).withColumn("p", chi_square_tail(F.col("h"), F.col("dof")))


def _sample_variance(sample: Column) -> Column:
    """Return the sample variance, forced to 0 for constant input to avoid rounding error from merging partitions."""
    return F.var_samp(sample) * (F.min(sample) < F.max(sample)).cast("int")
