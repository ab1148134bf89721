"""Exact top-k item co-occurrence, without enumerating every pair in a very large basket."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import null_to_zero
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import aggregate_by_key
from orderloom.runtime import materialize


def _generate_candidate_pairs(
    basket_items: DataFrame, item_stats: DataFrame, k: int
) -> DataFrame:
    """Pair each item with every ``partner`` that could rank in its top ``k``; ``together`` counts shared baskets.

    An item's largest basket isn't expanded into pairs: a partner found only there co-occurs once, so it can reach
    the top ``k`` only if it is among the basket's first ``k + 1`` items in sort order. For all other partners, a
    single lookup accounts for that basket.
    """
    partners = basket_items.withColumnRenamed("item", "partner")
    group_cols = [*item_stats.columns, "partner"]
    rank = F.row_number().over(Window.partitionBy("basket").orderBy("partner"))
    first_partners = partners.withColumn("place", rank).filter(F.col("place") <= k + 1)
    from_largest = item_stats.join(
        first_partners.withColumnRenamed("basket", "largest"), "largest"
    ).select(*group_cols)
    from_others = (
        lookup_join(basket_items, item_stats, "item")
        .filter("basket != largest")
        .join(partners, "basket")
    )

    candidates = from_others.unionByName(from_largest, allowMissingColumns=True).filter(
        "item != partner"
    )
    pairs = candidates.groupBy(*group_cols).agg(F.count("basket").alias("others"))
    in_largest = partners.toDF("largest", "partner").withColumn("also", F.lit(1))
    pairs = lookup_join(pairs, in_largest, ["largest", "partner"])
    return pairs.withColumn("together", F.col("others") + null_to_zero("also"))


def top_cooccurring_items(basket_items: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` co-occurring items for each item, given distinct ``(basket, item)`` rows.

    The output columns are ``item, partner, position, together, confidence, lift``. Partners are ranked by shared
    basket count, with ties broken by ascending ``partner``. Spark applies the window limits before the shuffle,
    so no single task receives all rows of a basket or an item.
    """
    basket_items = materialize(basket_items.toDF("basket", "item"))
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    largest = F.max_by("basket", F.struct("size", "basket"))
    item_stats = aggregate_by_key(
        lookup_join(basket_items, sizes, "basket"),
        "item",
        baskets=F.count("*"),
        largest=largest,
    )
    item_stats = materialize(item_stats)

    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("together"), "partner")
    )
    top_k = (
        _generate_candidate_pairs(basket_items, item_stats, k)
        .withColumn("position", rank)
        .filter(F.col("position") <= k)
    )
    support = item_stats.select(
        "item", F.col("baskets") / sizes.agg(F.count("*")).scalar()
    ).toDF("partner", "share")
    metrics = ["together / baskets AS confidence", "together / baskets / share AS lift"]
    return lookup_join(top_k, support, "partner").selectExpr(
        "item", "partner", "position", "together", *metrics
    )
