import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.tiles import (
    build_non_core_tiles,
    filter_shared_groups,
    spanning_links,
    mark_core_membership,
)
from tests.llm.corpora import reference_connected_components


def test_members_exceeding_block_weight_are_replicated_once_per_pair(table):
    members_df = table(
        "group long, id long, label long, weight long",
        [(0, i, i, 1000) for i in range(3)],
    )
    tiled_df = build_non_core_tiles(mark_core_membership(members_df, block_weight=10))
    tiles = [
        set(row.ids)
        for row in tiled_df.groupBy("low", "high")
        .agg(F.collect_list("id").alias("ids"))
        .collect()
    ]
    assert sum(map(len, tiles)) <= 9
    assert all(any(pair <= tile for tile in tiles) for pair in ({0, 1}, {0, 2}, {1, 2}))


@pytest.mark.parametrize(
    ("size", "weight"),
    [(2000, 1), (40, 50_000)],
    ids=["fits_one_block", "each_over_a_block"],
)
def test_similar_members_are_split_across_tasks_with_bounded_read_amplification(
    spark, size, weight
):
    rows_read = spark.sparkContext.accumulator(0)

    def build_match_all_predicate(rows, bounds):
        assert np.diff(bounds).max() < size / 4
        rows_read.add(len(rows))
        return lambda left, right: np.ones(len(left), bool)

    members_df = filter_shared_groups(
        spark.range(size).selectExpr("7L AS group", "id", f"{weight} AS weight")
    )
    edges = spanning_links(
        members_df, build_match_all_predicate, block_weight=2000
    ).collect()
    assert set(reference_connected_components(range(size), edges).values()) == {0}
    assert rows_read.value <= 2 * size
