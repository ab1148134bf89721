import math
import random
from collections import Counter

import pytest

from orderloom.llm import reports
from orderloom.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    plan_mix,
    add_source_targets,
)

SOURCE_SCHEMA = "source string, source_size long"


def reference_allocation(sizes, weights, total):
    """Allocate the total by weight, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while uncapped := [name for name in sizes if name not in capped]:
        scale = (total - sum(capped.values())) / sum(weights[name] for name in uncapped)
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("budget", [0.3, 1, 5])
def test_targets_match_reference_allocation(table, budget):
    sizes = {"": 40, "B": 5000, "a": 0, "b": 7, "c": 300, "é": 420, "😀": 900, None: 60}
    weights = {name: 1 + index % 3 for index, name in enumerate(sizes)}
    targets = add_source_targets(
        table(SOURCE_SCHEMA, sizes.items()), cycling_weights([1, 2, 3]), budget, 3
    )
    expected = reference_allocation(sizes, weights, budget * sum(sizes.values()))
    assert {row.source: row.target for row in targets.collect()} == pytest.approx(
        expected
    )


def test_targets_for_many_sources_match_reference_across_partitions(table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    sizes = {
        f"host{number:05}": int(rng.lognormvariate(4, 2)) for number in range(5000)
    } | {None: 70}
    weights = {name: (0.1, 2, 3.5)[index % 3] for index, name in enumerate(sizes)}
    targets = add_source_targets(
        table(SOURCE_SCHEMA, sizes.items()).repartition(4),
        cycling_weights([0.1, 2, 3.5]),
        1,
        3,
    )
    expected = reference_allocation(sizes, weights, sum(sizes.values()))
    assert {row.source: row.target for row in targets.collect()} == pytest.approx(
        expected
    )
    assert len(targets.inputFiles()) > 1


def test_targets_are_zero_without_positive_weights(table):
    targets = add_source_targets(
        table(SOURCE_SCHEMA, [("a", 50), (None, 10)]), named_weights({"a": -1}), 1, 3
    )
    assert {row.target for row in targets.collect()} == {0}


def test_unlisted_sources_get_zero_target(table):
    sources = table(SOURCE_SCHEMA, [("a", 50), ("b", 10), ("c", 30), (None, 10)])
    targets = add_source_targets(sources, named_weights({"a": 1, "b": 1}), 1, 3)
    assert {row.source: row.target for row in targets.collect()} == {
        "a": 70,
        "b": 30,
        "c": 0,
        None: 0,
    }


@pytest.fixture(scope="module")
def docs(table):
    rng = random.Random(0)
    sources = rng.choices(["hot", "mid", "", "tiny", None], [60, 20, 12, 1, 7], k=4000)
    rows = [
        (i, "w\t" * int(rng.lognormvariate(3, 1.2)), source)
        for i, source in enumerate(sources)
    ]
    return table(
        "doc_id long, text string, source string",
        rows + rows[:200] + [(-1, None, "wordless")],
    )


def test_each_source_meets_its_target_within_one_document(docs):
    rows = plan_mix(docs, cycling_weights([1, 2, 3])).collect()
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        rate = source_rows[0].target / (source_rows[0].source_size or 1)
        assert source_rows[0].source_size == sum(
            len((row.text or "").split()) for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_mix_matches_plan_regardless_of_partitioning_and_varies_with_seed(
    docs, configure
):
    weights = cycling_weights([1, 2, 3])
    planned_copies = Counter()
    for row in plan_mix(docs, weights).collect():
        planned_copies[row.doc_id] += row.copies
    assert (
        Counter(row.doc_id for row in mix_sources(docs, weights, seed=1).collect())
        != planned_copies
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        Counter(
            row.doc_id for row in mix_sources(docs.repartition(5), weights).collect()
        )
        == planned_copies
    )


def test_report_allocates_full_word_budget_without_python_udfs(spark, sample_dir):
    report = reports.source_mix(spark, sample_dir)
    rows = report.collect()
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(row.taken <= 3 * row.size for row in rows)
    assert "Python" not in report._jdf.queryExecution().executedPlan().toString()
