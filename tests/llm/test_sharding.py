import random
from collections import defaultdict
from datetime import date
from itertools import pairwise, product

import pytest

from orderloom.llm import reports
from orderloom.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    quantise,
    shard_manifest,
    write_shards,
)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(table, dimensions, bits):
    columns = [f"x{axis}" for axis in range(dimensions)]
    grid_df = table(
        ", ".join(f"{column} int" for column in columns),
        product(range(2**bits), repeat=dimensions),
    )
    path = sorted(
        map(tuple, grid_df.select(hilbert_index(columns, bits), *columns).collect())
    )
    assert [point[0] for point in path] == list(range(2 ** (bits * dimensions)))
    assert {
        sum(abs(a - b) for a, b in zip(p[1:], q[1:], strict=True))
        for p, q in pairwise(path)
    } == {1}


def test_quantise_returns_scaled_ranks_for_any_orderable_type(table):
    early, late = date(2020, 1, 1), date(2021, 1, 1)
    rows = [
        (None, 1e-9, early),
        ("a", 0.5, early),
        ("b", 7.0, None),
        ("é", 1e300, late),
    ]
    df = table("name string, number double, day date", rows)
    levels = df.select(*quantise(df, df.columns, 3)).collect()
    assert list(map(tuple, levels)) == [(1, 1, 4), (3, 3, 4), (5, 5, 1), (7, 7, 7)]


@pytest.fixture(scope="module")
def docs(table):
    """Return skewed documents: a third share the same coordinates, and some rows are duplicated."""
    rng = random.Random(0)
    points = [
        (500, 500) if i % 3 == 0 else (rng.randrange(1000), rng.randrange(1000))
        for i in range(6000)
    ]
    rows = [(i, "é" * rng.randrange(200), x, y) for i, (x, y) in enumerate(points)]
    return table(
        "doc_id long, text string, x int, y int",
        rows + rows[:101] + [(None, None, None, None)],
    )


@pytest.mark.parametrize("balance", ["bytes", "rows"])
def test_shards_are_balanced_contiguous_hilbert_ranges(docs, balance):
    rows = (
        hilbert_shards(docs, 24, ["x", "y"], balance).orderBy("shard", "slot").collect()
    )
    shard_weights = defaultdict(list)
    for row in rows:
        assert (
            row.slot == len(shard_weights[row.shard])
            and row.size == len((row.text or "").encode()) + 8
        )
        shard_weights[row.shard].append(row.size if balance == "bytes" else 1)
    assert list(shard_weights) == list(range(24)) and len(rows) == docs.count()
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(rows))
    totals = [sum(weights) for weights in shard_weights.values()]
    assert all(
        abs(total - sum(totals) / 24) < max(map(max, shard_weights.values()))
        for total in totals
    )


def test_either_dimension_prunes_most_shards_regardless_of_partitioning(
    spark, docs, configure, tmp_path
):
    write_shards(hilbert_shards(docs, 64, ["x", "y"]), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    manifest = shard_manifest(written_df, ["x", "y"]).collect()
    for column in "xy":
        assert (
            sum(row[f"min_{column}"] <= 210 <= row[f"max_{column}"] for row in manifest)
            <= 16
        )

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    resharded_df = hilbert_shards(docs.repartition(5), 64, ["x", "y"]).select(
        written_df.columns
    )
    assert sorted(resharded_df.collect(), key=repr) == sorted(
        written_df.collect(), key=repr
    )


def test_shard_assignments_report_uses_no_python_udfs(spark, sample_dir):
    report_df = reports.shard_assignments(spark, sample_dir)
    assert [dtype for _, dtype in report_df.dtypes[:7]] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    assert {row.shard for row in report_df.collect()} == set(range(24))
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
