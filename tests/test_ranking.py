"""Tests that ranks and quantiles stay exact when a group spans many partitions."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfshift.operators.batches import map_groups
from shelfshift.operators.ranking import (
    exact_quantiles,
    with_row_number,
    top_n_per_group,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows (most share a group, a third share a value), including a null group and a single-row group."""
    rng = random.Random(3)
    values = [rng.choice([7.0, None, rng.uniform(-50, 50)]) for _ in range(600)]
    return [
        (row_id, rng.choice(["hot"] * 5 + ["cold", None]), value)
        for row_id, value in enumerate(values)
    ] + [(600, "single", 1.5)]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, team STRING, value DOUBLE")


def test_row_numbers_are_consecutive_within_each_group(table, rows):
    result = with_row_number(
        table, [F.desc_nulls_last("value"), "id"], per=["team"]
    ).collect()
    for team in ("hot", "cold", "single", None):
        expected = sorted(
            (value is None, -(value or 0), row_id)
            for row_id, row_team, value in rows
            if row_team == team
        )
        actual = sorted((row.position, row.id) for row in result if row.team == team)
        assert actual == list(enumerate((row_id for *_, row_id in expected), start=1))


def test_quantiles_match_numpy(table, rows):
    probabilities = dict(least=0, tenth=0.1, median=0.5, upper=0.75, greatest=1)
    result = exact_quantiles(table, "value", probabilities, per=["team"]).collect()
    assert len(result) == 4
    for team, *quantiles in result:
        values = [
            value
            for _, row_team, value in rows
            if row_team == team and value is not None
        ]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-12
        )


def test_median_interpolates_across_partitions(spark):
    df = spark.createDataFrame([(1.0,), (4.0,)], "value DOUBLE")
    assert exact_quantiles(df, "value", dict(median=0.5)).first().median == 2.5


def test_top_n_without_grouping_keys(table):
    assert [
        (row.position, row.id) for row in top_n_per_group(table, 3, ["-id"]).collect()
    ] == [(1, 600), (2, 599), (3, 598)]


def test_map_groups_passes_complete_sorted_groups(spark):
    def summarize_groups(groups):
        in_order = np.diff(groups["id"], prepend=-1) > 0
        in_order[groups.starts] = True
        yield dict(
            team=groups["team"][groups.starts],
            size=groups.sizes,
            ordered=groups.sum(in_order),
        )

    teams = np.minimum(np.arange(60_000) % 300, 100)
    df = spark.createDataFrame(pa.table(dict(id=np.arange(len(teams)), team=teams)))
    result_df = map_groups(
        df,
        ["team"],
        ["id"],
        summarize_groups,
        "team BIGINT, size BIGINT, ordered BIGINT",
        450,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (team, size, size) for team, size in enumerate(np.bincount(teams))
    ]
