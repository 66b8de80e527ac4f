"""Tests for the evolutionary search: invariants, determinism and each step against a Python reference."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from shelfshift.jobs import sql
from shelfshift.plans.variation import run_tournaments
from tests.brute_force import Chain


@pytest.fixture(scope="module")
def chain(odd_folder):
    return Chain.of(odd_folder)


def group_rows(rows, *keys, order_by="position"):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.mark.parametrize("population", [1, 2, 400])
def test_tournaments_sample_uniformly_and_select_fittest_plan(spark, population):
    fitness = {10 * i: float(i % 7) for i in range(population)}
    rows = run_tournaments(
        spark.createDataFrame(fitness.items(), "plan_id LONG, fitness DOUBLE")
    ).collect()
    assert sorted(row.slot for row in rows) == list(range(1, population + 1))
    for row in rows:
        assert row.entrants == sorted(set(row.entrants)) and len(row.entrants) == min(
            3, population
        )
        assert (row.winner_fitness, row.winner_plan_id) == min(
            (fitness[plan_id], plan_id) for plan_id in row.entrants
        )
    bucket_counts = Counter(plan_id // 1000 for row in rows for plan_id in row.entrants)
    assert max(bucket_counts.values()) < 1.3 * min(bucket_counts.values())
