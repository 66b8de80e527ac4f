"""Tests that collision counting achieves high nearest-neighbour recall while verifying few candidates."""

import numpy as np
import pytest

from shelfshift.llm.neighbours import CollisionIndex, IndexSettings, nearest_neighbours
from tests.llm.brute_force import nearest

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(("length", "clusters"), [(64, 0), (64, 40), (3, 0), (300, 40)])
def test_search_has_high_recall_and_low_verification_rate(length, clusters):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(8000, length))
    if clusters:
        vectors += 2 * rng.normal(size=(clusters, length))[np.arange(8000) % clusters]
    index = CollisionIndex(np.arange(8000), vectors, IndexSettings())
    hits = 0
    for query in range(60):
        top_match, *neighbours = index.search(vectors[query], 6)[0]
        assert top_match == query
        hits += len({idx for idx, _ in nearest(vectors, query, 5)} & set(neighbours))
    assert hits / 300 >= 0.9
    assert index.verified < 0.25 * 60 * 8000


def test_scores_are_exact_and_ranked_across_shards_and_query_blocks(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(1500, 32)) * np.arange(1, 1501)[:, None]
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    settings = IndexSettings(shard_rows=400, block_queries=8)
    rows = sorted(
        nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 5, settings).collect()
    )

    assert [row[:2] for row in rows] == [
        (query, rank) for query in range(0, 1500, 50) for rank in range(1, 6)
    ]
    cosines = {
        query: dict(nearest(vectors, query, 1500)) for query in range(0, 1500, 50)
    }
    assert all(
        row.score == pytest.approx(cosines[row.query_id][row.vec_id], abs=1e-14)
        for row in rows
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    assert (
        np.mean([row.vec_id in list(cosines[row.query_id])[:5] for row in rows]) >= 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [-1.0, 0.0]),
        (2, [0.0, 1e-200]),
        (1, [1e200, 0.0]),
    ]
    df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    conflicting_df = df.selectExpr("*", "'x' AS score", "'x' AS shard", "'x' AS rank")
    rows = nearest_neighbours(
        conflicting_df, conflicting_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    ).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    df = spark.createDataFrame(
        [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(600)], SCHEMA
    )
    rows = nearest_neighbours(
        df, df.filter("vec_id = 2"), 5, IndexSettings(shard_rows=100)
    ).collect()
    assert [row.vec_id for row in sorted(rows)] == [0, 1, 3, 4, 5]


def test_returns_neighbours_for_each_copy_of_heavily_duplicated_vector(
    spark, many_partitions
):
    vectors = np.random.default_rng(2).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    rows = sorted(
        nearest_neighbours(
            df, df.filter("vec_id % 3 = 0"), 5, IndexSettings(shard_rows=100)
        ).collect()
    )
    duplicate_ids = range(0, 900, 3)
    assert [(row.query_id, row.vec_id) for row in rows] == [
        (query, neighbour)
        for query in duplicate_ids
        for neighbour in [i for i in duplicate_ids if i != query][:5]
    ]


def test_breaks_ties_between_scaled_vectors_across_three_search_rounds(spark):
    df = spark.createDataFrame(
        [(vec_id, [3.0 * 2**vec_id, -4.0 * 2**vec_id]) for vec_id in range(400)], SCHEMA
    )
    rows = nearest_neighbours(
        df, df.filter("vec_id = 2"), 5, IndexSettings(shard_rows=20)
    ).collect()
    assert [row.vec_id for row in sorted(rows)] == [0, 1, 3, 4, 5]


def test_score_threshold_prunes_most_verifications_in_near_duplicate_shard():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=64) + 1e-3 * rng.normal(size=(4000, 64))
    index = CollisionIndex(np.arange(4000), vectors, IndexSettings())
    hits = 0
    for query in range(40):
        expected_ids, cosines = zip(*nearest(vectors, query, 5))
        actual_ids, scores = index.search(vectors[query], 6, floor=cosines[-1] - 1e-14)
        assert scores.min() >= cosines[-1] - 1e-14
        hits += len(set(expected_ids) & set(actual_ids))
    assert hits / 200 >= 0.9
    assert index.verified < 0.1 * 40 * 4000


def test_deduplicates_neighbour_ids_and_excludes_self_matches(spark):
    rows = [
        *((0, [1.0, n / 100]) for n in range(4)),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.1]),
        (2, [0.0, 1.0]),
    ]
    df = spark.createDataFrame([*rows, (3, [-1.0, 0.0])], SCHEMA)
    neighbours = sorted(nearest_neighbours(df, df.filter("vec_id = 0"), 2).collect())
    assert [row[:3] for row in neighbours] == [(0, 1, 1), (0, 2, 2)] and neighbours[
        0
    ].score == 1.0


def test_empty_vectors_or_queries_return_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [2.0])], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        nearest_neighbours(df, empty_df, 5).count()
        == nearest_neighbours(empty_df, df, 5).count()
        == 0
    )


@pytest.mark.parametrize("spread", [0.02, 3.0])
def test_search_scans_only_entries_in_final_windows_exactly_once(spread, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(100, 32))[np.arange(3000) % 100] + spread * rng.normal(
        size=(3000, 32)
    )
    index = CollisionIndex(np.arange(3000), vectors, IndexSettings())
    radii = []
    original_windows = index._windows

    def spy_on_windows(centres, radius):
        radii.append(radius)
        return original_windows(centres, radius)

    monkeypatch.setattr(index, "_windows", spy_on_windows)
    projections = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ index.directions.T
    )
    for query in range(10):
        scanned_before = index.touched
        index.search(vectors[query], 6)
        in_window = np.abs(projections - projections[query]) < 1.4 * radii[-1]
        assert index.touched - scanned_before == in_window.sum() < in_window.size
