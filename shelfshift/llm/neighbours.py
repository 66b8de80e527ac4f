"""Approximate nearest neighbour search by collision counting (query-aware LSH; Huang et al., 2015).

The index stores the unit vectors in one sorted array per random projection. A vector collides with a query
in a projection if it falls in a window centred on the query. The windows widen with the search radius,
which avoids building an index per radius, and each iteration scans only the newly covered entries.
Vectors with enough collisions are scored exactly, and the search stops once enough of them lie within
the radius.

The vectors are indexed in shards, and each search round covers more shards than the last. The neighbours found
so far set a query's radius for the next round, so later shards need one iteration and return only improvements.
"""

import math
from dataclasses import dataclass
from itertools import batched
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshift.cluster import stage, get_num_partitions
from shelfshift.llm.frames import make_batch_builder, project

# `point` identifies a distinct query vector.
_MATCHES_SCHEMA = "point long, vec_id long, score double"

# Each round multiplies the total number of shards searched by this factor.
_ROUND_GROWTH_FACTOR = 16

# Query blocks shrink to keep all cores busy, but smaller blocks than this don't justify replicating a shard.
_MIN_BLOCK_SIZE = 128

# Number of ranges per batch when counting collisions, chosen so that their entries stay in the CPU cache.
_RANGE_BATCH_SIZE = 16

# Half-width of the window around the query, as a multiple of the search radius.
_SEARCH_WIDTH_FACTOR = 1.4

# Initial search radius, and its minimum and maximum growth factors per iteration.
_FIRST_RADIUS = 0.25
_LEAST_GROWTH = 1.1
_GREATEST_GROWTH = 4.0


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for indexing and searching vectors.

    A vector is scored exactly if its collision count is at most `slack` standard deviations below the count
    expected at the search radius, so a higher `slack` improves recall. More `projections` reduce false positives.
    Each task holds about `shard_rows` vectors and `block_queries` queries at a time.
    """

    projections: int = 128
    slack: float = 1.8
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.projections, self.shard_rows, self.block_queries) < 1
            or self.slack < 0
        ):
            raise ValueError(f"Not usable: {self}")


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    count: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top `count` vectors by cosine similarity: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding` columns. Scores are exact, ties are broken by the smaller id, and
    a query never matches its own id. Identical query vectors are searched once, and identical vectors are indexed
    only under the ids that can win a tie, so the cost doesn't grow with the number of duplicates.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or have a null or non-finite
    component. Only vectors of the same dimension are compared. An id that appears on several rows is returned
    once with its best score, and different queries with the same id share one result list. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if count < 1:
        raise ValueError("Ask for at least one neighbour.")
    # Fetch one extra neighbour, since the results may include the query's own id.
    fetch_count = count + 1
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors_df = stage(
        _filter_valid_vectors(vectors_df)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= fetch_count)
        .drop("copy")
    )
    queries_df = stage(
        _filter_valid_vectors(queries_df).withColumnRenamed("vec_id", "query_id")
    )
    points_df = stage(
        queries_df.select("embedding")
        .distinct()
        .withColumn("point", F.monotonically_increasing_id())
    )

    matches_df = queries_df.join(points_df, "embedding").join(
        _search_in_rounds(vectors_df, points_df, fetch_count, settings), "point"
    )
    return _top_k(matches_df.filter("vec_id != query_id"), "query_id", count)


class CollisionIndex:
    """Collision-counting LSH index over one shard of vectors.

    `touched` counts the index entries scanned across all searches, and `verified` counts the exact comparisons.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: IndexSettings):
        self.ids = ids
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        self.touched = self.verified = 0
        self.directions = _random_projections(
            settings.projections, vectors.shape[1], settings.seed
        )
        projected = self.directions @ (vectors / self.norms[:, None]).T
        order = np.argsort(projected, axis=1)
        # Offset each sorted array past the previous one, so that a single binary search covers all projections.
        self.extent = np.linalg.norm(self.directions, axis=1).max() + 1
        self.shifts = 2 * self.extent * np.arange(settings.projections)
        self.keys = (
            np.take_along_axis(projected, order, axis=1) + self.shifts[:, None]
        ).ravel()
        self.entries = order.astype(np.min_scalar_type(len(ids))).ravel()

        collision_prob = math.erf(_SEARCH_WIDTH_FACTOR / math.sqrt(2))
        expected_collisions = settings.projections * collision_prob
        self.threshold = expected_collisions - settings.slack * math.sqrt(
            expected_collisions * (1 - collision_prob)
        )

    def search(
        self, query: np.ndarray, count: int, floor: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ids and cosine scores of up to `count` neighbours scoring at least `floor`, best first."""
        query_norm = np.linalg.norm(query)
        centres = self.directions @ (query / query_norm)
        is_unverified = np.ones(len(self.ids), bool)
        collisions = np.zeros(len(self.ids), np.int64)
        starts, stops = self._windows(centres, 0.0)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        radius = _cosine_to_distance(floor) if floor > -math.inf else _FIRST_RADIUS
        while is_unverified.any():
            new_starts, new_stops = self._windows(centres, radius)
            self._collide(
                collisions, [*zip(new_starts, starts), *zip(stops, new_stops)]
            )
            starts, stops = new_starts, new_stops
            candidates = np.flatnonzero(is_unverified & (collisions >= self.threshold))
            is_unverified[candidates] = False
            self.verified += len(candidates)
            similarities = (self.vectors[candidates] * query).sum(axis=1) / (
                self.norms[candidates] * query_norm
            )
            meets_floor = similarities >= floor
            ids = np.append(ids, self.ids[candidates[meets_floor]])
            scores = np.append(scores, similarities[meets_floor])
            order = np.lexsort((ids, -scores))
            top_idx = order[
                np.sort(np.unique(ids[order], return_index=True)[1])[:count]
            ]
            ids, scores = ids[top_idx], scores[top_idx]

            if len(ids) == count:
                floor = scores[-1]
            if _cosine_to_distance(floor) <= radius:
                break
            radius = min(
                radius * self._growth(collisions, count), _cosine_to_distance(floor)
            )
        return ids, scores

    def _windows(self, centres: np.ndarray, radius: float) -> list[list[int]]:
        """Find each window's start and stop offsets in `entries` by binary search."""
        edges = (
            centres[:, None]
            + (-_SEARCH_WIDTH_FACTOR * radius, _SEARCH_WIDTH_FACTOR * radius)
        ).clip(-self.extent, self.extent)
        return np.searchsorted(self.keys, edges + self.shifts[:, None]).T.tolist()

    def _collide(
        self, collisions: np.ndarray, new_ranges: list[tuple[int, int]]
    ) -> None:
        """Increment the collision count for each entry in the newly covered ranges."""
        for range_batch in batched(new_ranges, _RANGE_BATCH_SIZE):
            rows = np.concatenate(
                [self.entries[start:stop] for start, stop in range_batch], dtype=np.intp
            )
            np.add.at(collisions, rows, 1)
            self.touched += len(rows)

    def _growth(self, collisions: np.ndarray, count: int) -> float:
        """Estimate the radius growth factor needed to reach the `count`-th neighbour, based on its collision count."""
        kth = max(len(collisions) - count, 0)
        collision_rate = (np.partition(collisions, kth)[kth] + 0.5) / (
            len(self.directions) + 1
        )
        return min(
            max(
                _SEARCH_WIDTH_FACTOR / NormalDist().inv_cdf((1 + collision_rate) / 2),
                _LEAST_GROWTH,
            ),
            _GREATEST_GROWTH,
        )


def _search_in_rounds(
    vectors_df: DataFrame, points_df: DataFrame, count: int, settings: IndexSettings
) -> DataFrame:
    """Return the top `count` matches for each query point across all shards."""
    spark = vectors_df.sparkSession
    num_points = max(points_df.count(), 1)
    num_shards = math.ceil(max(vectors_df.count(), 1) / settings.shard_rows)
    min_blocks = math.ceil(num_points / settings.block_queries)
    num_cores = spark.sparkContext.defaultParallelism
    vectors_df = vectors_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "embedding"), num_shards)
    )
    top_k_df = _top_k(
        spark.createDataFrame([], _MATCHES_SCHEMA).limit(0), "point", count
    )
    shard_range = range(1)
    while shard_range:
        min_scores_df = project(
            top_k_df.filter(F.col("rank") == count), "point", floor=F.col("score")
        )
        queries_df = points_df.join(min_scores_df, "point", "left").fillna(
            -math.inf, ["floor"]
        )
        num_blocks = max(
            min_blocks,
            min(num_cores // len(shard_range), num_points // _MIN_BLOCK_SIZE),
        )
        matches_df = _search_cells(
            _cells(vectors_df, queries_df, shard_range, num_blocks), count, settings
        )
        top_k_df = stage(
            _top_k(matches_df.unionByName(top_k_df.drop("rank")), "point", count)
        )
        shard_range = range(
            shard_range.stop, min(shard_range.stop * _ROUND_GROWTH_FACTOR, num_shards)
        )
    return top_k_df


def _cells(
    vectors_df: DataFrame, points_df: DataFrame, shard_range: range, num_blocks: int
) -> DataFrame:
    """Replicate vectors and query points so that every shard in `shard_range` is paired with every query block."""
    indexed_df = vectors_df.filter(
        F.col("shard").between(shard_range[0], shard_range[-1])
    )
    indexed_df = indexed_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    queries_df = points_df.withColumn("block", F.pmod(F.xxhash64("point"), num_blocks))
    queries_df = queries_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(shard_range[0]), F.lit(shard_range[-1])))
    )
    return indexed_df.unionByName(queries_df, allowMissingColumns=True).withColumn(
        "length", F.size("embedding")
    )


def _search_cells(
    cells_df: DataFrame, count: int, settings: IndexSettings
) -> DataFrame:
    make_batch = make_batch_builder(_MATCHES_SCHEMA)
    group_keys = ["shard", "block", "length"]

    def search_cell(cell: pa.Table) -> pa.Table:
        queries = cell.filter(cell["point"].is_valid())
        vectors = cell.filter(cell["point"].is_null())
        matches = {"point": [], "vec_id": [], "score": []}
        if len(queries) and len(vectors):
            index = CollisionIndex(
                vectors["vec_id"].to_numpy(), _to_scaled_matrix(vectors), settings
            )
            for point_id, floor, query in zip(
                queries["point"].to_pylist(),
                queries["floor"].to_pylist(),
                _to_scaled_matrix(queries),
            ):
                ids, scores = index.search(query, count, floor)
                matches["point"] += [point_id] * len(ids)
                matches["vec_id"] += ids.tolist()
                matches["score"] += scores.tolist()
        return pa.Table.from_batches([make_batch(**matches)])

    return (
        cells_df.repartition(get_num_partitions(cells_df.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(search_cell, _MATCHES_SCHEMA)
    )


def _top_k(matches_df: DataFrame, group_col: str, count: int) -> DataFrame:
    """Return the `count` highest-scoring ids for each value of `group_col`, with their `rank`."""
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = (
        matches_df.groupBy(group_col, "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", rank)
    )
    return ranked_df.filter(F.col("rank") <= count).select(
        group_col, "rank", "vec_id", "score"
    )


def _cosine_to_distance(cosine: float) -> float:
    """Return the Euclidean distance of two unit vectors, plus a rounding tolerance so duplicates stay in the window."""
    return math.sqrt(max(2 - 2 * cosine, 0)) + 1e-7


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = project(
        df,
        vec_id=F.col("vec_id").cast("long"),
        embedding=F.col("embedding").cast("array<double>"),
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return typed_df.filter(is_valid).distinct()


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Stack the embeddings, scaling each by a power of two to avoid overflow when squaring. Cosines are unchanged."""
    vectors = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _random_projections(count: int, dim: int, seed: int) -> np.ndarray:
    """Generate Gaussian vectors that are orthogonal within groups, which reduces the variance of collision counts."""
    rng = np.random.default_rng(seed)
    group_size = min(count, dim)
    bases = [
        np.linalg.qr(rng.standard_normal((dim, group_size)))[0].T
        for _ in range(math.ceil(count / group_size))
    ]
    return np.concatenate(bases)[:count] * np.sqrt(rng.chisquare(dim, (count, 1)))
