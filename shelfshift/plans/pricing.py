"""Price transfers using the retail chain's route cost and distance tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfshift.cluster import run_concurrently
from shelfshift.functions import columns
from shelfshift.sources.tables import ROUTE_KEY

# Fallback unit prices for routes missing from the cost table: a per-km rate, or a penalty if the
# distance is also unknown.
FALLBACK_PRICE_PER_KM = 1000
UNKNOWN_ROUTE_PRICE = 999_999

UNIT_PRICE_EXPR = f"coalesce(cost_per_unit, {FALLBACK_PRICE_PER_KM} * distance_km, {UNKNOWN_ROUTE_PRICE})"


@dataclass(frozen=True)
class Routes:
    """The distance and cost tables, each with at most one row per route.

    With up to `matrix_stores` stores, planners use two broadcast matrices of at most 32 MB each
    and never enumerate store pairs. With more stores they join the tables. They also join if `scope`
    specifies extra join keys, which let multiple datasets have separate routes.
    When joining, a product with more than `task_pairs` source-destination pairs is planned iteratively across tasks.
    """

    distances: DataFrame
    costs: DataFrame
    scope: tuple[str, ...] = ()
    matrix_stores: int = 2000
    task_pairs: int = 1_000_000

    @cached_property
    def few_stores(self) -> list[int] | None:
        """Sorted distinct store ids from both tables, or None if `scope` is set or the count exceeds `matrix_stores`."""
        if self.scope:
            return None
        route_keys = self.distances.select(*ROUTE_KEY).union(
            self.costs.select(*ROUTE_KEY)
        )
        store_ids = route_keys.selectExpr(
            "explode(array(from_store_id, to_store_id)) AS store_id"
        ).distinct()
        rows = store_ids.limit(self.matrix_stores + 1).collect()
        return (
            sorted(row.store_id for row in rows)
            if len(rows) <= self.matrix_stores
            else None
        )

    @cached_property
    def matrices(self) -> Broadcast | None:
        """Broadcast `stores`, `distance` and `cost` arrays for use with `get_matrix_indices`. Unknown values are NaN."""
        if self.few_stores is None:
            return None
        spark = self.costs.sparkSession
        stores = np.array(self.few_stores, dtype=np.int64)

        def to_dense_matrix(df: DataFrame, value_col: str) -> np.ndarray:
            source, target, values = (
                column.to_numpy()
                for column in df.select(*ROUTE_KEY, value_col).toArrow().columns
            )
            matrix = np.full((len(stores) + 1, len(stores) + 1), np.nan)
            matrix[
                get_matrix_indices(stores, source), get_matrix_indices(stores, target)
            ] = values
            return matrix

        distance, cost = run_concurrently(
            spark,
            lambda: to_dense_matrix(self.distances, "distance_km"),
            lambda: to_dense_matrix(self.costs, "cost_per_unit"),
        )
        return spark.sparkContext.broadcast((stores, distance, cost))

    def lists(self, store_col: str) -> str:
        """Build a SQL predicate for membership in `few_stores`, which bounds the number of gaps per product."""
        return f"{store_col} IN ({', '.join(map(str, self.few_stores)) or 'NULL'})"

    def loaded(self) -> "Routes":
        """Eagerly load `matrices` and return self, for use by concurrent planners."""
        _ = self.matrices
        return self

    def attach(self, transfers: DataFrame) -> DataFrame:
        """Left join each transfer to its route's `distance_km` and `cost_per_unit`, null where unknown."""
        join_keys = [*self.scope, *ROUTE_KEY]
        return (
            transfers.drop("distance_km")
            .join(self.distances, join_keys, "left")
            .join(self.costs, join_keys, "left")
        )

    def usable(self) -> DataFrame:
        """Return the routes with a positive cost, including their distance where known."""
        return self.costs.filter("cost_per_unit > 0").join(
            self.distances, [*self.scope, *ROUTE_KEY], "left"
        )

    def rates(self) -> DataFrame:
        """Return the per-unit `rate` for every route in either table."""
        join_keys = [*self.scope, *ROUTE_KEY]
        return self.costs.join(self.distances, join_keys, "full").select(
            *join_keys, *columns(rate=UNIT_PRICE_EXPR)
        )


def get_matrix_indices(stores: np.ndarray, store_ids: np.ndarray) -> np.ndarray:
    """Map store ids to matrix indices. Unknown stores map to the last row or column, which is all NaN."""
    return np.where(
        np.isin(store_ids, stores), np.searchsorted(stores, store_ids), len(stores)
    )


def price_transfers(transfers: DataFrame, routes: Routes) -> DataFrame:
    """Set `distance_km` and `transport_cost` from the route tables. Routes missing from both tables cost 0."""
    other_cols = [
        column
        for column in transfers.columns
        if column not in ("distance_km", "transport_cost")
    ]
    cost_expr = f"coalesce(units * cost_per_unit, distance_km * {FALLBACK_PRICE_PER_KM} * units, 0)"
    return routes.attach(transfers).select(
        *other_cols,
        *columns(distance_km="coalesce(distance_km, 0)", transport_cost=cost_expr),
    )


def fitness(
    transfers: DataFrame, routes: Routes, per: Sequence[str] = ("plan_id",)
) -> DataFrame:
    """Compute each plan's transport cost, penalising unknown routes, and count its transfers by pricing method."""
    return (
        routes.attach(transfers)
        .groupBy(*per)
        .agg(
            *columns(
                fitness=f"sum(units * {UNIT_PRICE_EXPR})",
                priced_by_cost="count(cost_per_unit)",
                priced_by_distance="count_if(cost_per_unit IS NULL AND distance_km IS NOT NULL)",
                penalised="count_if(cost_per_unit IS NULL AND distance_km IS NULL)",
                transfers="count(*)",
            )
        )
    )
