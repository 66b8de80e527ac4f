"""Pure-Python reference implementation of the planning rules, used to verify the distributed versions."""

from collections import Counter
from collections.abc import Iterable

from shelfshift.jobs import sql
from tests.support import fetch_rows

Item = tuple[int, int]
Move = tuple[int, int, int, int]


class Chain:
    """A retail chain's excess and need by (store, product), and distance and cost by (source, destination)."""

    def __init__(
        self, excess: dict[Item, int], need: dict[Item, int], distance: dict, cost: dict
    ):
        self.excess = excess
        self.need = need
        self.distance = distance
        self.cost = cost

    @classmethod
    def of(cls, folder: str) -> "Chain":
        def load_lookup(
            table: str, key_cols: str, value_col: str, condition: str
        ) -> dict:
            rows = fetch_rows(
                folder,
                f"SELECT {key_cols}, {value_col} FROM {table} WHERE {value_col} {condition}",
            )
            return {(first_id, second_id): value for first_id, second_id, value in rows}

        analysis_sql = f"({sql.load_statement('inventory_analysis')})"
        return cls(
            load_lookup(analysis_sql, "store_id, product_id", "excess_units", "> 0"),
            load_lookup(analysis_sql, "store_id, product_id", "needed_units", "> 0"),
            load_lookup(
                "store_distances",
                "from_store_id, to_store_id",
                "distance_km",
                "IS NOT NULL",
            ),
            load_lookup(
                "transport_costs",
                "from_store_id, to_store_id",
                "cost_per_unit",
                "IS NOT NULL",
            ),
        )

    def greedy(self) -> list[tuple]:
        """Return the rule-based plan as (source, destination, product, units, distance, cost) tuples."""
        remaining_excess, moves = dict(self.excess), []
        for (target, product), remaining_need in sorted(
            self.need.items(), key=lambda entry: (-entry[1], entry[0])
        ):
            candidates = sorted(
                (self.distance.get((source, target), float("inf")), -units, source)
                for (source, excess_product), units in self.excess.items()
                if excess_product == product and self.cost.get((source, target), 0) > 0
            )
            for *_, source in candidates:
                if units := min(remaining_need, remaining_excess[source, product]):
                    remaining_need -= units
                    remaining_excess[source, product] -= units
                    route = source, target
                    moves.append(
                        (
                            *route,
                            product,
                            units,
                            self.distance.get(route, 0.0),
                            units * self.cost[route],
                        )
                    )
        return moves

    def granted(self, moves: Iterable[Move]) -> list[int]:
        """Return the units allocated to each (source, destination, product, units) move after plan repair."""
        excess = Counter(self.excess)
        need = Counter(self.need)
        allocations = []
        for source, target, product, units in moves:
            units = max(min(units, excess[source, product], need[target, product]), 0)
            excess[source, product] -= units
            need[target, product] -= units
            allocations.append(units)
        return allocations

    def is_feasible(self, moves: list[Move]) -> bool:
        return all(
            0 < move[3] == units for move, units in zip(moves, self.granted(moves))
        )

    def fitness(self, moves: Iterable[Move]) -> float:
        def get_unit_cost(route):
            return self.cost.get(
                route,
                1000 * self.distance[route] if route in self.distance else 999_999,
            )

        return sum(
            units * get_unit_cost((source, target))
            for source, target, _, units in moves
        )


def to_moves(rows: Iterable) -> list[Move]:
    """Convert a plan's Spark rows or CSV records to `Move` tuples."""
    return [
        tuple(
            int(row[name])
            for name in ("from_store_id", "to_store_id", "product_id", "units")
        )
        for row in rows
    ]
