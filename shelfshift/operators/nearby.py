"""Find routes between stores within a radius using a spatial grid join instead of a cross join.

Stores are mapped to the unit sphere and assigned to a 3D grid whose cell size is the chord length of the radius.
Any two stores within the radius then fall in the same cell or adjacent cells. Unlike a latitude/longitude grid,
this has no discontinuity at the antimeridian and no distortion at the poles.
"""

import math
from itertools import product

from pyspark.sql import DataFrame

from shelfshift.cluster import materialize_small, get_num_partitions
from shelfshift.functions import columns, geo
from shelfshift.operators.routes import TILE_STORES, select_route_endpoint, with_tariff
from shelfshift.settings import SettingError
from shelfshift.sources.tables import ROUTE_KEY

_CELL_KEY = ["x", "y", "z"]
_TILE_KEY = [*_CELL_KEY, "from_band", "to_band"]

# Pad cells by a few millimetres so that rounding can't drop a pair of stores exactly one radius apart.
_MARGIN = 1e-9


def find_routes_within_radius(
    stores: DataFrame, radius_km: float, tile_stores: int = TILE_STORES
) -> DataFrame:
    """Return the distance and unit cost of every route of at most `radius_km` between two different stores.

    Stores with a missing coordinate are excluded.
    """
    routes = with_tariff(
        find_neighbouring_pairs(stores, radius_km, tile_stores).filter(
            "from_store_id != to_store_id"
        )
    )
    return routes.filter(routes.distance_km <= radius_km).select(
        *ROUTE_KEY, "distance_km", "cost_per_unit"
    )


def find_neighbouring_pairs(
    stores: DataFrame, radius_km: float, tile_stores: int = TILE_STORES
) -> DataFrame:
    """Return each ordered store pair in the same or adjacent cells once, with its `select_route_endpoint` columns.

    To limit skew, dense cells such as large cities are joined in tiles of about `tile_stores` stores per side.
    """
    if not radius_km >= 0:
        raise SettingError("The greatest distance must not be negative.")
    cell_size = (
        2 * math.sin(min(radius_km / geo.EARTH_RADIUS_KM, math.pi) / 2) + _MARGIN
    )
    geocoded = stores.dropna(subset=["latitude", "longitude"])

    def assign_cells(side: str) -> DataFrame:
        point = geo.unit_vector(f"{side}_latitude", f"{side}_longitude")
        cell = {
            axis: f"floor({value} / {cell_size}D)"
            for axis, value in zip(_CELL_KEY, point)
        }
        return select_route_endpoint(geocoded, side).select("*", *columns(**cell))

    neighbour_cells = ", ".join(
        f"x + {x}, y + {y}, z + {z}" for x, y, z in product((-1, 0, 1), repeat=3)
    )
    destinations = assign_cells("to")
    origins = assign_cells("from").selectExpr(
        *select_route_endpoint(geocoded, "from").columns,
        f"stack(27, {neighbour_cells}) AS (x, y, z)",
    )
    band_counts = columns(
        from_bands=f"ceil(count_if(visits) / {tile_stores})",
        to_bands=f"ceil(count_if(NOT visits) / {tile_stores})",
    )
    cell_entries = origins.selectExpr(*_CELL_KEY, "true AS visits").union(
        destinations.selectExpr(*_CELL_KEY, "false")
    )
    cells = materialize_small(
        cell_entries.groupBy(*_CELL_KEY).agg(*band_counts).filter("to_bands > 0")
    )

    def partition_by_tile(
        endpoints: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64({side}_store_id), {side}_bands) AS {side}_band"
        replicate_expr = (
            f"explode(sequence(0L, {other_side}_bands - 1)) AS {other_side}_band"
        )
        salted = endpoints.join(cells, _CELL_KEY).selectExpr(
            *endpoints.columns, salt_expr, replicate_expr
        )
        return salted.repartition(get_num_partitions(stores.sparkSession), *_TILE_KEY)

    return (
        partition_by_tile(origins, "from", "to")
        .join(partition_by_tile(destinations, "to", "from").hint("merge"), _TILE_KEY)
        .drop(*_TILE_KEY)
    )
