"""Build route tables from coordinates, convert them to square matrices, and find missing routes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import materialize, materialize_small, get_num_partitions
from shelfshift.functions import columns, geo, literal
from shelfshift.operators.ranking import exact_quantiles
from shelfshift.sources.tables import ROUTE_KEY

# Number of stores per side of a distance matrix tile; a tile has at most about a million routes.
TILE_STORES = 1000


def select_route_endpoint(stores: DataFrame, end: str) -> DataFrame:
    """Select each store's id, city and coordinates, prefixing the column names with `end` ('from' or 'to')."""
    return stores.selectExpr(
        *(
            f"{name} AS {end}_{name}"
            for name in ("store_id", "city", "latitude", "longitude")
        )
    )


def with_tariff(routes: DataFrame) -> DataFrame:
    """Add `distance_km` and `cost_per_unit` to rows that have the `select_route_endpoint` columns for both ends."""
    distance = geo.haversine_km(
        "from_latitude", "from_longitude", "to_latitude", "to_longitude"
    )
    unit_cost = geo.unit_transport_cost("distance_km", "from_city", "to_city")
    return routes.select(
        "*", *columns(distance_km=f"IF(from_store_id = to_store_id, 0D, {distance})")
    ).select(
        "*",
        *columns(cost_per_unit=f"IF(from_store_id = to_store_id, NULL, {unit_cost})"),
    )


def build_routes_from_coordinates(stores: DataFrame) -> DataFrame:
    """Build the full distance and cost matrix, with one row per ordered pair of stores.

    The matrix is split into square tiles and joined on the tile key, so the work is distributed evenly
    across the cluster and the store list doesn't have to fit in one task.
    """
    num_bands = stores.count() // TILE_STORES + 1
    num_partitions = min(num_bands * num_bands, get_num_partitions(stores.sparkSession))

    def assign_tiles(end: str, other_end: str) -> DataFrame:
        return select_route_endpoint(stores, end).selectExpr(
            "*",
            f"pmod(hash({end}_store_id), {num_bands}) AS {end}_band",
            f"explode(sequence(0, {num_bands - 1})) AS {other_end}_band",
        )

    tile_key = ["from_band", "to_band"]
    pairs = (
        assign_tiles("from", "to")
        .repartition(num_partitions, *tile_key)
        .join(assign_tiles("to", "from"), tile_key)
    )
    return with_tariff(pairs).select(*ROUTE_KEY, "distance_km", "cost_per_unit")


def to_matrix_cells(distances: DataFrame, costs: DataFrame) -> DataFrame:
    """Union both route tables in long format: `matrix` ('distance' or 'cost'), route key and `cell`."""
    return distances.selectExpr(
        "'distance' AS matrix", *ROUTE_KEY, "distance_km AS cell"
    ).union(costs.selectExpr("'cost' AS matrix", *ROUTE_KEY, "cost_per_unit AS cell"))


def to_square_matrices(cells: DataFrame) -> DataFrame:
    """Return one dense row per matrix and source store, with all `to_store_ids` and their `cells`."""
    labels = _collect_matrix_labels(cells)
    col_indices = materialize_small(
        labels.selectExpr("matrix", "posexplode(to_store_ids) AS (place, to_store_id)")
    )
    sparse_rows = (
        cells.join(col_indices, ["matrix", "to_store_id"])
        .groupBy("matrix", "from_store_id")
        .agg(*columns(known="sort_array(collect_list(struct(place, cell)))"))
    )
    # Insert a null for each missing cell before a known one, then right-pad the row with nulls.
    null_cell = "CAST(NULL AS DOUBLE)"
    num_missing = "entry.place - IF(i = 0, 0, known[i - 1].place + 1)"
    filled = f"flatten(transform(known, (entry, i) -> array_append(array_repeat({null_cell}, {num_missing}), entry.cell)))"
    padded = (
        f"concat(spaced, array_repeat({null_cell}, size(to_store_ids) - size(spaced)))"
    )
    return (
        _build_label_rows(labels)
        .join(sparse_rows, ["matrix", "from_store_id"], "left")
        .select("*", *columns(spaced=f"coalesce({filled}, array())"))
        .select("matrix", "from_store_id", "to_store_ids", *columns(cells=padded))
    )


def quality(
    cells: DataFrame, matrices: Sequence[str] = ("distance", "cost")
) -> DataFrame:
    """Profile each matrix, including empty ones: shape, missing and null cell counts, and summary statistics."""
    null_count = "count(from_store_id) - count(cell)"
    diagonal_null_count = "count_if(cell IS NULL AND from_store_id = to_store_id)"
    source_count, destination_count = (f"count(DISTINCT {end})" for end in ROUTE_KEY)
    matrix_names = cells.sparkSession.range(1).select(
        *columns(matrix=f"explode(array({', '.join(map(literal, matrices))}))")
    )
    stats = (
        cells.unionByName(matrix_names, allowMissingColumns=True)
        .groupBy("matrix")
        .agg(
            *columns(
                source_stores=source_count,
                destination_stores=destination_count,
                absent_cells=f"{source_count} * {destination_count} - count(from_store_id)",
                null_cells=null_count,
                diagonal_null_cells=diagonal_null_count,
                nulls_only_on_diagonal=f"{null_count} = {diagonal_null_count}",
                valid_cells="count(cell)",
                min_value="min(cell)",
                mean_value="avg(cell)",
                max_value="max(cell)",
            )
        )
    )
    medians = exact_quantiles(cells, "cell", {"median_value": 0.5}, per=["matrix"])
    return stats.join(medians, "matrix", "left").select(
        *stats.columns[:-2], "median_value", "mean_value", "max_value"
    )


def find_unusable_routes(distances: DataFrame, costs: DataFrame) -> DataFrame:
    """Return routes between different stores in the cost matrix that lack a positive cost, with the `reason`."""
    cells = costs.selectExpr("'cost' AS matrix", *ROUTE_KEY)
    existing_routes = cells.groupBy("matrix", "from_store_id").agg(
        *columns(listed="collect_list(to_store_id)")
    )
    missing_routes = (
        _build_label_rows(_collect_matrix_labels(cells))
        .join(existing_routes, ["matrix", "from_store_id"], "left")
        .selectExpr(
            "from_store_id",
            "explode(array_except(to_store_ids, coalesce(listed, array()))) AS to_store_id",
            "'absent' AS reason",
        )
    )
    unpriced_routes = costs.filter(
        "cost_per_unit IS NULL OR cost_per_unit <= 0"
    ).selectExpr(
        *ROUTE_KEY,
        "IF(cost_per_unit IS NULL, 'null_cost', 'non_positive_cost') AS reason",
        "cost_per_unit",
    )
    return (
        unpriced_routes.unionByName(missing_routes, allowMissingColumns=True)
        .filter("from_store_id != to_store_id")
        .join(distances, ROUTE_KEY, "left")
    )


def _collect_matrix_labels(cells: DataFrame) -> DataFrame:
    """Collect the sorted, distinct endpoint store ids per matrix. Each array is the length of one matrix row."""
    endpoints = cells.selectExpr(
        "matrix", "explode(array(from_store_id, to_store_id)) AS store_id"
    )
    labels = (
        endpoints.distinct()
        .groupBy("matrix")
        .agg(*columns(to_store_ids="sort_array(collect_list(store_id))"))
    )
    return materialize(labels)


def _build_label_rows(labels: DataFrame) -> DataFrame:
    """Build one row per label with all `to_store_ids`, repartitioning before the arrays are attached."""
    sources = labels.selectExpr("matrix", "explode(to_store_ids) AS from_store_id")
    labels_by_matrix = labels.agg(
        F.expr("map_from_entries(collect_list(struct(matrix, to_store_ids)))")
    ).scalar()
    repartitioned = sources.repartition(
        get_num_partitions(labels.sparkSession), "matrix", "from_store_id"
    )
    return repartitioned.withColumn("to_store_ids", labels_by_matrix[F.col("matrix")])
