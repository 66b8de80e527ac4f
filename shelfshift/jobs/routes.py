"""Jobs that build and export the route matrices."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfshift.cluster import materialize, run_concurrently
from shelfshift.functions import columns
from shelfshift.operators import routes
from shelfshift.operators.nearby import find_routes_within_radius
from shelfshift.operators.relays import find_cheapest_paths
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.matrices import write_square_csv
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import COSTS, MATRICES, ROUTE_KEY

log = logging.getLogger(__name__)


def route_matrices(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compute the distance and cost of every route from store coordinates, and write both matrices."""
    routes_df = materialize(
        routes.build_routes_from_coordinates(DataFolder(spark, data_dir).stores)
    )
    cells = routes.to_matrix_cells(routes_df, routes_df)
    metrics = cells.groupBy("matrix").agg(
        *columns(mean="avg(cell)", maximum="max(cell)")
    )
    _, metric_rows = run_concurrently(
        spark,
        partial(_publish_matrices, cells, ResultsFolder(spark, results_dir)),
        metrics.collect,
    )
    for row in metric_rows:
        log.info(
            "The %s matrix has mean %s and maximum %s",
            row.matrix,
            row.mean,
            row.maximum,
        )
    return routes_df


def nearby_routes(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    max_distance_km: float = 100.0,
) -> DataFrame:
    """Compute routes of at most `max_distance_km` from store coordinates, and write the distance and cost tables.

    These sparse tables can replace the square matrices in the data folder when a chain is too large for them.
    """
    results = ResultsFolder(spark, results_dir)
    routes_df = materialize(
        find_routes_within_radius(DataFolder(spark, data_dir).stores, max_distance_km)
    )
    outputs = (
        (f"{table.name}.parquet", routes_df.select(*ROUTE_KEY, value_col))
        for table, value_col in MATRICES.values()
    )
    run_concurrently(
        spark, *(partial(results.write_table, *output) for output in outputs)
    )
    return routes_df


def cheapest_relay_routes(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Find the cheapest direct or multi-hop path for every store pair; write the paths and their cost matrix.

    The planners can use this matrix in place of the carrier's cost matrix.
    """
    data = DataFolder(spark, data_dir)
    results = ResultsFolder(spark, results_dir)
    paths = results.write_table("relay_paths.parquet", find_cheapest_paths(data.costs))
    stores = data.costs.selectExpr(
        "explode(array(from_store_id, to_store_id)) AS store"
    ).distinct()
    min_costs = paths.select(*ROUTE_KEY, "cost_per_unit").union(
        stores.selectExpr("store", "store", "NULL")
    )
    cost_matrix = routes.to_square_matrices(
        min_costs.selectExpr("'cost' AS matrix", *ROUTE_KEY, "cost_per_unit AS cell")
    )
    write_square_csv(results, COSTS.csv_name, materialize(cost_matrix))
    return paths


def square_matrix_export(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Export the route tables as square CSV matrices, their interchange format."""
    data = DataFolder(spark, data_dir)
    return _publish_matrices(
        routes.to_matrix_cells(data.distances, data.costs),
        ResultsFolder(spark, results_dir),
    )


def _publish_matrices(cells: DataFrame, results: ResultsFolder) -> DataFrame:
    matrices = materialize(routes.to_square_matrices(cells))
    write_tasks = (
        partial(
            write_square_csv,
            results,
            table.csv_name,
            matrices.filter(f"matrix = '{matrix_name}'"),
        )
        for matrix_name, (table, _) in MATRICES.items()
    )
    run_concurrently(results.spark, *write_tasks)
    return matrices
