"""Jobs that model each draft plan as a directed graph of stores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfshift.cluster import materialize, run_concurrently
from shelfshift.operators import network
from shelfshift.operators.layout import compute_chart_layouts
from shelfshift.plans import reports
from shelfshift.settings import LayoutSettings
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.graphml import read_graphml, write_graphml
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import DRAFTS

_NETWORKS_DIR = "networks"


def network_export(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    plans_path: str | None = None,
) -> DataFrame:
    """Write each plan's network as a GraphML file and a text summary, and return the edges.

    `plans_path` is a table or CSV file to read instead of the drafts, such as a previously exported best plan.
    """
    data = DataFolder(spark, data_dir, {DRAFTS: plans_path})
    results = ResultsFolder(spark, results_dir)
    nodes, edges = _build_graph_tables(data)
    flows = edges.select(*network.EDGE_KEY, "units_transferred", "number_of_products")
    summary = reports.format_network_summary(flows, data.stores)
    run_concurrently(
        spark,
        partial(write_graphml, results, _NETWORKS_DIR, nodes, edges),
        partial(
            results.write_text,
            "network_summary.txt",
            summary,
            reports.LINE_ORDER,
            per=["plan_id"],
        ),
    )
    return edges


def network_chart_data(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    plans_path: str | None = None,
) -> DataFrame:
    """Export the networks to GraphML, then derive the chart data using only the exported files."""
    results = ResultsFolder(spark, results_dir)
    graphml_dir = write_graphml(
        results,
        _NETWORKS_DIR,
        *_build_graph_tables(DataFolder(spark, data_dir, {DRAFTS: plans_path}))
    )
    return graphml_chart_data(spark, graphml_dir, results.path)


def graphml_chart_data(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Write the node and edge styles for a GraphML file or directory, and return the node styles."""
    results = ResultsFolder(spark, results_dir)
    nodes, edges = read_graphml(spark, data_dir)
    flows = edges.select(*network.EDGE_KEY, "units_transferred")
    styled_nodes, _ = run_concurrently(
        spark,
        lambda: results.write_table(
            "chart_nodes.parquet", network.compute_node_styles(nodes)
        ),
        lambda: results.write_table(
            "chart_edges.parquet", network.compute_edge_styles(materialize(flows))
        ),
    )
    return styled_nodes


def network_layout(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    plans_path: str | None = None,
    layout: LayoutSettings = LayoutSettings(),
) -> DataFrame:
    """Compute and write the node coordinates for each plan's overview, hub and flow intensity charts."""
    transfers = DataFolder(spark, data_dir, {DRAFTS: plans_path}).drafts
    return ResultsFolder(spark, results_dir).write_table(
        "chart_layout.parquet", compute_chart_layouts(transfers, layout)
    )


def transfer_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the units and products sent and received by each store in each plan."""
    data = DataFolder(spark, data_dir)
    return network.build_node_attributes(
        data.drafts, data.stores, network.assign_name_ranges(data.products)
    )


def network_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and density of each plan's network."""
    return network.overview(_load_flows(spark, data_dir))


def store_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store degrees and centrality in each plan's network, and rank the top ten hubs."""
    nodes = network.compute_node_roles(_load_flows(spark, data_dir))
    return nodes.select(
        *network.NODE_KEY, "in_degree", "out_degree", "centrality", "hub_rank"
    )


def hub_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges incident to a hub in each plan's network."""
    return network.get_hub_edges(_load_flows(spark, data_dir))


def hub_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's hubs and their neighbours, with the volume each exchanges with the hubs."""
    return network.summarize_hub_neighbours(hub_subgraph(spark, data_dir))


def network_top_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plan's top stores and routes by transfer volume."""
    return network.rank_top_flows(_load_flows(spark, data_dir))


def edge_flow_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize flows within each plan and map them to line widths and colour intensities for charts."""
    return network.compute_edge_styles(_load_flows(spark, data_dir))


def _load_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.aggregate_flows(DataFolder(spark, data_dir).drafts)


def _build_graph_tables(data: DataFolder) -> list[DataFrame]:
    partition_load = network.estimate_partition_load(data.drafts)
    product_names = network.assign_name_ranges(data.products)
    drafts = network.prejoin_product_names(data.drafts, product_names, store=True)
    return run_concurrently(
        data.spark,
        partial(
            materialize,
            network.build_node_attributes(
                drafts, data.stores, product_names, partition_load
            ),
        ),
        partial(
            materialize,
            network.build_edge_attributes(drafts, product_names, partition_load),
        ),
    )
