"""Model each plan as a directed graph, with stores as nodes and the routes it uses as edges.

Transfers are aggregated to edges or nodes first. A window over a plan's nodes then processes one row
per store regardless of plan size; edge statistics are aggregated and joined back.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import (
    BROADCAST_ROWS,
    materialize,
    materialize_large,
    get_num_partitions,
)
from shelfshift.functions import charts, columns, total
from shelfshift.operators.ranking import top_n_per_group
from shelfshift.sources.tables import ROUTE_KEY

EDGE_KEY = ["plan_id", *ROUTE_KEY]
NODE_KEY = ["plan_id", "store_id"]

NUM_HUBS = 10
TOP_STORES = 10
TOP_EDGES = 15

_PLAN_WINDOW = "OVER (PARTITION BY plan_id)"

# Hash nodes into a fixed number of buckets so the collected result stays small regardless of node count.
_NUM_BUCKETS = 1024

# Rows with names are wide and buffered by several sorts at once, so partition sizing counts each as this many rows.
_NAMED_ROW_WEIGHT = 8


class PartitionLoad(NamedTuple):
    """Partition counts for the edge and node aggregations, and the skewed node buckets that would overload a task."""

    edge_tasks: int
    node_tasks: int
    busy_buckets: Sequence[int] = ()

    def is_busy(self, store_id: str) -> Column:
        """Return whether a row's plan and `store_id` column hash to one of the skewed `busy_buckets`."""
        return _hash_bucket(store_id).isin(list(self.busy_buckets))


def aggregate_flows(transfers: DataFrame) -> DataFrame:
    """Aggregate transfers into edges with `units_transferred` and `number_of_products`."""
    return transfers.groupBy(*EDGE_KEY).agg(
        *columns(
            units_transferred="sum(units)",
            number_of_products="count(DISTINCT product_id)",
        )
    )


def assign_name_ranges(products: DataFrame) -> DataFrame:
    """Range-partition products by name and record the partition id as `name_range`.

    Name lists are deduplicated and sorted per range, which limits each collected set to one partition's names.
    `copy` numbers duplicate rows with the same id and name.
    """
    partitioned = products.select("product_id", "product_name").repartitionByRange(
        "product_name"
    )
    duplicate_number = (
        "row_number() OVER (PARTITION BY product_name, product_id ORDER BY product_id)"
    )
    return materialize(
        partitioned.select(
            "*", *columns(name_range="spark_partition_id()", copy=duplicate_number)
        )
    )


def estimate_partition_load(transfers: DataFrame) -> PartitionLoad:
    """Size partitions from endpoint counts. A bucket is skewed if it exceeds the mean by over half a partition."""
    bucket_sizes = dict(
        _explode_endpoints(transfers)
        .groupBy(_hash_bucket("store_id"))
        .count()
        .collect()
    )
    spark = transfers.sparkSession
    num_endpoints = sum(bucket_sizes.values())
    edge_tasks, node_tasks = (
        get_num_partitions(spark, num_rows * _NAMED_ROW_WEIGHT)
        for num_rows in (num_endpoints // 2, num_endpoints)
    )
    skew_threshold = num_endpoints / _NUM_BUCKETS + num_endpoints / node_tasks / 2
    return PartitionLoad(
        edge_tasks,
        node_tasks,
        [bucket for bucket, size in bucket_sizes.items() if size > skew_threshold],
    )


def prejoin_product_names(
    transfers: DataFrame, names: DataFrame, store: bool = False
) -> DataFrame:
    """Join `assign_name_ranges` output if it is too large to broadcast; small lookups are best joined post-shuffle.

    The join shuffles the transfers, so set `store` to materialize it when building both node and edge attributes.
    """
    if _has_product_names(transfers) or names.count() <= BROADCAST_ROWS:
        return transfers
    joined = transfers.drop("transfer_id").join(names, "product_id", "left")
    return materialize_large(joined) if store else joined


def build_edge_attributes(
    transfers: DataFrame, names: DataFrame, load: PartitionLoad | None = None
) -> DataFrame:
    """Compute each edge's units, product count, product list (from `assign_name_ranges`), cost and mean distance."""
    load = load or estimate_partition_load(transfers)
    metrics = dict(
        units="units",
        cost="transport_cost",
        km="distance_km",
        trips="IF(distance_km IS NULL, 0, 1)",
    )
    transfers = prejoin_product_names(transfers, names)
    rows = transfers.select(
        *EDGE_KEY, *_product_columns(transfers, names), *columns(**metrics)
    )
    is_skewed = load.is_busy("from_store_id") & load.is_busy("to_store_id")
    return (
        _repartition_with_names(
            rows, EDGE_KEY, list(metrics), names, load.edge_tasks, is_skewed
        )
        .groupBy(*EDGE_KEY, "name_range")
        .agg(
            *columns(
                **_sum_exprs(*metrics),
                products="count_if(is_first)",
                piece=_partial_name_list_expr("product_name"),
            )
        )
        .groupBy(*EDGE_KEY)
        .agg(
            *columns(
                units_transferred="sum(units)",
                number_of_products="sum(products)",
                product_list=_merged_name_list_expr("piece"),
                total_transport_cost=total("cost"),
                avg_distance_km="try_divide(sum(km), sum(trips))",
                weight="sum(units)",
            )
        )
    )


def build_node_attributes(
    transfers: DataFrame,
    stores: DataFrame,
    names: DataFrame,
    load: PartitionLoad | None = None,
) -> DataFrame:
    """Return each node's store name and the units and products (from `assign_name_ranges`) it sends and receives."""
    load = load or estimate_partition_load(transfers)
    metrics = _unit_total_exprs("units") | dict(
        products_sent_count="count_if(is_first AND sends)",
        products_received_count="count_if(is_first AND NOT sends)",
    )
    list_filters = dict(products_sent_list="sends", products_received_list="NOT sends")
    partial_lists = {
        name: _partial_name_list_expr(f"IF({condition}, product_name, NULL)")
        for name, condition in list_filters.items()
    }
    transfers = prejoin_product_names(transfers, names)
    endpoints = _explode_endpoints(
        transfers, *_product_columns(transfers, names), "units"
    )
    nodes = (
        _repartition_with_names(
            endpoints,
            NODE_KEY,
            ["units"],
            names,
            load.node_tasks,
            load.is_busy("store_id"),
        )
        .groupBy(*NODE_KEY, "name_range")
        .agg(*columns(**metrics, **partial_lists))
        .groupBy(*NODE_KEY)
        .agg(
            *columns(
                **_sum_exprs(*metrics),
                **{name: _merged_name_list_expr(name) for name in partial_lists},
            )
        )
    )
    return with_store_name(nodes, stores)


def with_store_name(nodes: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `store_name` after the node key columns; null for unknown ids."""
    joined = nodes.join(stores.select("store_id", "store_name"), "store_id", "left")
    return joined.select(
        *NODE_KEY,
        "store_name",
        *(column for column in nodes.columns if column not in NODE_KEY),
    )


def compute_node_roles(edges: DataFrame) -> DataFrame:
    """Compute each node's units, degrees, flow class, degree centrality and any hub rank from `aggregate_flows`."""
    degree = "in_degree + out_degree"
    rank = f"row_number() OVER (PARTITION BY plan_id ORDER BY {degree} DESC, store_id)"
    degree_exprs = dict(in_degree="count_if(NOT sends)", out_degree="count_if(sends)")
    return (
        _explode_endpoints(edges, "units_transferred")
        .groupBy(*NODE_KEY)
        .agg(*columns(**_unit_total_exprs("units_transferred"), **degree_exprs))
        .select(
            "*",
            *columns(
                flow_class=charts.classify_flow("total_units_in", "total_units_out"),
                centrality=f"coalesce(try_divide({degree}, count(*) {_PLAN_WINDOW} - 1), 1)",
                hub_rank=f"IF({rank} <= {NUM_HUBS}, bigint({rank}), NULL)",
            ),
        )
    )


def overview(edges: DataFrame) -> DataFrame:
    """Compute each network's size, density, mean degree and mean units per edge."""
    return (
        compute_node_roles(edges)
        .groupBy("plan_id")
        .agg(
            *columns(
                node_count="count(*)",
                edge_count="sum(out_degree)",
                density="coalesce(try_divide(sum(out_degree), count(*) * (count(*) - 1)), 0)",
                avg_degree="2 * sum(out_degree) / count(*)",
                avg_units_per_edge="sum(total_units_out) / sum(out_degree)",
            )
        )
    )


def rank_top_flows(edges: DataFrame) -> DataFrame:
    """Rank each plan's top stores ('outgoing', 'incoming', 'total') and routes ('edge') by units transferred."""
    unpivot_expr = "stack(3, 'outgoing', total_units_out, 'incoming', total_units_in, 'total', total_units)"
    stores = compute_node_roles(edges).selectExpr(
        *NODE_KEY, f"{unpivot_expr} AS (board, units)"
    )
    routes = edges.selectExpr(
        "plan_id",
        "'edge' AS board",
        "from_store_id AS store_id",
        "to_store_id",
        "units_transferred AS units",
        "number_of_products",
    )
    return (
        top_n_per_group(
            stores, TOP_STORES, ["-units", "store_id"], per=["plan_id", "board"]
        )
        .unionByName(
            top_n_per_group(
                routes,
                TOP_EDGES,
                ["-units", "store_id", "to_store_id"],
                per=["plan_id"],
            ),
            True,
        )
        .select(
            "plan_id",
            "board",
            "position",
            "store_id",
            "to_store_id",
            "units",
            "number_of_products",
        )
    )


def get_hub_edges(edges: DataFrame) -> DataFrame:
    """Return the edges incident to a hub of their plan, with a line width for plotting."""
    edges = materialize(edges.select(*EDGE_KEY, "units_transferred"))
    hubs = (
        compute_node_roles(edges)
        .filter("hub_rank IS NOT NULL")
        .groupBy("plan_id")
        .agg(*columns(hubs="collect_list(store_id)"))
    )
    hub_flags = columns(
        from_is_hub="array_contains(hubs, from_store_id)",
        to_is_hub="array_contains(hubs, to_store_id)",
    )
    hub_edges = (
        edges.join(hubs, "plan_id")
        .select(*EDGE_KEY, *hub_flags, "units_transferred")
        .filter("from_is_hub OR to_is_hub")
    )
    return _with_scaled_styles(
        hub_edges,
        edge_width=charts.min_max_scale(
            "units_transferred", "low", "high", 0.5, 4, if_flat=2
        ),
    )


def summarize_hub_neighbours(hub_edges: DataFrame) -> DataFrame:
    """Return each `get_hub_edges` node's hub flag, number of other adjacent hubs, and units exchanged with them."""
    endpoints_expr = """stack(2, from_store_id, from_is_hub, to_store_id, to_is_hub, to_store_id, to_is_hub, from_store_id,
        from_is_hub) AS (store_id, is_hub, partner_id, partner_is_hub)"""
    is_other_hub = "partner_is_hub AND partner_id != store_id"
    return (
        hub_edges.selectExpr("plan_id", "units_transferred", endpoints_expr)
        .groupBy(*NODE_KEY, "is_hub")
        .agg(
            *columns(
                linked_hubs=f"count(DISTINCT IF({is_other_hub}, partner_id, NULL))",
                units_with_hubs=f"sum(IF({is_other_hub}, units_transferred, 0))",
            )
        )
    )


def compute_edge_styles(edges: DataFrame) -> DataFrame:
    """Compute each edge's widths and shade, scaled relative to the other edges in its plan."""
    return _with_scaled_styles(
        edges.select(*EDGE_KEY, "units_transferred"),
        overview_width=charts.min_max_scale(
            "units_transferred", "low", "high", 0.5, 4.5, if_flat=2
        ),
        intensity_width=charts.scale_by_max("units_transferred", "high", 0.5, 6),
        intensity_shade=charts.scale_by_max("units_transferred", "high", 0.3, 0.7),
    )


def compute_node_styles(nodes: DataFrame) -> DataFrame:
    """Compute each node's flow class, `store_name` labels, and sizes and shade scaled within its plan."""
    min_units = f"min(total_units) {_PLAN_WINDOW}"
    max_units = f"max(total_units) {_PLAN_WINDOW}"
    name = "nullif(store_name, '')"
    return nodes.select(
        *NODE_KEY,
        *columns(
            store_name=name,
            total_units="total_units",
            flow_class=charts.classify_flow("total_units_in", "total_units_out"),
            overview_size=charts.min_max_scale(
                "total_units", min_units, max_units, 300, 2700, if_flat=1000
            ),
            intensity_size=charts.scale_by_max("total_units", max_units, 500, 2000),
            intensity_shade=charts.scale_by_max("total_units", max_units, 0.3, 0.7),
            label=charts.stacked_label(name),
            two_line_label=charts.two_line_label(name),
        ),
    )


def _explode_endpoints(rows: DataFrame, *carried: str) -> DataFrame:
    """Expand each row into two: one for the origin store (`sends` is true) and one for the destination."""
    endpoints_expr = (
        "stack(2, from_store_id, true, to_store_id, false) AS (store_id, sends)"
    )
    return rows.selectExpr("plan_id", *carried, endpoints_expr)


def _hash_bucket(store_id: str) -> Column:
    return F.expr(f"pmod(xxhash64(plan_id, {store_id}), {_NUM_BUCKETS})")


def _has_product_names(rows: DataFrame) -> bool:
    return "name_range" in rows.columns


def _product_columns(transfers: DataFrame, names: DataFrame) -> list[str]:
    return names.columns if _has_product_names(transfers) else ["product_id"]


def _repartition_with_names(
    rows: DataFrame,
    key: Sequence[str],
    metric_cols: Sequence[str],
    names: DataFrame,
    tasks: int,
    is_skewed: Column,
) -> DataFrame:
    """Join the product `names` if needed and repartition by `key` for all downstream aggregations.

    `is_first` flags one row among those that differ only in `metric_cols`. Skewed keys are pre-aggregated, so each
    sends its task no more rows than there are products in its lists.
    """
    group_cols = [column for column in rows.columns if column not in metric_cols]
    preaggregated = (
        rows.filter(is_skewed)
        .groupBy(*group_cols)
        .agg(*columns(**_sum_exprs(*metric_cols)))
    )
    rows = rows.filter(~is_skewed).unionByName(preaggregated).repartition(tasks, *key)
    if not _has_product_names(rows):
        # Spark skips this second shuffle if it broadcasts the names, so only the ids are shuffled, not the names.
        rows = rows.join(names, "product_id", "left").repartition(tasks, *key)
    # Put the key first so that rows are already sorted for the downstream aggregations.
    partition_by = ", ".join(dict.fromkeys([*key, *names.columns, *group_cols]))
    return rows.select(
        "*",
        *columns(
            is_first=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY copy) = 1"
        ),
    )


def _unit_total_exprs(units: str) -> dict[str, str]:
    return dict(
        total_units_in=f"sum(IF(sends, 0, {units}))",
        total_units_out=f"sum(IF(sends, {units}, 0))",
        total_units=f"sum({units})",
    )


def _sum_exprs(*names: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in names}


def _partial_name_list_expr(name: str) -> str:
    return f"IF(count({name}) > 0, struct(name_range, array_join(sort_array(collect_set({name})), ', ') AS text), NULL)"


def _merged_name_list_expr(piece: str) -> str:
    return f"array_join(sort_array(collect_list({piece})).text, ', ')"


def _with_scaled_styles(edges: DataFrame, **styles: str) -> DataFrame:
    """Add the `styles` columns, which may reference the plan's min (`low`) and max (`high`) `units_transferred`."""
    bounds = edges.groupBy("plan_id").agg(
        *columns(low="min(units_transferred)", high="max(units_transferred)")
    )
    return edges.join(bounds, "plan_id").select(*edges.columns, *columns(**styles))
