"""Tests for nodes and edges with product lists: results on edge-case input and shuffle cost."""

from collections import Counter
from unittest.mock import Mock

import pytest

from shelfshift import cluster
from shelfshift.jobs import sql
from shelfshift.jobs.network import network_export
from shelfshift.operators import network
from shelfshift.sources.folder import DataFolder
from tests.support import assert_matches_sql, count_shuffled_rows, write_data_folder

BY_EDGE = ", ".join(network.EDGE_KEY)
BY_NODE = ", ".join(network.NODE_KEY)
CATALOGUE = [(product, f"Product {product}") for product in range(7)]
RING_TRANSFERS = [
    (store, (store + 1) % 50, product, 1, 2.0, 3.0)
    for store in range(50)
    for product, _ in CATALOGUE
]


@pytest.fixture
def describe(spark, tmp_path):
    """Return a function that builds nodes and edges from (source, target, product, units, distance, cost) transfers."""

    def build_nodes_and_edges(transfers, catalogue=CATALOGUE, partition_load=None):
        drafts = [(index, 1, *transfer) for index, transfer in enumerate(transfers)]
        products = [(*product, None, None, None) for product in catalogue]
        data = DataFolder(
            spark,
            write_data_folder(tmp_path, draft_transfers=drafts, products=products),
        )
        names = network.assign_name_ranges(data.products)
        nodes_df = network.build_node_attributes(
            data.drafts, data.stores, names, partition_load
        )
        return nodes_df, network.build_edge_attributes(
            data.drafts, names, partition_load
        )

    return build_nodes_and_edges


def test_transfers_are_shuffled_once_with_small_catalogue(describe):
    nodes_df, edges_df = describe(RING_TRANSFERS)
    assert count_shuffled_rows(nodes_df) == {BY_NODE: 2 * len(RING_TRANSFERS)}
    assert count_shuffled_rows(edges_df) == {BY_EDGE: len(RING_TRANSFERS)}


def test_large_catalogue_adds_only_join_shuffle(describe, many_partitions, monkeypatch):
    monkeypatch.setattr(network, "BROADCAST_ROWS", 0)
    _, edges_df = describe(RING_TRANSFERS)
    assert count_shuffled_rows(edges_df) == {
        "product_id": len(RING_TRANSFERS) + len(CATALOGUE),
        BY_EDGE: len(RING_TRANSFERS),
    }


def test_nodes_and_edges_share_large_catalogue_join(
    spark, odd_folder, many_partitions, monkeypatch
):
    monkeypatch.setattr(network, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        "shelfshift.jobs.network.materialize",
        materialize_spy := Mock(wraps=cluster.materialize),
    )
    assert_matches_sql(
        network_export(spark, odd_folder),
        odd_folder,
        sql.load_statement("network_export"),
    )
    edges_df, nodes_df = sorted(
        (call.args[0] for call in materialize_spy.call_args_list),
        key=lambda df: "store_id" in df.columns,
    )
    assert_matches_sql(nodes_df, odd_folder, sql.load_statement("transfer_nodes"))
    assert "product_id" not in count_shuffled_rows(nodes_df) + count_shuffled_rows(
        edges_df
    )


def test_skewed_route_is_pre_aggregated_to_one_row_per_product(describe):
    nodes_df, edges_df = describe(
        RING_TRANSFERS
        + [(100, 101, product, 1, 2.0, 3.0) for product, _ in CATALOGUE] * 200
    )
    assert count_shuffled_rows(nodes_df)[BY_NODE] == 2 * (
        len(RING_TRANSFERS) + len(CATALOGUE)
    )
    assert count_shuffled_rows(edges_df)[BY_EDGE] == len(RING_TRANSFERS) + len(
        CATALOGUE
    )


def test_partitions_scale_with_transfer_count(spark, describe, monkeypatch):
    monkeypatch.setattr(cluster, "TASK_ROWS", 2 * len(RING_TRANSFERS))
    assert min(
        df.rdd.getNumPartitions() for df in describe(RING_TRANSFERS)
    ) > cluster.get_num_partitions(spark)


@pytest.mark.parametrize(
    "few_names", [0, 100], ids=["large catalogue", "small catalogue"]
)
@pytest.mark.parametrize("busy", [(), range(1024)], ids=["none busy", "all busy"])
def test_handles_null_unknown_and_duplicate_ids(
    describe, many_partitions, monkeypatch, few_names, busy
):
    monkeypatch.setattr(network, "BROADCAST_ROWS", few_names)
    catalogue = [
        (1, "b"),
        (2, "b"),
        (3, None),
        (4, ""),
        (5, "a"),
        (5, "a"),
        (6, "y"),
        (6, "x"),
        (None, "z"),
    ]
    transfers = [
        (1, 2, product, 1, 4.0, 1.0) for product in (1, 1, 2, 3, 4, 99, None, None)
    ]
    transfers += [(2, 2, product, -1, None, None) for product in (5, 5, 6)] + [
        (None, 1, 99, None, 2.0, None)
    ]
    nodes_df, edges_df = describe(
        transfers, catalogue, network.PartitionLoad(2, 3, busy)
    )
    # A duplicate catalogue entry causes the product and its units to be counted twice.
    assert Counter(edges_df.drop("plan_id").collect()) == {
        (1, 2, 8, 6, ", b", 8.0, 4.0, 8): 1,
        (2, 2, -6, 4, "a, x, y", 0.0, None, -6): 1,
        (None, 1, None, 1, "", 0.0, 2.0, None): 1,
    }
    assert Counter(nodes_df.drop("plan_id", "store_name").collect()) == {
        (1, 0, 8, 8, 6, 1, ", b", ""): 1,
        (2, 2, -6, -4, 4, 10, "a, x, y", ", a, b, x, y"): 1,
        (None, 0, None, None, 1, 0, "", ""): 1,
    }


def test_empty_transfers_produce_no_nodes_or_edges(describe):
    assert [df.collect() for df in describe([])] == [[], []]
