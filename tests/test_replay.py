"""Tests that the weekly replay matches a Python reference, with both joined and broadcast routes."""

import logging
from collections import Counter, defaultdict
from datetime import timedelta

from shelfshift import DayLimits
from shelfshift.jobs import planning
from shelfshift.plans.pricing import Routes
from shelfshift.plans.replay import replay_sales
from shelfshift.sources.folder import DataFolder
from tests import chains
from tests.brute_force import Chain
from tests.chains import days_ago
from tests.support import (
    assert_same_rows,
    fetch_rows,
    read_csv,
    read_json,
    get_sample_folder,
    write_data_folder,
)


def run_reference_replay(folder, min_days=7, max_days=21):
    chain, sales = Chain.of(folder), defaultdict(list)
    for day, *item, quantity in fetch_rows(
        folder, "SELECT sale_date, store_id, product_id, quantity FROM sales_history"
    ):
        sales[tuple(item)] += [(day, quantity)] if day else []
    opening_stock = {
        (store, product): max(units or 0, 0)
        for store, product, units, _ in fetch_rows(folder, "FROM inventory")
    }
    sale_dates = [day for rows in sales.values() for day, _ in rows]
    stock = dict(opening_stock)
    transfers = []
    demand, lost_sales, received, sent, cost = (Counter() for _ in range(5))
    week_end = min(sale_dates) + timedelta(6 - min(sale_dates).weekday())
    while week_end - timedelta(6) <= max(sale_dates):
        excess, need = {}, {}
        for item in stock:
            sales_to_date = [
                (day, quantity)
                for day, quantity in sales[item]
                if day <= week_end and quantity is not None
            ]
            weekly_demand = max(
                sum(
                    quantity
                    for day, quantity in sales_to_date
                    if (week_end - day).days < 7
                ),
                0,
            )
            demand[item] += weekly_demand
            lost_sales[item] += max(weekly_demand - stock[item], 0)
            stock[item] = max(stock[item] - weekly_demand, 0)
            avg_sales = (
                sum(quantity for _, quantity in sales_to_date)
                / max(len(sales_to_date), 1)
                or 0.01
            )
            if stock[item] / avg_sales < min_days:
                need[item] = int(min_days * avg_sales - stock[item])
            elif stock[item] / avg_sales > max_days and stock[item] > 0:
                excess[item] = stock[item] - int(max_days * avg_sales)
        for transfer in Chain(
            +Counter(excess), +Counter(need), chain.distance, chain.cost
        ).greedy():
            source, target, product, units, _, transfer_cost = transfer
            stock[source, product] -= units
            stock[target, product] += units
            sent[source, product] += units
            received[target, product] += units
            cost[target, product] += transfer_cost
            transfers.append((week_end, *transfer))
        week_end += timedelta(7)
    items = [
        (
            *key,
            units,
            demand[key],
            lost_sales[key],
            max(demand[key] - units, 0),
            received[key],
            sent[key],
            1.0 * cost[key],
        )
        + (stock[key],)
        for key, units in opening_stock.items()
    ]
    return items, transfers


def test_transfers_prevent_lost_sales_in_following_week(spark, tmp_path, caplog):
    """TODAY is a Monday. Store 3 stocks out over the weekend and is replenished in time for today's sale."""
    caplog.set_level(logging.INFO, logger="shelfshift")
    tables = chains.make_four_store_chain() | dict(
        inventory=[(1, 5, 62, None), (3, 5, 2, None)]
    )
    rows = planning.weekly_rebalancing_replay(
        spark, write_data_folder(tmp_path / "data", **tables), str(tmp_path)
    ).collect()
    assert sorted(rows) == [
        (1, 5, 62, 6, 0, 0, 0, 14, 0, 42),
        (3, 5, 2, 6, 2, 4, 14, 0, 35_000, 12),
    ]
    (transfer,) = read_csv(tmp_path / "weekly_transfers.csv")
    assert list(transfer.values()) == [
        str(days_ago(1)),
        "1",
        "3",
        "5",
        "14",
        "25.0",
        "35000.0",
    ]
    expected_summary = dict(
        demand_units=12, lost_units=2, lost_without_transfers=4, transport_cost=35_000
    )
    assert read_json(tmp_path / "replay_summary.json") == expected_summary
    assert "2 are lost with transfers and 4 without" in caplog.text


def test_replay_matches_reference(spark, odd_folder, empty_folder):
    for folder in (odd_folder, get_sample_folder("sf0.001")):
        assert_same_rows(
            planning.weekly_rebalancing_replay(spark, folder).collect(),
            run_reference_replay(folder)[0],
        )
    assert planning.weekly_rebalancing_replay(spark, empty_folder).collect() == []


def test_joined_and_broadcast_routes_match_reference_including_week_without_sales(
    spark, tmp_path
):
    tables = chains.make_edge_case_chain()
    included_dates = {None, *map(days_ago, (*range(8), *range(15, 22)))}
    tables["sales_history"] = [
        row for row in tables["sales_history"] if row[0] in included_dates
    ]
    data = DataFolder(spark, write_data_folder(tmp_path, **tables))
    expected_items, expected_transfers = run_reference_replay(data.path, 4, 9)
    for matrix_stores in (2000, 3):
        routes = Routes(data.distances, data.costs, matrix_stores=matrix_stores)
        result = replay_sales(data.sales, data.inventory, routes, DayLimits(4, 9))
        assert_same_rows(result.items.collect(), expected_items)
        assert_same_rows(result.transfers.collect(), expected_transfers)
