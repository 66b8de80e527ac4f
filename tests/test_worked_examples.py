"""Tests for each job's boundary cases against hand-calculated results. All data is synthetic."""

import math
from datetime import date

import pytest

from shelfshift.functions import geo
from shelfshift.jobs import drafts, forecasts, network, planning, routes, sales, stock
from tests import chains
from tests.chains import TODAY, days_ago, make_gap_tables
from tests.support import assert_same_rows, write_data_folder

KM_PER_DEGREE = 111.19492664455873


@pytest.fixture
def run(spark, tmp_path_factory):
    return lambda job, **tables: job(
        spark, write_data_folder(tmp_path_factory.mktemp("data"), **tables)
    ).collect()


def plan(*transfers, plan_id=1):
    """Build draft transfer rows from (source, destination, product, units, cost) tuples."""
    return [
        (100 * plan_id + i, plan_id, *transfer[:4], None, transfer[4])
        for i, transfer in enumerate(transfers)
    ]


def test_route_distances_and_costs_along_meridian(run):
    locations = [
        ("A", 0.0),
        ("A", 0.5),
        ("a", 1.0),
        (None, 90.0),
        ("A", 0.0),
        ("A", None),
    ]
    rows = run(
        routes.route_matrices,
        stores=[
            (store, None, *location, 7.0) for store, location in enumerate(locations, 1)
        ],
    )
    expected = [
        (1, 0.0, None),
        (2, KM_PER_DEGREE / 2, 1200 * KM_PER_DEGREE),
        (3, KM_PER_DEGREE, 2400 * KM_PER_DEGREE),
        (4, 90 * KM_PER_DEGREE, 108_000 * KM_PER_DEGREE),
        (5, 0.0, 0.0),
        (6, None, None),
    ]
    assert len(rows) == 36
    assert_same_rows((row[1:] for row in rows if row.from_store_id == 1), expected)


def test_tariff_bands_begin_at_exactly_100_and_500_km(spark):
    cost_exprs = (
        geo.unit_transport_cost(f"{km}D", "'A'", "'A'")
        for km in (99.5, 100, 499.5, 500)
    )
    assert list(spark.sql(f"SELECT {', '.join(cost_exprs)}").first()) == pytest.approx(
        [238_800, 200_000, 999_000, 500_000]
    )


def test_excludes_source_stores_with_zero_distance_or_null_coordinates(run):
    stores = [
        (store, None, "A", latitude, 7.0)
        for store, latitude in enumerate([0.0, 0.0, None, 2.0, 1.0], 1)
    ]
    tables = make_gap_tables(
        {(1, 5): -10, (2, 5): 50, (3, 5): 50, (4, 5): 50, (5, 5): 4}
    )
    expected = [
        (5, 1, 5, 4, KM_PER_DEGREE, 8000 * KM_PER_DEGREE),
        (4, 1, 5, 6, 2 * KM_PER_DEGREE, 24_000 * KM_PER_DEGREE),
    ]
    assert_same_rows(
        run(planning.greedy_plan_from_coordinates, stores=stores, **tables), expected
    )


def test_500_km_limit_is_inclusive_and_excluded_routes_consume_no_stock(run):
    rows = run(
        planning.greedy_plan_within_range,
        **make_gap_tables({(1, 5): 6, (2, 5): -9, (3, 5): -8, (4, 5): -7}),
        store_distances=[(1, 2, 500.001), (1, 3, None), (1, 4, 500.0)],
        transport_costs=[(1, store, 3.0) for store in (2, 3, 4)],
    )
    assert rows == [(1, 4, 5, 6, 500.0, 18.0)]


def test_candidate_routes_and_unmet_needs(run):
    tables = make_gap_tables(
        {(1, 5): 2, (2, 5): 3, (3, 5): 4, (7, 5): -14, (8, 5): -12, (9, 6): -1}
    ) | dict(
        store_distances=[(1, 8, 40.0), (2, 8, 40.0), (1, 7, 1.0)],
        transport_costs=[
            (1, 8, 5.0),
            (2, 8, 6.0),
            (3, 8, 1.0),
            (1, 7, 0.0),
            (2, 7, -1.0),
            (7, 3, 9.0),
        ],
    )
    expected = [
        (5, 2, 8, 40.0, 6.0, 3, 2, 1),
        (5, 1, 8, 40.0, 5.0, 2, 2, 2),
        (5, 3, 8, None, 1.0, 4, 2, 3),
    ]
    assert_same_rows(run(planning.candidate_routes, **tables), expected)
    expected = [
        (7, 5, 14, 0, 14, "no_route"),
        (8, 5, 12, 9, 3, "exhausted"),
        (9, 6, 1, 0, 1, "no_excess"),
    ]
    assert_same_rows(run(planning.unmet_needs, **tables), expected)


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(run):
    sale_rows = [
        (TODAY, 1, 5, quantity, None, None) for quantity in (-10, -9, -8, 48, 50, None)
    ]
    rows = run(
        stock.quantity_histograms,
        sales_history=sale_rows,
        inventory=[(1, 5, 100, None)],
    )
    nonempty_bins = [
        ("quantity", 0, -10.0, -8.0, 2),
        ("quantity", 1, -8.0, -6.0, 1),
        ("quantity", 29, 48.0, 50.0, 2),
    ]
    assert len(rows) == 60
    assert_same_rows(
        (row for row in rows if row.value_count),
        [*nonempty_bins, ("current_stock", 15, 100.0, 100 + 1 / 30, 1)],
    )


def test_trend_weekday_forecast_with_three_days_of_history(run):
    """Daily means of 2, 7 and 6 give a trend of 3, 5, 7 and weekday effects of -1, 2, -1. Every residual is 1 or -1."""
    daily_means = {2: 2, 1: 7, 0: 6}
    sale_rows = [
        (days_ago(age), 1, 5, mean + residual, None, None)
        for age, mean in daily_means.items()
        for residual in (-1, -1, 1, 1)
    ]
    rows = sorted(run(forecasts.trend_weekday_forecast, sales_history=sale_rows))
    assert [row.yhat for row in rows] == pytest.approx(
        [9, 11, 13, 15, 16, 21, 20, 23, 25, 27, 29, 30, 35, 34]
    )
    assert rows[0].ds == days_ago(-1)
    assert rows[0].yhat_upper == pytest.approx(
        9 + 1.2815515655446004 * math.sqrt(12 / 11)
    )


def test_forecast_gaps_round_half_to_even_and_feed_greedy_plan(run):
    """Each store sells 15 units across 12 rows on one day, so its 14-day forecast is 17.5 units."""
    tables = dict(
        sales_history=[
            (TODAY, store, 5, units, None, None)
            for store in range(1, 6)
            for units in (1, 1, 1, 2) * 3
        ],
        inventory=[
            (1, 5, 15, None),
            (2, 5, 14, None),
            (3, 5, 20, None),
            (4, 5, 18, None),
        ],
        transport_costs=[(3, 1, 4.0), (3, 5, 7.0)],
    )
    expected = [
        (1, 15, 2, 0),
        (2, 14, 4, 0),
        (3, 20, 0, 2),
        (4, 18, 0, 0),
        (5, 0, 18, 0),
    ]
    assert_same_rows(
        run(forecasts.forecast_gaps, **tables),
        [(store, 5, 17.5, *rest) for store, *rest in expected],
    )
    assert run(forecasts.forecast_greedy_plan, **tables) == [
        (3, 5, 5, 2, 0.0, 14.0, "forecast")
    ]


def test_scenario_scales_each_sale_and_keeps_at_least_one_unit(run):
    january = date(2025, 1, 31)
    february = date(2025, 2, 1)
    sale_rows = [
        (january, 3),
        (january, 3),
        (february, 1),
        (february, 5),
        (february, 0),
        (february, -2),
        (None, 9),
    ]
    rows = run(
        sales.demand_scenario_sales,
        sales_history=[
            (day, 1, 5, quantity, None, None) for day, quantity in sale_rows
        ],
        stores=[(1, None, "Harbour", None, None)],
        products=[(5, None, "Electronics", 10.0, None)],
        demand_factors=[
            ("Harbour", "Electronics", 0.5),
            ("harbour", "Electronics", 9.0),
        ],
    )
    expected = [(date(2025, 1, 1), 6, 4, 40.0, 0.0), (february, 6, 3, 30.0, 0.0)]
    assert_same_rows(
        rows, [(month, "Harbour", "Electronics", *rest) for month, *rest in expected]
    )


def test_plan_scores_can_select_different_best_plans(run):
    plans = plan((1, 3, 5, 12, 30_000.0), (1, 4, 5, 8, 10_000.0)) + plan(
        (2, 4, 6, 10, None), plan_id=2
    )
    expected = [
        (1, 2, 20, 40_000.0, 3, 116.8, 1 / 41 + 0.03 + 1 / 1.2, True, False),
        (2, 1, 10, 0.0, 1, 113.0, 1.01 + 1 / 1.1, False, True),
    ]
    assert_same_rows(
        run(
            drafts.plan_scores, **chains.make_four_store_chain(), draft_transfers=plans
        ),
        expected,
    )


def test_plan_improvements_omit_unchanged_counts(run):
    """Days of cover go from 31 and 1 to 25 and 7: the mean is unchanged and the spread falls by 40%."""
    tables = make_gap_tables({(1, 5): 20, (3, 5): -12}) | dict(
        products=[(5, None, None, 30.0, 20.0)]
    )
    rows = run(
        drafts.plan_improvements, **tables, draft_transfers=plan((1, 3, 5, 12, 1.0))
    )
    assert {row.metric: row.amount for row in rows} == pytest.approx(
        {
            "Reduction in Needed Items": 1,
            "Increase in Balanced Items": 1,
            "Reduction in Excess Value": 240,
            "Product Turnover Improvement": 0,
            "Inventory Balance Improvement": 40,
        }
    )


def test_plan_audit_counts_each_violation_type(run):
    transfers = plan(
        (1, 3, 5, 4, 0.0),
        (1, 1, 5, 0, None),
        (1, 9, 5, 7, -1.0),
        (9, 3, 5, -2, 5.0),
        (8, 9, 5, 10, 0.0),
    )
    assert run(
        drafts.plan_audit, **chains.make_four_store_chain(), draft_transfers=transfers
    ) == [(1, 5, 2, 1, 1, 2, 17, 8)]


def test_hub_metrics_on_star_graph_with_attached_path(run):
    """Store 1 supplies stores 2 to 10 with units equal to their store ID. Store 10 supplies 11, which supplies 12."""
    transfers = plan(
        *((1, store, 5, store, None) for store in range(2, 11)), (10, 11, 5, 18, None)
    )
    transfers += plan(*((store, store + 1, 5, 6, None) for store in (2, 4, 6, 8, 11)))
    transfers += plan((3, 3, 5, 1, None), plan_id=2)
    nodes = {
        row[:2]: row[2:]
        for row in run(network.store_centrality, draft_transfers=transfers)
    }
    assert [nodes[key] for key in ((1, 1), (1, 10), (1, 11), (1, 12), (2, 3))] == [
        (0, 9, 9 / 11, 1),
        (1, 1, 2 / 11, 10),
        (1, 1, 2 / 11, None),
        (1, 0, 1 / 11, None),
        (1, 1, 1.0, 1),
    ]
    edges = {
        row[:3]: row[3:] for row in run(network.hub_subgraph, draft_transfers=transfers)
    }
    assert len(edges) == 15 and (1, 11, 12) not in edges
    assert [edges[key] for key in ((1, 1, 2), (1, 1, 10), (1, 10, 11), (2, 3, 3))] == [
        (True, True, 2, 0.5),
        (True, True, 10, 2.5),
        (True, False, 18, 4.5),
        (True, True, 1, 2.0),
    ]
    neighbourhood = {
        row[:2]: row[2:]
        for row in run(network.hub_neighbourhood, draft_transfers=transfers)
    }
    assert (1, 12) not in neighbourhood
    assert [neighbourhood[key] for key in ((1, 1), (1, 11), (2, 3))] == [
        (True, 9, 54),
        (False, 1, 18),
        (True, 0, 0),
    ]


def test_chart_sizes_and_labels(run):
    stores = [
        (1, "Quay - North Gate", None, None, None),
        (2, "Mill", None, None, None),
        (3, "", None, None, None),
    ]
    rows = run(
        network.network_chart_data,
        stores=stores,
        draft_transfers=plan((1, 2, 5, 4, None), (2, 3, 5, 4, None)),
    )
    expected = [
        (
            1,
            1,
            "Quay - North Gate",
            4,
            "outflow",
            300.0,
            1500.0,
            0.65,
            "Quay\nNorth\nGate",
            "Quay\n- North Gate",
        ),
        (1, 2, "Mill", 8, "balanced", 3000.0, 2500.0, 1.0, "Mill", "Mill\n"),
        (1, 3, None, 4, "inflow", 300.0, 1500.0, 0.65, None, None),
    ]
    assert_same_rows(rows, expected)
