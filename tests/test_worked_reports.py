"""Edge-case tests for reports and checks, with hand-calculated expected results. All data is synthetic."""

import pytest
from shelfshift.jobs import checks, drafts, network, planning, sales, stock
from tests import chains
from tests.chains import TODAY, days_ago, make_gap_tables
from tests.support import assert_same_rows, write_data_folder

# Covers a positive-cost route, a zero-cost route, a distance-only route, and a missing route (store 2 to store 1).
ROUTES = dict(
    transport_costs=[(1, 2, 10.0), (1, 3, 0.0), (2, 3, None)],
    store_distances=[(1, 2, 7.0), (2, 3, 0.5), (1, 3, None)],
)
DRAFT_TRANSFERS = [
    (1, 1, 1, 2, 5, 4, 99.0, 0.0),
    (2, 1, 1, 2, 6, -1, 99.0, 30.0),
    (3, 1, 1, 3, 5, 9, None, None),
    (4, 1, 2, 3, 5, 6, None, -10.0),
    (5, 2, 2, 1, 5, -2, None, 20.0),
]


@pytest.fixture
def check(spark, tmp_path_factory):
    def run_and_compare(job, expected, **tables):
        assert_same_rows(
            job(
                spark, write_data_folder(tmp_path_factory.mktemp("data"), **tables)
            ).collect(),
            expected,
        )

    return run_and_compare


def test_status_groups_are_case_sensitive_and_exclude_nulls_per_dimension(check):
    stores = [
        (1, None, "Port", None, None),
        (2, None, "port", None, None),
        (3, None, None, None, None),
    ]
    expected = [
        ("city", "Port", 1, 0, 1),
        ("city", "port", 0, 1, 0),
        ("category", "Toys", 1, 2, 0),
    ]
    gap_tables = make_gap_tables({(1, 5): 1, (2, 5): -1, (3, 5): -1, (1, 6): 0})
    check(
        stock.status_by_category_and_city,
        expected,
        stores=stores,
        products=[(5, None, "Toys", None, None)],
        **gap_tables,
    )


def test_attention_rank_is_limited_to_top_ten_imbalanced_stores(check):
    gap_tables = make_gap_tables(
        {(store_id, 5): 1 for store_id in range(1, 12)} | {(11, 6): -1, (12, 5): 0}
    )
    expected = [
        (store_id, 1, 0, 0, 1, store_id + 1 if store_id < 10 else None)
        for store_id in range(1, 11)
    ]
    check(
        stock.status_by_store,
        [*expected, (11, 1, 1, 0, 2, 1), (12, 0, 0, 1, 0, None)],
        **gap_tables,
    )


def test_leaderboards_break_ties_by_id_and_exclude_stores_without_matching_rows(check):
    expected = [
        ("sales", 1, 2, 4),
        ("sales", 2, 1, 2),
        ("sales", 3, 3, 2),
        ("excess", 1, 1, 3),
        ("excess", 2, 2, 3),
    ]
    expected += [
        ("stock", 1, 1, 45),
        ("stock", 2, 2, 39),
        ("stock", 3, 3, 14),
        ("needed", 1, 2, 20),
    ]
    check(
        stock.store_leaderboards,
        expected,
        **make_gap_tables({(1, 5): 3, (2, 5): 3, (2, 6): -20, (3, 5): 0}),
    )


def test_imbalance_ratio_is_null_when_need_is_zero(check):
    expected = [
        (5, 1, 2, 9, 6, 1.5, True),
        (6, 1, 0, 4, 0, None, False),
        (7, 0, 1, 0, 3, 0.0, False),
    ]
    check(
        stock.product_imbalance,
        expected,
        **make_gap_tables({(1, 5): 9, (2, 5): -4, (3, 5): -2, (1, 6): 4, (1, 7): -3}),
    )


def test_well_matched_products_ratio_bounds_are_inclusive(check):
    excess_and_need = {
        1: (300, 100),
        2: (100, 100),
        3: (99, 50),
        4: (301, 100),
        5: (100, 101),
        6: (250, 100),
    }
    gaps = {
        (store_id, product_id): units
        for product_id, (excess, need) in excess_and_need.items()
        for store_id, units in ((1, excess), (2, -need))
    }
    expected = [(1, 6, 250, 100, 2.5), (2, 1, 300, 100, 3.0), (3, 2, 100, 100, 1.0)]
    check(stock.well_matched_products, expected, **make_gap_tables(gaps))


def test_threshold_sweep_uses_strict_comparisons(check):
    """One item has exactly 7 days of cover, and the other exactly 30."""
    excess_by_max_days = {14: 32, 21: 18, 30: 0}
    need_by_min_days = {3: 0, 7: 0, 10: 6}
    expected = [
        (
            min_days,
            max_days,
            int(excess > 0),
            int(need > 0),
            (excess == 0) + (need == 0),
            excess,
            need,
        )
        for min_days, need in need_by_min_days.items()
        for max_days, excess in excess_by_max_days.items()
    ]
    check(stock.threshold_sweep, expected, **make_gap_tables({(1, 5): 0, (2, 5): 18}))


def test_sales_enrichment_preserves_duplicates_and_unmatched_ids(check):
    sale = (TODAY, 1, 5, -1, None, 2.0)
    unmatched_sale = (None, 9, 9, None, 3.0, None)
    dimension_tables = dict(
        stores=[(1, None, "Port ", None, None)],
        products=[(5, None, "toys", None, None)],
    )
    expected = [
        (*sale, "Port ", "toys"),
        (*sale, "Port ", "toys"),
        (*unmatched_sale, None, None),
    ]
    check(
        sales.sales_with_city_category,
        expected,
        sales_history=[sale, sale, unmatched_sale],
        **dimension_tables,
    )


def test_even_split_counts_uncategorised_products_and_assigns_remainder_in_code_point_order(
    check,
):
    categories = ["a", "a", "a", "a", "Z", "é", None, None]
    products = [
        (product_id, None, category, None, None)
        for product_id, category in enumerate(categories)
    ]
    check(
        sales.category_even_split,
        [("Z", 1, 3), ("a", 4, 3), ("é", 1, 2)],
        products=products,
    )


def test_input_overview_counts_duplicates_and_both_route_endpoints(check):
    sales_history = [(days_ago(3), 1, 5, 4, 2.5, None)] * 2 + [
        (None, 2, 5, -1, None, None),
        (TODAY, 2, 5, None, 1.0, None),
    ]
    expected = [
        ("sales_history", 4, 2, 1, days_ago(3), TODAY, 7, 6.0),
        ("inventory", 1, 1, 1, None, None, 0, None),
        ("stores", 0, 0, *[None] * 5),
        ("products", 0, None, 0, *[None] * 4),
        *((table_name, 3, 3, *[None] * 5) for table_name in ROUTES),
    ]
    check(
        checks.input_overview,
        expected,
        sales_history=sales_history,
        inventory=[(1, 5, None, None)],
        **ROUTES,
    )


def test_matrix_quality_flags_diagonal_nulls_and_interpolates_median(check):
    costs = [(1, 1, None), (1, 2, -1.0), (1, 3, 0.0), (2, 1, 4.0), (2, 3, 9.0)]
    expected = [
        ("cost", 2, 3, 1, 1, 1, True, 4, -1.0, 2.0, 3.0, 9.0),
        ("distance", 1, 1, 0, 1, 0, False, 0, None, None, None, None),
    ]
    check(
        checks.matrix_quality,
        expected,
        transport_costs=costs,
        store_distances=[(1, 2, None)],
    )


def test_unusable_routes_reports_reason_per_direction(check):
    absent_routes = [
        (*route, "absent", None, None) for route in ((2, 1), (3, 1), (3, 2))
    ]
    expected = [
        (1, 3, "non_positive_cost", 0.0, None),
        (2, 3, "null_cost", None, 0.5),
        *absent_routes,
    ]
    check(checks.unusable_routes, expected, **ROUTES)


def test_route_coverage_flags_store_only_for_directions_without_routes(check):
    gap_tables = make_gap_tables(
        {
            (1, 5): -4,
            (1, 6): 9,
            (2, 5): 3,
            (3, 5): 1,
            (3, 6): 2,
            (3, 7): -1,
            (9, 5): 5,
            (9, 6): -6,
        }
    )
    expected = [("to", 1, 1, 4), ("from", 3, 2, 3), ("from", 9, 1, 5), ("to", 9, 1, 6)]
    check(checks.route_coverage_check, expected, **ROUTES, **gap_tables)


def test_inventory_row_with_null_stock_is_not_reported_missing(check):
    sale_keys = [
        (TODAY, 1, 5),
        (days_ago(2), 2, 5),
        (None, 2, 5),
        (None, 1, 6),
        (None, 1, 6),
    ]
    tables = dict(
        sales_history=[(*key, None, None, None) for key in sale_keys],
        inventory=[(1, 5, None, None)],
    )
    check(
        checks.sold_pairs_without_stock,
        [(2, 5, 2, days_ago(2), False), (1, 6, 2, None, True)],
        **tables,
    )


def test_rule_based_network_assigns_store_roles(check):
    flows_by_store = {
        1: (0, 20, "outflow", 0, 2),
        2: (0, 10, "outflow", 0, 1),
        3: (12, 0, "inflow", 1, 0),
    }
    flows_by_store[4] = 18, 0, "inflow", 2, 0
    expected = [
        (store, f'Store "{store}", Łódź', *metrics, sum(metrics[3:]) / 3, True)
        for store, metrics in flows_by_store.items()
    ]
    check(planning.rule_based_network, expected, **chains.make_four_store_chain())


def test_zero_cost_transfers_requires_cost_of_exactly_zero(check):
    check(
        drafts.zero_cost_transfers,
        [(1, 1, 1, 2, 5, 4, 7.0, 10.0)],
        draft_transfers=DRAFT_TRANSFERS,
        **ROUTES,
    )


def test_transfer_reduces_source_stock_when_destination_has_no_inventory_row(check):
    expected = [
        (1, 1, 5, 0, 13, 55, 42, 21.0, "Excess", "Balanced"),
        (1, 2, 5, 4, 6, 1, -1, -0.5, "Needed", "Needed"),
        (2, 1, 5, -2, 0, 55, 53, 26.5, "Excess", "Excess"),
        (2, 2, 5, 0, -2, 1, 3, 1.5, "Needed", "Needed"),
    ]
    check(
        drafts.post_transfer_inventory,
        expected,
        draft_transfers=DRAFT_TRANSFERS,
        **make_gap_tables({(1, 5): 13, (2, 5): -13}),
    )


def test_plan_comparison_selects_first_plan_on_cost_tie(check):
    expected = [
        (1, 4, 18, 20.0, 20 / 18, 2, 3, True),
        (2, 1, -2, 20.0, 0.0, 1, 2, False),
    ]
    check(drafts.plan_comparison, expected, draft_transfers=DRAFT_TRANSFERS)


def test_top_flows_counts_self_transfer_as_outgoing_and_incoming(check):
    transfers = [
        (1, 1, 1, 1, 5, 3, None, None),
        (2, 1, 2, 1, 5, 1, None, None),
        (3, 1, 2, 1, 6, 2, None, None),
    ]
    leaderboards = dict(outgoing=(3, 3), incoming=(6, 0), total=(9, 3))
    expected = [
        (1, name, rank, rank, None, units[rank - 1], None)
        for name, units in leaderboards.items()
        for rank in (1, 2)
    ]
    expected += [(1, "edge", 1, 1, 1, 3, 1), (1, "edge", 2, 2, 1, 3, 2)]
    check(network.network_top_flows, expected, draft_transfers=transfers)


def test_edge_intensity_is_null_for_plan_without_positive_flow(check):
    expected = [
        (1, 1, 2, 3, 0.5, 2.5, 0.3 + 0.7 / 3),
        (1, 1, 3, 9, 5.0, 6.5, 1.0),
        (2, 2, 1, -2, 2.0, None, None),
    ]
    check(
        network.edge_flow_intensity,
        [*expected, (1, 2, 3, 6, 2.75, 4.5, 0.3 + 1.4 / 3)],
        draft_transfers=DRAFT_TRANSFERS,
    )
