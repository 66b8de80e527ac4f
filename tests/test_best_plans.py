"""Tests for the optimal plan, the coverage plan that penalizes unmet demand, and the stress test job."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfshift import SearchSettings
from shelfshift.cli import main
from shelfshift.jobs import rebalancing, stress
from shelfshift.plans.optimal import min_cost_max_flow
from tests import chains
from tests.brute_force import Chain, to_moves
from tests.support import (
    assert_same_rows,
    fetch_rows,
    read_csv,
    read_json,
    get_sample_folder,
    write_data_folder,
)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=6, max_size=6),
    st.lists(
        st.sampled_from([0.1, 0.2, 0.3, 1, 7, math.inf, math.inf]),
        min_size=9,
        max_size=9,
    ),
)
def test_min_cost_max_flow_matches_exhaustive_search(gaps, unit_costs):
    (excess, need), cost = np.reshape(gaps, (2, 3)), np.reshape(unit_costs, (3, 3))
    capacity = np.minimum.outer(excess, need) * np.isfinite(cost)
    flows = np.array(
        list(itertools.product(*(range(units + 1) for units in capacity.ravel())))
    ).reshape(-1, 3, 3)
    feasible = flows[
        (flows.sum(axis=2) <= excess).all(axis=1)
        & (flows.sum(axis=1) <= need).all(axis=1)
    ]

    def score_flow(flow):
        return -flow.sum(), round((flow * np.nan_to_num(cost, posinf=0)).sum(), 9)

    solution = min_cost_max_flow(excess, need, cost)
    assert (feasible == solution).all(axis=(1, 2)).any() and score_flow(
        solution
    ) == min(map(score_flow, feasible))


def test_optimal_plan_uses_costlier_routes_to_deliver_more_and_values_stock_by_units(
    spark, tmp_path
):
    stock = {1: 52, 2: 52, 3: 4, 4: 5}
    routes = [(1, 3, 1.0), (1, 4, 2.0), (2, 3, 5.0)]
    folder = write_data_folder(
        tmp_path / "data",
        sales_history=[(chains.TODAY, store, 5, 2, None, None) for store in stock],
        inventory=[(store, 5, units, None) for store, units in stock.items()],
        store_distances=routes[:1],
        transport_costs=routes,
    )
    spark.sql("SELECT 5L AS product_id").write.mode("overwrite").parquet(
        f"{folder}/products.parquet"
    )
    plan_df = rebalancing.optimal_transfer_plan(spark, folder, str(tmp_path))
    assert sorted(plan_df.collect()) == [
        (1, 3, 5, 1, 1.0, 1.0),
        (1, 4, 5, 9, 0.0, 18.0),
        (2, 3, 5, 9, 0.0, 45.0),
    ]

    comparison = {
        row["algorithm"]: row for row in read_csv(tmp_path / "algorithm_comparison.csv")
    }
    assert {name: row["total_units"] for name, row in comparison.items()} == {
        "Rule-Based": "10",
        "Optimal": "19",
    }
    assert all(float(row["run_seconds"]) > 0 for row in comparison.values())
    assert [
        row["inventory_value"] for row in read_csv(tmp_path / "optimal_impact.csv")
    ] == ["113.0", "113.0"]
    assert len(read_csv(tmp_path / "optimal_transfers.csv")) == 3


def test_optimal_plan_is_no_worse_than_greedy_for_any_product(
    spark, odd_folder, shuffled_folder
):
    chain = Chain.of(odd_folder)
    rows = rebalancing.optimal_transfer_plan(spark, odd_folder).collect()

    def score_by_product(moves):
        scores = defaultdict(lambda: np.zeros(2))
        for *_, product, units, _, cost in moves:
            scores[product] += -units, cost
        return {product: tuple(score) for product, score in scores.items()}

    optimal = score_by_product(rows)
    greedy = score_by_product(chain.greedy())
    assert chain.is_feasible(to_moves(rows)) and all(
        chain.cost[row[:2]] > 0 for row in rows
    )
    assert (
        all(optimal[product] <= score for product, score in greedy.items())
        and optimal != greedy
    )
    assert_same_rows(
        rebalancing.optimal_transfer_plan(spark, shuffled_folder).collect(), rows
    )


def test_coverage_plan_fills_shortages_only_when_penalty_exceeds_transport_cost(
    spark, tmp_path
):
    products = [(5, "Kettle", None, 2030.0, 30.0), (6, "Soap", None, 3.0, None)]
    folder = write_data_folder(
        tmp_path / "data", **chains.make_four_store_chain() | dict(products=products)
    )
    assert rebalancing.coverage_genetic_plan(
        spark, folder, str(tmp_path)
    ).collect() == [(1, 4, 5, 8, 15, 12_000, 2000)]
    totals = dict(
        needed_units=30,
        delivered_units=8,
        unmet_units=22,
        transport_cost=12_000,
        total_penalty=24_000,
    )
    assert read_json(tmp_path / "coverage_summary.json") == totals
    assert (
        float(read_csv(tmp_path / "genetic_progress.csv")[-1]["best_fitness"]) == 36_000
    )

    flat_penalty_rows = rebalancing.coverage_genetic_plan(
        spark, folder, search=SearchSettings(unmet_penalty=10_000)
    ).collect()
    no_penalty_rows = rebalancing.genetic_rebalancing(spark, folder).collect()
    assert (
        sum(row.units for row in flat_penalty_rows)
        == 30
        > sum(row.units for row in no_penalty_rows)
    )


def test_fitness_includes_unfulfillable_demand_and_allows_zero_flat_penalty(
    spark, tmp_path
):
    tables = chains.make_four_store_chain()
    tables["products"] = [
        (5, "Kettle", None, 2030.0, 30.0),
        (7, "Lamp", None, 150.0, 50.0),
    ]
    tables["sales_history"] += [(chains.TODAY, 3, 7, 2, None, None)]
    tables["inventory"] += [(3, 7, 9, None)]
    folder = write_data_folder(tmp_path / "data", **tables)
    for options, fitness in (
        ([], 36_000 + 5 * 100),
        (["--unmet-penalty=0"], 0),
        (["--unmet-penalty=1"], 35),
    ):
        assert (
            main(
                [
                    "coverage_genetic_plan",
                    f"--data-dir={folder}",
                    f"--results-dir={tmp_path}",
                    *options,
                ]
            )
            == 0
        )
        summary, progress = read_json(tmp_path / "coverage_summary.json"), read_csv(
            tmp_path / "genetic_progress.csv"
        )
        assert (
            float(progress[-1]["best_fitness"])
            == summary["transport_cost"] + summary["total_penalty"]
            == fitness
        )
        assert all(
            float(row["avg_fitness"]) >= float(row["best_fitness"]) >= fitness
            for row in progress
        )


def test_coverage_plan_achieves_most_of_optimal_savings(spark):
    folder = get_sample_folder("sf0.01")
    chain = Chain.of(folder)
    rows = rebalancing.coverage_genetic_plan(spark, folder).collect()
    margins = Counter(
        dict(
            fetch_rows(
                folder, "SELECT product_id, greatest(price - cost, 0) FROM products"
            )
        )
    )
    savings = [
        move[3] * margins[move[2]] - chain.fitness([move]) for move in to_moves(rows)
    ]
    assert chain.is_feasible(to_moves(rows)) and min(savings) > 0

    optimal_savings = 0
    for product in {product_id for _, product_id in chain.excess} & {
        product_id for _, product_id in chain.need
    }:
        sides = [
            {item[0]: n for item, n in gaps.items() if item[1] == product}
            for gaps in (chain.excess, chain.need)
        ]
        unit_costs = np.array(
            [
                [chain.fitness([(src, dst, product, 1)]) for dst in sides[1]]
                for src in sides[0]
            ]
        )
        gain = np.maximum(margins[product] - unit_costs, 0)
        flow = min_cost_max_flow(
            *(np.array([*side.values()]) for side in sides), gain.max() + 1.0 - gain
        )
        optimal_savings += (flow * gain).sum()
    assert 0.6 * optimal_savings <= sum(savings) <= optimal_savings * (1 + 1e-9)


def test_stress_scenarios_meet_quotas_and_are_planned_independently(
    spark, odd_folder, shuffled_folder, tmp_path
):
    rows = stress.rebalancing_stress_test(spark, odd_folder, str(tmp_path)).collect()
    assert_same_rows(
        stress.rebalancing_stress_test(spark, shuffled_folder).collect(), rows
    )
    day_ranges = dict(Excess=(25.2, 35.7), Shortage=(2.1, 5.6), Balanced=(7, 18.9))
    chain = Chain.of(odd_folder)
    summary = {
        row["scenario"]: row for row in read_csv(tmp_path / "stress_summary.csv")
    }
    for scenario, percents in dict(mild=(20, 20), severe=(50, 30)).items():
        items = {
            (row.store_id, row.product_id): row
            for row in rows
            if row.scenario == scenario
        }
        for row in items.values():
            counts = Counter(
                other.assigned_status
                for other in items.values()
                if other.product_id == row.product_id
            )
            quotas = [max(1, counts.total() * percent // 100) for percent in percents]
            if sum(quotas) > counts.total() * 0.7:
                quotas = [
                    max(1, math.floor(quota * (counts.total() * 0.7 / sum(quotas))))
                    for quota in quotas
                ]
            assert (
                [counts["Excess"], counts["Shortage"]]
                == [row.excess_quota, row.shortage_quota]
                == quotas
            )
            lower, upper = (
                math.floor(max(1, row.avg_daily_sales) * days)
                for days in day_ranges[row.assigned_status]
            )
            assert lower <= row.current_stock <= upper

        excess = {
            item: row.excess_units for item, row in items.items() if row.excess_units
        }
        need = {
            item: row.needed_units for item, row in items.items() if row.needed_units
        }
        net_units = Counter()
        for src, dst, product, units, *_ in Chain(
            excess, need, chain.distance, chain.cost
        ).greedy():
            net_units.update({(src, product): -units, (dst, product): units})
        assert all(
            row.units_in - row.units_out == net_units[item]
            for item, row in items.items()
        )
        assert int(summary[scenario]["delivered_units"]) == (+net_units).total() > 0
        inventory_rows = read_csv(tmp_path / f"{scenario}_inventory.csv")
        assert [row["last_updated"] for row in inventory_rows] == [
            str(chains.TODAY)
        ] * len(items)


def test_empty_input_produces_no_rows_or_plan_files(
    spark, empty_folder, tmp_path, caplog
):
    for job in (
        rebalancing.optimal_transfer_plan,
        rebalancing.coverage_genetic_plan,
        stress.rebalancing_stress_test,
    ):
        assert job(spark, empty_folder, str(tmp_path)).collect() == []
    assert not list(tmp_path.glob("*transfers.csv"))
    assert "Scenario mild has only 0 transferable products" in caplog.text
