"""Tests that approximate aggregates stay within their error bounds and sampled quotas are exact."""

from collections import Counter, defaultdict

import numpy as np

from shelfshift.jobs import sales, sql, stock
from tests.support import assert_same_rows, fetch_rows, get_sample_folder


def is_near_rank(estimate, values, quantile):
    values = np.array(values)
    below = (values < estimate).sum()
    above = (values > estimate).sum()
    return (
        below <= (quantile + 0.01) * len(values) + 1
        and above <= (1.01 - quantile) * len(values) + 1
    )


def test_sales_velocity_splits_at_approximate_median(spark):
    folder = get_sample_folder("sf0.01")
    rows = stock.approx_sales_velocity(spark, folder).collect()
    exact = fetch_rows(
        folder,
        f"SELECT store_id, product_id, avg_daily_sales FROM ({sql.load_statement('inventory_analysis')})",
    )
    assert_same_rows((row[:3] for row in rows), exact)
    (threshold,) = {row.threshold for row in rows}
    assert is_near_rank(threshold, [row.avg_daily_sales for row in rows], 0.5)
    assert all(
        (row.sales_velocity == "Fast") == (row.avg_daily_sales >= threshold)
        for row in rows
    )


def test_approx_store_profile_is_within_error_bounds(spark):
    folder = get_sample_folder("sf0.1")
    aggregates = "count(*), coalesce(sum(quantity), 0), count(DISTINCT product_id), list(revenue) FILTER (revenue NOTNULL)"
    exact = {
        store: metrics
        for store, *metrics in fetch_rows(
            folder, f"SELECT store_id, {aggregates} FROM sales_history GROUP BY 1"
        )
    }
    rows = sales.approx_store_sales_profile(spark, folder).collect()
    assert len(rows) == len(exact)
    for store, count, units, approx_distinct, *quartiles in rows:
        *totals, exact_distinct, revenues = exact[store]
        assert [count, units] == totals
        assert abs(approx_distinct - exact_distinct) <= max(0.05 * exact_distinct, 2)
        assert all(
            is_near_rank(value, revenues, quantile)
            for value, quantile in zip(quartiles, (0.25, 0.5, 0.75))
        )


def test_quota_assignment_is_exact_and_deterministic(
    spark, odd_folder, shuffled_folder
):
    rows = sales.status_quota_assignment(spark, odd_folder).collect()
    selling_stores_query = """SELECT product_id, store_id, count(*) OVER (PARTITION BY product_id) AS stores
        FROM sales_history GROUP BY 1, 2 HAVING avg(quantity) > 0 QUALIFY stores >= 2"""
    assert_same_rows(
        (row[:3] for row in rows), fetch_rows(odd_folder, selling_stores_query)
    )
    status_counts = defaultdict(Counter)
    for row in rows:
        status_counts[row.product_id][row.assigned_status] += 1
    for row in rows:
        quota = max(1, row.selling_stores // 5)
        assert (row.quota, row.balanced_stores) == (
            quota,
            row.selling_stores - 2 * quota,
        )
        assert status_counts[row.product_id] == Counter(
            Excess=quota, Shortage=quota, Balanced=row.balanced_stores
        )
    assert len({row.store_id for row in rows if row.assigned_status == "Excess"}) > 5
    assert_same_rows(
        sales.status_quota_assignment(spark, shuffled_folder).collect(), rows
    )
