"""What-if scenarios for the retail chain: restated demand, sampled stress-test groups and an even category split."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfshift.cluster import get_num_partitions
from shelfshift.functions import columns, cover, draws, literal, total
from shelfshift.operators.ranking import with_row_number
from shelfshift.operators.sales import aggregate_item_sales
from shelfshift.settings import SEED, SettingError

# Seasonal demand multipliers: (category, months, factor).
SEASONAL_FACTORS = (
    ("Electronics", (12, 1), 1.5),
    ("Home Goods", (12, 1), 1.3),
    ("Clothing", (6, 7, 8), 1.2),
    ("Beauty", (6, 7, 8), 1.3),
)

# Stress-test bounds: (min, max) days of cover per status, and the maximum share of unbalanced stores.
STRESS_DAYS = dict(Excess=(25.2, 35.7), Shortage=(2.1, 5.6), Balanced=(7.0, 18.9))
MAX_UNBALANCED_SHARE = 0.7


def restate_sales(
    sales: DataFrame, stores: DataFrame, products: DataFrame, factors: DataFrame
) -> DataFrame:
    """Aggregate monthly units by city and category, both actual and scaled by `factors` and seasonality.

    Each sale is scaled individually and rounded down, to a minimum of one unit. Product returns and
    undated rows are excluded.
    """
    seasonal_cases = " ".join(
        f"WHEN category = '{category}' AND month(sale_date) IN {months} THEN {factor}D"
        for category, months, factor in SEASONAL_FACTORS
    )
    factor = f"coalesce(factor, 1) * CASE {seasonal_cases} ELSE 1D END"
    return (
        sales.filter("sale_date IS NOT NULL AND quantity > 0")
        .select("sale_date", "store_id", "product_id", "quantity")
        .join(stores.select("store_id", "city"), "store_id", "left")
        .join(
            products.select("product_id", "category", "price", "cost"),
            "product_id",
            "left",
        )
        .join(factors, ["city", "category"], "left")
        .select("*", *columns(restated=f"greatest(1, floor(quantity * ({factor})))"))
        .groupBy(*columns(sale_month="trunc(sale_date, 'MONTH')"), "city", "category")
        .agg(
            *columns(
                actual_units="sum(quantity)",
                scenario_units="sum(restated)",
                scenario_revenue=total("restated * price"),
                scenario_cost=total("restated * cost"),
            )
        )
    )


def draw_status_quotas(
    sales: DataFrame, percent: int = 20, seed: int = SEED
) -> DataFrame:
    """Randomly label `percent` of each product's selling stores as 'Excess' and an equal number as 'Shortage'.

    Each group gets at least one store, so products sold in a single store are excluded.
    """
    if not 0 <= percent <= 50:
        raise SettingError(
            "The two groups can take at most 50 percent of the stores each."
        )
    status = _sampled_status_expr("quota", "quota")
    return (
        _shuffled_sellers(aggregate_item_sales(sales), seed)
        .select(
            "product_id",
            "store_id",
            "selling_stores",
            "turn",
            *columns(quota=_quota_expr(str(percent))),
        )
        .select(
            "*",
            *columns(
                balanced_stores="selling_stores - 2 * quota", assigned_status=status
            ),
        )
        .drop("turn")
    )


def generate_stressed_stock(
    item_sales: DataFrame,
    scenarios: Mapping[str, tuple[int, int]],
    seed: int = SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """Generate stock levels for each selling item in `item_sales` under each stress scenario.

    A scenario is an (excess, shortage) pair of percentages. Per product, that share of stores is sampled for each
    status, with a minimum of one. Both quotas are scaled down proportionally if together they exceed
    `MAX_UNBALANCED_SHARE`. Each item's stock then covers a random number of days.

    The input is repartitioned by product into `num_partitions` (default: `get_num_partitions`) before its rows are
    replicated per scenario.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {excess}, {shortage}"
        for name, (excess, shortage) in scenarios.items()
    )
    repartitioned = item_sales.repartition(
        num_partitions or get_num_partitions(item_sales.sparkSession), "product_id"
    )
    items = repartitioned.selectExpr(
        "*",
        f"stack({len(scenarios)}, {stack_args}) AS (scenario, excess_percent, shortage_percent)",
    )
    total_quota = (
        f"({_quota_expr('excess_percent')} + {_quota_expr('shortage_percent')})"
    )
    max_quota = f"selling_stores * {MAX_UNBALANCED_SHARE}D"
    quotas = {
        f"{status}_quota": f"greatest(1, floor({_quota_expr(f'{status}_percent')} * least({max_quota} / {total_quota}, 1)))"
        for status in ("excess", "shortage")
    }
    uniform = draws.random_uniform(seed, "'days'", "scenario", "product_id", "store_id")
    days_cases = " ".join(
        f"WHEN '{name}' THEN {low}D + {high - low}D * {uniform}"
        for name, (low, high) in STRESS_DAYS.items()
    )
    return (
        _shuffled_sellers(items, seed, "scenario")
        .select(
            "*",
            *columns(
                **quotas,
                avg_daily_sales=cover.daily_sales("quantity_sum", "quantity_count"),
            ),
        )
        .select("*", *columns(assigned_status=_sampled_status_expr(*quotas)))
        .select(
            "scenario",
            "store_id",
            "product_id",
            *quotas,
            "assigned_status",
            "avg_daily_sales",
        )
        .select(
            "*",
            *columns(
                current_stock=f"floor(greatest(1, avg_daily_sales) * CASE assigned_status {days_cases} END)"
            ),
        )
    )


def compare_to_even_split(products: DataFrame) -> DataFrame:
    """Compare each category's product count with an even split, assigning the remainder to the first categories."""
    totals = products.agg(
        *columns(
            whole="struct(count(*) AS products, count(DISTINCT category) AS categories)"
        )
    )
    category_counts = (
        products.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(*columns(product_count="count(*)"))
    )
    even_share = "whole.products DIV whole.categories + IF(position <= whole.products % whole.categories, 1, 0)"
    return (
        with_row_number(category_counts, ["category"])
        .withColumn("whole", totals.scalar())
        .select("category", "product_count", *columns(even_share=even_share))
    )


def _shuffled_sellers(item_sales: DataFrame, seed: int, *scope: str) -> DataFrame:
    """Keep products with at least two `selling_stores` and give each store a random rank (`turn`) per product."""
    partition_by = f"PARTITION BY {', '.join([*scope, 'product_id'])}"
    random_order = (
        f"{draws.random_key(seed, *scope, 'product_id', 'store_id')}, store_id"
    )
    random_rank = f"row_number() OVER ({partition_by} ORDER BY {random_order})"
    window_cols = columns(
        selling_stores=f"count(*) OVER ({partition_by})", turn=random_rank
    )
    return (
        item_sales.filter("quantity_sum > 0")
        .select("*", *window_cols)
        .filter("selling_stores >= 2")
    )


def _quota_expr(percent: str) -> str:
    return f"greatest(1, selling_stores * {percent} DIV 100)"


def _sampled_status_expr(excess_quota: str, shortage_quota: str) -> str:
    return f"IF(turn <= {excess_quota}, 'Excess', IF(turn <= {excess_quota} + {shortage_quota}, 'Shortage', 'Balanced'))"
