"""Consistency checks across input tables, to run before relying on an analysis or a plan."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from shelfshift.functions import columns, literal, total
from shelfshift.operators.sales import aggregate_item_sales
from shelfshift.sources.tables import ITEM_KEY

_NULL_COUNT = "CAST(NULL AS BIGINT)"


def profile_inputs(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row, store and product counts, date range and totals, where applicable."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in inputs.items())
    )


def find_sales_without_inventory(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find items with sales but no inventory row, flagging products that no store stocks."""
    stocked_products = inventory.selectExpr("product_id", "true AS stocked").distinct()
    return (
        aggregate_item_sales(sales)
        .join(inventory, ITEM_KEY, "left_anti")
        .join(stocked_products, "product_id", "left")
        .selectExpr(
            *ITEM_KEY,
            "sales_rows",
            "last_sale_date",
            "stocked IS NULL AS product_unstocked",
        )
    )


def find_stores_missing_costs(positions: DataFrame, costs: DataFrame) -> DataFrame:
    """Find stores missing from the cost matrix as an origin for their excess or a destination for their need."""
    store_imbalances = (
        positions.filter("inventory_status != 'Balanced'")
        .groupBy(
            *columns(side="IF(inventory_status = 'Excess', 'from', 'to')"), "store_id"
        )
        .agg(
            *columns(
                item_count="count(*)",
                stranded_units="sum(greatest(excess_units, needed_units, 0))",
            )
        )
    )
    cost_endpoints = costs.selectExpr(
        "stack(2, 'from', from_store_id, 'to', to_store_id) AS (side, store_id)"
    )
    return store_imbalances.join(
        cost_endpoints.distinct(), ["side", "store_id"], "left_anti"
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    def find_column(*candidates: str) -> str | None:
        return next((column for column in candidates if column in df.columns), None)

    row_count = "count(*)"
    if find_column("from_store_id"):
        df = df.selectExpr("explode(array(from_store_id, to_store_id)) AS store_id")
        row_count = "count(*) DIV 2"
    date_expr = find_column("sale_date", "last_updated") or "CAST(NULL AS DATE)"
    units_col = find_column("quantity", "current_stock")
    return df.agg(
        *columns(
            table_name=literal(name),
            row_count=row_count,
            store_count=(
                "count(DISTINCT store_id)" if find_column("store_id") else _NULL_COUNT
            ),
            product_count=(
                "count(DISTINCT product_id)"
                if find_column("product_id")
                else _NULL_COUNT
            ),
            first_date=f"min({date_expr})",
            last_date=f"max({date_expr})",
            total_units=total(units_col) if units_col else _NULL_COUNT,
            total_revenue=(
                total("revenue") if find_column("revenue") else "CAST(NULL AS DOUBLE)"
            ),
        )
    )
