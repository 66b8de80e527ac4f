"""Summarize excess stock and shortages across the store chain."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from shelfshift.cluster import materialize
from shelfshift.functions import columns, cover, ratio_or_zero, struct
from shelfshift.operators.ranking import top_n_per_group
from shelfshift.settings import DayLimits

LEADERBOARD_SIZE = 10

# Fractions of unbalanced items above which the severity is HIGH and MEDIUM, respectively.
HIGH_IMBALANCE, MEDIUM_IMBALANCE = 0.4, 0.2

# Transfers are rarely worth planning unless at least this many products have both excess and need.
MIN_TRANSFERABLE_PRODUCTS = 10

# A well-matched product has at least this much excess and an excess-to-need ratio in this range.
MATCH_MIN_EXCESS = 100
MATCH_LOWEST_RATIO = 1
MATCH_IDEAL_RATIO = 2
MATCH_HIGHEST_RATIO = 3


def summarize_imbalance(positions: DataFrame) -> DataFrame:
    """Return one row with item counts and percentages by status, excess and needed units, and their ratio."""
    counts = cover.status_counts()
    percentages = {
        name.replace("_items", "_pct"): f"try_divide(100 * {count}, count(*))"
        for name, count in counts.items()
    }
    units = cover.gap_totals()
    ratio = ratio_or_zero(units["excess_units"], units["needed_units"])
    return positions.agg(
        *columns(
            total_items="count(*)",
            **counts,
            **percentages,
            **units,
            excess_to_needed_ratio=ratio,
        )
    )


def assess_severity(positions: DataFrame) -> DataFrame:
    """Return one row with item counts by status, the percentage in excess, and the imbalance severity."""
    imbalance_ratio = "try_divide(excess_items + needed_items, total_items)"
    severity = f"""CASE WHEN {imbalance_ratio} > {HIGH_IMBALANCE}D THEN 'HIGH'
        WHEN {imbalance_ratio} > {MEDIUM_IMBALANCE}D THEN 'MEDIUM' WHEN total_items > 0 THEN 'LOW' END"""
    return summarize_imbalance(positions).select(
        *cover.status_counts(),
        *columns(excess_percentage="excess_pct", imbalance_severity=severity),
    )


def sweep_limits(
    positions: DataFrame, candidate_limits: Iterable[DayLimits]
) -> DataFrame:
    """Compute item counts and unit totals by status for each set of limits in a single pass."""

    def summary_expr(limits: DayLimits) -> str:
        status = cover.status(limits)
        return struct(
            min_days=f"{limits.min_days}L",
            max_days=f"{limits.max_days}L",
            **cover.status_counts(status),
            **cover.gap_totals(
                cover.excess_units(limits, status), cover.needed_units(limits, status)
            ),
        )

    summaries = f"array({', '.join(map(summary_expr, candidate_limits))})"
    return positions.agg(*columns(outcomes=summaries)).selectExpr("inline(outcomes)")


def summarize_by_label(
    labelled_positions: DataFrame, dimensions: Iterable[str]
) -> DataFrame:
    """Count items by status for each non-null value (`label`) of each column in `dimensions`."""
    return (
        labelled_positions.unpivot(
            "inventory_status", list(dimensions), "dimension", "label"
        )
        .filter("label IS NOT NULL")
        .groupBy("dimension", "label")
        .agg(*columns(**cover.status_counts()))
    )


def summarize_by_store(positions: DataFrame) -> DataFrame:
    """Count each store's items by status and rank the ten stores with the most unbalanced items."""
    unbalanced_count = "count_if(inventory_status != 'Balanced')"
    stores = materialize(
        positions.groupBy("store_id").agg(
            *columns(**cover.status_counts(), attention_items=unbalanced_count)
        )
    )
    ranked = top_n_per_group(
        stores.filter("attention_items > 0"),
        LEADERBOARD_SIZE,
        ["-attention_items", "store_id"],
    )
    return stores.join(
        ranked.selectExpr("store_id", "position AS attention_rank"), "store_id", "left"
    )


def summarize_by_product(positions: DataFrame) -> DataFrame:
    """Compare each product's total excess and need across all stores."""
    return (
        positions.groupBy("product_id")
        .agg(
            *columns(
                excess_stores="count_if(inventory_status = 'Excess')",
                needed_stores="count_if(inventory_status = 'Needed')",
                **cover.gap_totals(
                    "greatest(excess_units, 0)", "greatest(needed_units, 0)"
                ),
            )
        )
        .select(
            "*",
            *columns(
                ratio="try_divide(excess_units, needed_units)",
                is_transferable="excess_stores > 0 AND needed_stores > 0",
            ),
        )
    )


def get_best_matched_products(product_summary: DataFrame, limit: int = 5) -> DataFrame:
    """Return the `summarize_by_product` rows whose excess is closest to twice their need."""
    candidates = product_summary.filter(
        f"excess_units >= {MATCH_MIN_EXCESS} AND ratio BETWEEN {MATCH_LOWEST_RATIO} AND {MATCH_HIGHEST_RATIO}"
    )
    best_matches = top_n_per_group(
        candidates, limit, [f"abs(ratio - {MATCH_IDEAL_RATIO})", "product_id"]
    )
    return best_matches.select(
        "position", "product_id", "excess_units", "needed_units", "ratio"
    )


def assess_transfer_readiness(product_summary: DataFrame) -> DataFrame:
    """Aggregate `summarize_by_product` output to one row: the transferable product count and whether it is too low."""
    transferable_count = "count_if(is_transferable)"
    return product_summary.agg(
        *columns(
            stocked_products="count(*)",
            transferable_products=transferable_count,
            transferable_pct=f"try_divide(100 * {transferable_count}, count(*))",
            too_few=f"{transferable_count} < {MIN_TRANSFERABLE_PRODUCTS}",
        )
    )


def build_leaderboards(item_sales: DataFrame, positions: DataFrame) -> DataFrame:
    """Rank the top ten stores by units sold (from `aggregate_item_sales`), in stock, in excess and needed."""
    stock_totals = positions.groupBy("store_id").agg(
        *columns(
            stock="sum(current_stock)",
            excess="sum(excess_units) FILTER (WHERE inventory_status = 'Excess')",
            needed="sum(needed_units) FILTER (WHERE inventory_status = 'Needed')",
        )
    )
    sales_totals = item_sales.groupBy("store_id").agg(
        *columns(board="'sales'", units="sum(quantity_sum)")
    )
    entries = stock_totals.unpivot("store_id", None, "board", "units").filter(
        "units IS NOT NULL"
    )
    ranked = top_n_per_group(
        entries.unionByName(sales_totals),
        LEADERBOARD_SIZE,
        ["-units", "store_id"],
        per=["board"],
    )
    return ranked.select("board", "position", "store_id", "units")


def build_histograms(values: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Build an equal-width histogram of the non-null `value`s of each `measure`, including empty bins.

    Bins are assigned using decimal arithmetic, so a value on a boundary always falls in the higher
    bin. A measure with a single distinct value gets a range of width 1 centred on that value.
    """
    value_counts = materialize(
        values.filter("value IS NOT NULL")
        .groupBy("measure", "value")
        .agg(*columns(occurrences="count(*)"))
    )
    bin_counts = ", ".join(f"'{measure}', {count}L" for measure, count in bins.items())
    padding = "IF(min(value) = max(value), 0.5, 0)"
    bounds = value_counts.groupBy("measure").agg(
        *columns(
            low=f"CAST(min(value) AS DECIMAL(28, 6)) - {padding}",
            high=f"CAST(max(value) AS DECIMAL(28, 6)) + {padding}",
            bins=f"map({bin_counts})[measure]",
        )
    )
    bin_index = (
        "least((CAST(value AS DECIMAL(28, 6)) - low) * bins DIV (high - low), bins - 1)"
    )
    binned = value_counts.join(bounds, "measure").selectExpr(
        *bounds.columns, f"{bin_index} AS bin", "occurrences"
    )
    empty_bins = bounds.selectExpr(
        "*", "explode(sequence(0L, bins - 1)) AS bin", "0L AS occurrences"
    )

    def bin_edge_expr(index: str) -> str:
        return f"double(low) + {index} * double(high - low) / bins"

    return (
        binned.union(empty_bins)
        .groupBy(
            "measure",
            "bin",
            *columns(
                bin_start=bin_edge_expr("bin"), bin_end=bin_edge_expr("(bin + 1)")
            ),
        )
        .agg(*columns(value_count="sum(occurrences)"))
    )
