"""Measures of the sales history. Each is one aggregation that combines rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.functions import columns, total
from shelfshift.sources.tables import ITEM_KEY

MEASURES = [
    "quantity_sum",
    "quantity_mean",
    "quantity_std",
    "quantity_count",
    "revenue_sum",
    "revenue_mean",
    "quantity_cv",
]

# Sketch sizes: a relative standard error of 0.8% for distinct counts, 0.2% of rank for quantiles.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 500


def aggregate_item_sales(sales: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per item: the `MEASURES`, `last_sale_date` and `sales_rows`.

    Means are per sales row, not per calendar day, and a measure is 0 where it is undefined. Callers
    pay only for the columns that they go on to use.
    """
    mean = "try_divide(sum(quantity), count(quantity))"
    return sales.groupBy(*scope, *ITEM_KEY).agg(
        *columns(
            quantity_sum=total("quantity"),
            quantity_mean=f"coalesce({mean}, 0)",
            quantity_std="coalesce(stddev_samp(quantity), 0)",
            quantity_count="count(quantity)",
            revenue_sum=total("revenue"),
            revenue_mean="coalesce(avg(revenue), 0)",
            quantity_cv=f"coalesce(try_divide(stddev_samp(quantity), {mean}), 0)",
            last_sale_date="max(sale_date)",
            sales_rows="count(*)",
        )
    )


def latest_date_subquery(rows: DataFrame, date: str = "sale_date") -> Column:
    """A scalar subquery for the latest date in `rows`."""
    return rows.agg(F.max(date)).scalar()


def with_recency(measured: DataFrame, today: Column) -> DataFrame:
    """The published form of `item_sales`, with the days from each item's last sale to `today`."""
    idle_days = (
        F.datediff(today, "last_sale_date").cast("bigint").alias("days_since_last_sale")
    )
    return measured.select(*ITEM_KEY, *MEASURES, "last_sale_date", idle_days)


def compute_item_metrics(sales: DataFrame) -> DataFrame:
    """Level, spread and recency of each item's sales, as of the latest sale of any item."""
    return with_recency(aggregate_item_sales(sales), latest_date_subquery(sales))


def with_city_and_category(
    rows: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the store's `city` and the product's `category`; null for unknown ids."""
    return (
        rows.join(stores.select("store_id", "city"), "store_id", "left")
        .join(products.select("product_id", "category"), "product_id", "left")
        .select(*rows.columns, "city", "category")
    )


def profile_store_sales(sales: DataFrame) -> DataFrame:
    """Per store: exact rows and units, and sketched range of products and quartiles of revenue."""
    return (
        sales.groupBy("store_id")
        .agg(
            *columns(
                sales_rows="count(*)",
                total_units=total("quantity"),
                approx_products=f"hll_sketch_estimate(hll_sketch_agg(product_id, {_DISTINCT_SKETCH_BITS}))",
                quartiles=f"percentile_approx(revenue, array(0.25, 0.5, 0.75), {_QUANTILE_ACCURACY})",
            )
        )
        .select(
            "*",
            *columns(
                revenue_q1="quartiles[0]",
                revenue_median="quartiles[1]",
                revenue_q3="quartiles[2]",
            ),
        )
        .drop("quartiles")
    )
