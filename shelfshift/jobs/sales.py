"""Jobs that analyse the sales history and the product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from shelfshift.operators import sales, scenarios
from shelfshift.settings import SEED
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.results import ResultsFolder


def sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales volume, variability and recency metrics for each item."""
    return sales.compute_item_metrics(DataFolder(spark, data_dir).sales)


def sales_with_city_category(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Enrich the sales history with store city and product category, and write it as a table."""
    data = DataFolder(spark, data_dir)
    enriched_sales = sales.with_city_and_category(
        data.sales, data.stores, data.products
    )
    return ResultsFolder(spark, results_dir).write_table(
        "sales_with_city_category.parquet", enriched_sales
    )


def approx_store_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store's sales in one pass, with approximate distinct product counts and revenue quartiles."""
    return sales.profile_store_sales(DataFolder(spark, data_dir).sales)


def demand_scenario_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual monthly sales with a what-if scenario that applies the demand factors."""
    data = DataFolder(spark, data_dir)
    return scenarios.restate_sales(
        data.sales, data.stores, data.products, data.demand_factors
    )


def status_quota_assignment(
    spark: SparkSession, data_dir: str, percent: int = 20, seed: int = SEED
) -> DataFrame:
    """Sample a quota of excess and shortage stores for each product, to stress-test the planners."""
    return scenarios.draw_status_quotas(
        DataFolder(spark, data_dir).sales, percent, seed
    )


def category_even_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each category's product count deviates from an even split of the catalogue."""
    return scenarios.compare_to_even_split(DataFolder(spark, data_dir).products)
