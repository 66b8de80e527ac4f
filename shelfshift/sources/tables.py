"""Schemas and CSV file names of the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# An item is a (store, product) pair; a route is a (source store, destination store) pair.
ITEM_KEY = ["store_id", "product_id"]
ROUTE_KEY = ["from_store_id", "to_store_id"]


class InputError(ValueError):
    """Raised when a job can't start because an input or a required column is missing."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Specification of an input table.

    `types` maps column names to Spark types, and `required` lists the mandatory columns.
    `headings` overrides the CSV header names accepted for a column, in priority order.
    An `open_ended` table also includes any additional numeric columns found in its files.
    """

    name: str
    csv_name: str
    types: Mapping[str, str]
    required: tuple[str, ...]
    headings: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    open_ended: bool = False

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def headings_of(self, column: str) -> tuple[str, ...]:
        """Return the CSV header names accepted for `column`, in priority order."""
        return self.headings.get(column, (column,))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS blank) WHERE false"
    )


SALES = TableSpec(
    "sales_history",
    "sales_data.csv",
    dict(
        sale_date="DATE",
        store_id="BIGINT",
        product_id="BIGINT",
        quantity="BIGINT",
        revenue="DOUBLE",
        cost="DOUBLE",
    ),
    required=("sale_date", "store_id", "product_id", "quantity"),
    headings={"sale_date": ("date",), "quantity": ("quantity", "quantity_sold")},
)
INVENTORY = TableSpec(
    "inventory",
    "inventory_data.csv",
    dict(
        store_id="BIGINT",
        product_id="BIGINT",
        current_stock="BIGINT",
        last_updated="DATE",
    ),
    required=("store_id", "product_id", "current_stock"),
    headings={
        "current_stock": (
            "quantity",
            "current_stock",
            "stock_quantity",
            "inventory_level",
        )
    },
)
STORES = TableSpec(
    "stores",
    "stores.csv",
    dict(
        store_id="BIGINT",
        store_name="STRING",
        city="STRING",
        latitude="DOUBLE",
        longitude="DOUBLE",
    ),
    required=("store_id",),
    headings={"store_name": ("store_name", "name")},
)
PRODUCTS = TableSpec(
    "products",
    "products.csv",
    dict(
        product_id="BIGINT",
        product_name="STRING",
        category="STRING",
        price="DOUBLE",
        cost="DOUBLE",
    ),
    required=("product_id",),
    headings={"product_name": ("product_name", "name")},
)
DISTANCES = TableSpec(
    "store_distances",
    "distance_matrix.csv",
    dict(from_store_id="BIGINT", to_store_id="BIGINT", distance_km="DOUBLE"),
    required=(*ROUTE_KEY, "distance_km"),
)
COSTS = TableSpec(
    "transport_costs",
    "transport_cost_matrix.csv",
    dict(from_store_id="BIGINT", to_store_id="BIGINT", cost_per_unit="DOUBLE"),
    required=(*ROUTE_KEY, "cost_per_unit"),
)
DRAFTS = TableSpec(
    "draft_transfers",
    "draft_transfers.csv",
    dict(
        transfer_id="BIGINT",
        plan_id="BIGINT",
        from_store_id="BIGINT",
        to_store_id="BIGINT",
        product_id="BIGINT",
        units="BIGINT",
        distance_km="DOUBLE",
        transport_cost="DOUBLE",
    ),
    required=(*ROUTE_KEY, "product_id", "units"),
)
STOCK_COUNTS = TableSpec(
    "stock_counts",
    "stock_counts.csv",
    dict(count_id="BIGINT", **INVENTORY.types),
    required=("count_id", *INVENTORY.types),
)
CAMPAIGNS = TableSpec(
    "demand_regressors",
    "demand_regressors.csv",
    dict(
        ds="DATE",
        store_id="BIGINT",
        product_id="BIGINT",
        promotion="DOUBLE",
        discount="DOUBLE",
    ),
    required=("ds", *ITEM_KEY),
    headings={"ds": ("ds", "date")},
    open_ended=True,
)
HOLIDAYS = TableSpec(
    "holidays",
    "holidays.csv",
    dict(ds="DATE", holiday="STRING"),
    required=("ds", "holiday"),
)
DEMAND_FACTORS = TableSpec(
    "demand_factors",
    "demand_factors.csv",
    dict(city="STRING", category="STRING", factor="DOUBLE"),
    required=("city", "category", "factor"),
)
UPLOAD_LINES = TableSpec(
    "upload_lines",
    "upload_lines.csv",
    dict(upload_id="BIGINT", file_name="STRING", line_no="BIGINT", line_text="STRING"),
    required=("upload_id", "file_name", "line_no", "line_text"),
)

# Input tables required for planning.
PLANNING_INPUTS = (SALES, INVENTORY, STORES, PRODUCTS, DISTANCES, COSTS)

# Maps each route table's short name to its spec and value column.
MATRICES = {"distance": (DISTANCES, "distance_km"), "cost": (COSTS, "cost_per_unit")}
