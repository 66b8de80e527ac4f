"""Apply a plan exactly once to a persisted snapshot of the inventory it was generated for."""

from pyspark.sql import DataFrame

from shelfshift.functions import columns
from shelfshift.plans.impact import aggregate_movements
from shelfshift.sources import files
from shelfshift.sources.stored import Journal, KeyedTable, fingerprint
from shelfshift.sources.tables import INVENTORY, ITEM_KEY, InputError


class StockLedger:
    """A persisted inventory snapshot, its single transfer plan, and the `net_units` booked to each row.

    A ledger is keyed by a fingerprint of the inventory's stock levels. Two plans for the same stock would
    allocate the same excess, so only the first is accepted. Different stock levels, such as those from the
    next stock count, get a new ledger in the same directory.
    """

    def __init__(self, path: str, inventory: DataFrame):
        self.spark = inventory.sparkSession
        path = files.child(
            path,
            fingerprint(
                inventory.selectExpr(
                    *ITEM_KEY, "current_stock", "isnull(current_stock)"
                )
            ),
        )
        schema = f"{INVENTORY.schema}, net_units BIGINT"
        self._plans = Journal(self.spark, files.child(path, "plan"))
        self._stock = KeyedTable(
            self.spark, files.child(path, "inventory"), schema, ITEM_KEY
        )
        self._stock.update(
            "opening", inventory.selectExpr(*INVENTORY.types, "0L AS net_units")
        )

    def has_plan(self) -> bool:
        """Return whether a plan is stored for this snapshot, booked or not."""
        return "plan" in self._plans.entries

    def store(self, plan: DataFrame) -> None:
        """Persist the plan for this snapshot. Raise `InputError` if one already exists."""
        if not self._plans.add("plan", plan):
            raise InputError(
                "A plan has already been made for this stock; plan from the booked inventory instead."
            )

    def book(self) -> bool:
        """Apply the stored plan's transfers idempotently and return whether this call applied them.

        The updated rows and the booking record are committed atomically, so a failure leaves both or neither.
        """
        plan = self.spark.read.parquet(self._plans.entries["plan"])
        net_change = "units_in - units_out"
        updates = (
            self.inventory()
            .join(aggregate_movements(plan.selectExpr("*", "0L AS plan_id")), ITEM_KEY)
            .select(
                *ITEM_KEY,
                *columns(
                    current_stock=f"coalesce(current_stock, 0) + {net_change}",
                    last_updated="last_updated",
                    net_units=f"net_units + {net_change}",
                ),
            )
        )
        return self._stock.update("booking", updates)

    def inventory(self) -> DataFrame:
        """Return the inventory snapshot, with the plan applied if it has been booked."""
        return self._stock.read()
