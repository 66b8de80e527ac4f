"""Collect table metrics during a scan that the job already performs."""

from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation

from shelfshift.functions import columns

# Spark delivers observed metrics through its listener queue, which may drop events under load.
_TIMEOUT_SECONDS = 10


class ObservedTable:
    """Collects aggregate metrics during the first action on `rows`. That action must scan every row.

    Use the metrics for reporting only: rows are double-counted if Spark retries part of a scan after executor loss.
    """

    def __init__(self, df: DataFrame, **aggregates: str):
        self._table = df
        self._aggregates = columns(**aggregates)
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._aggregates)

    def figures(self, was_read: bool = True) -> dict[str, object]:
        """Return the metrics by name. Run a separate scan only if the job ran none or Spark reported no result."""
        metrics = {}

        def fetch_metrics() -> None:
            # The observation is unreadable if the scan was optimized away, e.g. when the other side of a join is empty.
            with suppress(Py4JError, PySparkException):
                metrics.update(self._observation.get)

        if was_read:
            fetch_thread = Thread(target=fetch_metrics, daemon=True)
            fetch_thread.start()
            fetch_thread.join(_TIMEOUT_SECONDS)
        return metrics or self._table.agg(*self._aggregates).first().asDict()
