"""Retail stock rebalancing on Spark: identify excess and shortages, plan transfers and evaluate the plans."""

import sys

from pyspark import cloudpickle

from shelfshift.settings import (
    DayLimits,
    ForecastSettings,
    LayoutSettings,
    SearchSettings,
    StressSettings,
)

__all__ = [
    "DayLimits",
    "ForecastSettings",
    "LayoutSettings",
    "SearchSettings",
    "StressSettings",
]

# Pickle the few functions that run inside tasks by value, so executors need numpy and pyarrow
# but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
