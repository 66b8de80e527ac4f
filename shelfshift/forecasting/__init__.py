"""Demand forecasts per store and product, and the resulting inventory gaps."""
