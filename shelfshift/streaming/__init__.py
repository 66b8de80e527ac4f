"""Tables updated incrementally from streams of sales and stock counts."""
