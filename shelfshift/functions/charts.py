"""SQL expressions for sizes, shades and labels in network charts."""


def min_max_scale(
    value: str,
    min_value: str,
    max_value: str,
    start: float,
    span: float,
    if_flat: float,
) -> str:
    """Scale `value` from [min_value, max_value] to [start, start + span]; use `if_flat` if the bounds are equal."""
    scaled = (
        f"{start}D + {span}D * ({value} - {min_value}) / ({max_value} - {min_value})"
    )
    return f"IF({max_value} = {min_value}, {if_flat}D, {scaled})"


def scale_by_max(value: str, max_value: str, start: float, span: float) -> str:
    """Scale `value` from [0, max_value] to [start, start + span]; return null unless `max_value` is positive."""
    return f"IF({max_value} > 0, {start}D + {span}D * ({value} / {max_value}), NULL)"


def classify_flow(units_in: str, units_out: str) -> str:
    """Classify a store's net flow as 'inflow', 'outflow' or 'balanced'."""
    return f"""CASE WHEN {units_in} > {units_out} THEN 'inflow'
        WHEN {units_in} < {units_out} THEN 'outflow' ELSE 'balanced' END"""


def stacked_label(name: str) -> str:
    """Format a name with one word per line."""
    return rf"replace(replace({name}, ' - ', '\n'), ' ', '\n')"


def two_line_label(name: str) -> str:
    """Format a name with its first word on one line and the rest on a second."""
    return rf"IF(contains({name}, ' '), array_join(split({name}, ' ', 2), '\n'), concat({name}, '\n'))"
