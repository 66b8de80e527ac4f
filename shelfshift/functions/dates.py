"""Calendars of forecast dates, such as 'business days', '2 weeks', 'friday' or 'quarter end'."""

import re
from typing import NamedTuple

_DAYS_PER_UNIT = {"day": 1, "week": 7}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
_PERIOD_BOUNDARIES = [
    f"{period} {boundary}"
    for period in _MONTHS_PER_UNIT
    for boundary in ("start", "end")
]

UNITS = (
    *_DAYS_PER_UNIT,
    "business day",
    *_WEEKDAYS,
    *_MONTHS_PER_UNIT,
    *_PERIOD_BOUNDARIES,
)

# Unit aliases: adverbs such as 'daily', and pandas offset aliases.
_ALIASES = {
    **dict(
        daily="day", weekly="week", monthly="month", quarterly="quarter", yearly="year"
    ),
    **dict(
        d="day",
        b="business day",
        w="sunday",
        m="month end",
        q="quarter end",
        y="year end",
    ),
    **{f"w-{weekday[:3]}": weekday for weekday in _WEEKDAYS},
    **{
        boundary[0] + boundary.split()[1][0]: boundary
        for boundary in _PERIOD_BOUNDARIES
    },
}


class Frequency(NamedTuple):
    """A multiple of one of the `UNITS`. Business days are Monday to Friday, including holidays."""

    every: int
    unit: str

    def later(self, date: str, steps: str) -> str:
        """Return SQL for the date `steps` periods (at least 1) after `date`. The start date is never counted."""
        num_units = f"({self.every} * {steps})"
        period, _, boundary = self.unit.partition(" ")
        if self.unit in _DAYS_PER_UNIT:
            return f"date_add({date}, {_DAYS_PER_UNIT[period]} * {num_units})"
        if self.unit in _WEEKDAYS:
            return f"date_add(next_day({date}, '{self.unit}'), 7 * ({num_units} - 1))"
        if self.unit == "business day":
            business_days_since_monday = f"(least(weekday({date}), 4) + {num_units})"
            return f"date_add({date}, {business_days_since_monday} + 2 * int({business_days_since_monday} DIV 5) - weekday({date}))"
        months = f"{_MONTHS_PER_UNIT[period]} * {num_units}"
        if boundary == "start":
            return f"add_months(trunc({date}, '{period}'), {months})"
        if boundary == "end":
            return f"date_sub(add_months(trunc(date_add({date}, 1), '{period}'), {months}), 1)"
        return f"add_months({date}, {months})"


def frequency(text: str) -> Frequency | None:
    """Parse a unit with an optional leading multiplier into a `Frequency`, or return None if invalid."""
    multiplier, name = re.fullmatch(
        r"\s*(?:every )?([0-9]*)\s*(.*?)\s*", text.lower(), re.DOTALL
    ).groups()
    unit = _ALIASES.get(name) or re.sub("[-_]", " ", name).removesuffix("s")
    return (
        Frequency(int(multiplier or 1), unit)
        if unit in UNITS and int(multiplier or 1)
        else None
    )
