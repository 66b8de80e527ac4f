"""Tunable settings for the analysis, evolutionary search, forecast and charts."""

from dataclasses import dataclass
from statistics import NormalDist

from shelfshift.functions import dates

SEED = 2025


class SettingError(ValueError):
    """Raised when a setting has an invalid value."""


@dataclass(frozen=True)
class DayLimits:
    """Days-of-cover thresholds: an item is in shortage below `min_days` and in excess above `max_days`."""

    min_days: int = 7
    max_days: int = 21

    def __post_init__(self) -> None:
        if min(self.min_days, self.max_days) < 0:
            raise SettingError("Day limits must not be negative.")


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the evolutionary search.

    `unmet_penalty` is charged per unit of unmet need. Without it, only transport cost counts, so the search
    favours plans that move few units. A penalty above a route's unit cost favours using that route.
    """

    population: int = 50
    generations: int = 50
    crossover_probability: float = 0.6
    mutation_probability: float = 0.3
    tournament_size: int = 3
    unmet_penalty: float | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.population, self.tournament_size) < 1:
            raise SettingError("Population and tournament size must be at least 1.")
        if min(self.generations, self.unmet_penalty or 0) < 0:
            raise SettingError("Generations and the penalty must not be negative.")
        if not (
            0 <= self.crossover_probability <= 1 and 0 <= self.mutation_probability <= 1
        ):
            raise SettingError("Probabilities must lie between 0 and 1.")


@dataclass(frozen=True)
class StressSettings:
    """Percentages of each product's stores put into excess and shortage in the mild and severe stress scenarios."""

    mild_excess: int = 20
    mild_shortage: int = 20
    severe_excess: int = 50
    severe_shortage: int = 30
    seed: int = SEED

    def __post_init__(self) -> None:
        if not all(
            0 <= percent <= 100 for pair in self.scenarios.values() for percent in pair
        ):
            raise SettingError("Percentages must lie between 0 and 100.")

    @property
    def scenarios(self) -> dict[str, tuple[int, int]]:
        """The (excess, shortage) percentages, keyed by scenario name."""
        return dict(
            mild=(self.mild_excess, self.mild_shortage),
            severe=(self.severe_excess, self.severe_shortage),
        )


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for forecasting `horizon` periods of each series with at least `min_observations` sales rows.

    `frequency` determines the forecast dates, e.g. 'daily', 'business days', '3 days', 'friday' or 'month end'.
    `trend_bends` is the number of trend changepoints, and `yearly_harmonics` is the Fourier order of the yearly
    seasonality (0 disables it).
    """

    horizon: int = 14
    min_observations: int = 10
    interval_width: float = 0.8
    seasonality: str = "multiplicative"
    weekly: bool = True
    yearly_harmonics: int = 10
    trend_bends: int = 25
    frequency: str = "daily"

    def __post_init__(self) -> None:
        if min(self.horizon, self.min_observations) < 1:
            raise SettingError("Horizon and least series length must be at least 1.")
        if min(self.yearly_harmonics, self.trend_bends) < 0:
            raise SettingError(
                "The numbers of harmonics and bends must not be negative."
            )
        if self.calendar is None:
            units = ", ".join(dates.UNITS)
            raise SettingError(
                f"Unknown frequency '{self.frequency}'. Give one of {units}, or a number and one."
            )
        if not 0 < self.interval_width < 1:
            raise SettingError("The interval width must lie strictly between 0 and 1.")
        if self.seasonality not in ("additive", "multiplicative"):
            raise SettingError("Seasonality must be 'additive' or 'multiplicative'.")

    def by_day(self) -> "ForecastSettings":
        """Validate that the frequency is daily and return self, for jobs that sum or hold out consecutive days."""
        if self.calendar != (1, "day"):
            raise SettingError("This job needs a daily forecast.")
        return self

    @property
    def calendar(self) -> dates.Frequency:
        """The parsed `frequency`."""
        return dates.frequency(self.frequency)

    @property
    def interval_deviations(self) -> float:
        """The z-score of the prediction interval: its half-width in standard deviations, assuming normal errors."""
        return NormalDist().inv_cdf((1 + self.interval_width) / 2)


@dataclass(frozen=True)
class LayoutSettings:
    """Settings for the spring layout.

    `rounds` is the number of iterations. Each chart's spacing is the target distance between two stores
    linked by one transferred unit.
    """

    rounds: int = 50
    overview_spacing: float = 3.0
    hub_spacing: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rounds < 0 or min(self.overview_spacing, self.hub_spacing) <= 0:
            raise SettingError(
                "The rounds must not be negative, and the spacings must be above 0."
            )
