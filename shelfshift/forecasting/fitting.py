"""The seasonal model that a task fits to a stack of series.

Demand is a piecewise-linear trend times (or plus) a sum of effects: weekdays, a yearly Fourier
series, and any further regressors, after Taylor and Letham, "Forecasting at Scale" (2018). Trend and
effects are fitted together by Gauss-Newton steps of ridge regression. The penalties are Gaussian
priors weighed against the series' own noise, so a clean series is followed closely and a short,
noisy one stays near its mean.
"""

from typing import NamedTuple

import numpy as np

from shelfshift.settings import ForecastSettings

DAYS_PER_YEAR = 365.25

# The trend may bend within this share of a series' observations.
CHANGEPOINT_RANGE = 0.8

# A series is done once a pass moves its fit by less than this share of its noise, or of a hundredth of its level.
TOLERANCE = 0.05
MAX_ITERATIONS = 25

# Prior standard deviations around a flat mean, as shares of the series' level. Slopes are per year,
# and that of the bends holds for all of them together.
LEVEL_PRIOR = 10
SLOPE_PRIOR = 0.4
BENDS_PRIOR = 0.67
WEEKDAY_PRIOR = 0.25
YEARLY_PRIOR = 0.2
REGRESSOR_PRIOR = 0.6

# A slope of more standard errors than this, such as that of a launch, widens the trend's priors.
SLOPE_SIGNIFICANCE_THRESHOLD = 3

# Keeps the equations solvable for a series without any noise.
_EPSILON = 1e-10


class FitResult(NamedTuple):
    """Fitted series, a row each, in units of quantity.

    `expected`, `spread` (a standard deviation) and `trend` have a column per day. `knots` are the columns
    between which the trend is straight. `weights` are those of the weekdays from Monday, the sines, the
    cosines and the regressors. `variances` are the factors of 1, h² and h³ in the variance of an observation
    h days after the last one. Nothing is expected to fall below `floor`.
    """

    expected: np.ndarray
    spread: np.ndarray
    trend: np.ndarray
    knots: np.ndarray
    weights: np.ndarray
    variances: np.ndarray
    floor: np.ndarray


def fit(
    day: np.ndarray,
    count: np.ndarray,
    mean: np.ndarray,
    scatter: np.ndarray,
    regressors: np.ndarray,
    settings: ForecastSettings,
) -> FitResult:
    """Fit each series, and predict an observation on each of its days.

    Arrays have a row per series and a column per day; `regressors` has a third axis. `count`, `mean`
    and `scatter` (the sum of squared deviations) describe a day's observations. Days without any
    take no part in the fit and are only predicted.
    """
    level = np.average(np.abs(mean), axis=1, weights=count, keepdims=True)
    level[level == 0] = 1
    demand = mean / level
    observations = count.sum(axis=1, keepdims=True)
    flat = np.average(demand, axis=1, weights=count, keepdims=True)
    within_days = (scatter / level**2).sum(axis=1, keepdims=True)

    def noise_of(rows: np.ndarray, freedom: np.ndarray | int) -> np.ndarray:
        squares = within_days[rows] + (
            count[rows] * (demand[rows] - expected[rows]) ** 2
        ).sum(axis=1, keepdims=True)
        return np.maximum(
            squares / np.maximum(observations[rows] - freedom, 1), _EPSILON
        )

    rows, knots = np.arange(len(day)), _select_knots(count, settings.trend_bends)
    trend = flat + np.zeros(day.shape)
    expected = flat + np.zeros(day.shape)
    effect = np.zeros(day.shape)
    noise = noise_of(rows, 1)
    trend_terms, trend_priors, leverage = _trend_terms(
        day, count, knots, demand - flat, noise
    )
    effect_terms, effect_priors, reach = _effect_terms(day, count, regressors, settings)
    priors = np.hstack([trend_priors, np.tile(effect_priors, (len(day), 1))])
    weights = np.zeros(priors.shape)
    split = trend_terms.shape[2]
    multiplies = settings.seasonality == "multiplicative"
    for _ in range(MAX_ITERATIONS):
        # Near the present fit the model is linear in its weights, with these slopes and this offset.
        trend_slope, effect_slope = (
            (1 + effect[rows], trend[rows]) if multiplies else (1, 1)
        )
        offset = flat[rows] + (flat[rows] - trend[rows]) * effect[rows] * multiplies
        root_count, before = np.sqrt(count[rows]), expected[rows]
        blocks = ((trend_terms, trend_slope), (effect_terms, effect_slope))
        terms = np.dstack(
            [block * (root_count * slope)[..., None] for block, slope in blocks]
        )
        weights[rows], freedom = _solve_ridge(
            terms, root_count * (demand[rows] - offset), noise[rows] / priors[rows] ** 2
        )
        trend[rows] = flat[rows] + np.matvec(trend_terms, weights[rows, :split])
        effect[rows] = np.matvec(effect_terms, weights[rows, split:])
        expected[rows] = trend[rows] + effect[rows] * (trend[rows] if multiplies else 1)
        noise[rows] = noise_of(rows, freedom)

        moved = np.average((expected[rows] - before) ** 2, axis=1, weights=count[rows])
        going = moved > TOLERANCE**2 * np.maximum(noise[rows, 0], 1e-4)
        rows, trend_terms, effect_terms = (
            rows[going],
            trend_terms[going],
            effect_terms[going],
        )
        if not len(rows):
            break

    # A falling trend must not run on into returns that the series has never had.
    floor = np.where(count > 0, demand, 0).min(axis=1, keepdims=True, initial=0)
    first, last = np.take_along_axis(day, knots[:, [0, -1]], axis=1).T[..., None]
    variances = level**2 * _variance_components(
        noise, leverage, weights[:, 2:split], last - first
    )
    ahead = np.maximum(day - last, 0)[..., None] ** np.array([0.0, 2, 3])
    return FitResult(
        expected=level * np.maximum(expected, floor),
        spread=np.sqrt(np.matvec(ahead, variances)),
        trend=level * trend,
        knots=knots,
        weights=_unscale_weights(weights[:, split:], reach, settings)
        * (1 if multiplies else level),
        variances=variances,
        floor=(level * floor)[:, 0],
    )


def _select_knots(count: np.ndarray, bends: int) -> np.ndarray:
    """The columns of the first observation, of evenly spaced ones at which the trend may bend, and of the last."""
    through = count.cumsum(axis=1)
    last_bend = np.maximum(np.floor(CHANGEPOINT_RANGE * through[:, -1:]) - 1, 0)
    places = np.hstack(
        [np.rint(np.arange(bends + 1) * last_bend / max(bends, 1)), through[:, -1:] - 1]
    )
    return (through[:, None, :] <= places[..., None]).sum(axis=2)


def _solve_ridge(
    terms: np.ndarray, target: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each series' weights of `terms` that best explain `target`, and the degrees of freedom they use.

    The system is solved per day or per term, whichever are fewer. Both give the same weights.
    """
    scale = (penalty + _EPSILON * np.einsum("sdt,sdt->st", terms, terms)) ** -0.5
    scaled = terms * scale[:, None, :]
    by_day = terms.shape[1] < terms.shape[2]
    system = scaled @ scaled.mT if by_day else scaled.mT @ scaled
    inverse = np.linalg.inv(system + np.eye(system.shape[1]))
    if by_day:
        weights = np.matvec(scaled.mT, np.matvec(inverse, target))
    else:
        weights = np.matvec(inverse, np.matvec(scaled.mT, target))
    return weights * scale, system.shape[1] - np.linalg.trace(inverse)[:, None]


def _trend_terms(
    day: np.ndarray,
    count: np.ndarray,
    knots: np.ndarray,
    deviation: np.ndarray,
    noise: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The level, the slope and the bends, each series' priors for them, and its leverage on the slope."""
    years = (day - day[:, :1]) / DAYS_PER_YEAR
    bends = np.take_along_axis(years, knots[:, 1:-1], axis=1)
    centred = years - np.average(years, axis=1, weights=count, keepdims=True)
    terms = np.dstack(
        [
            np.ones_like(years),
            centred,
            np.maximum(years[..., None] - bends[:, None, :], 0),
        ]
    )
    leverage = np.maximum((count * centred**2).sum(axis=1, keepdims=True), _EPSILON)
    slope = (count * centred * deviation).sum(axis=1, keepdims=True) / leverage
    evident = np.maximum(
        slope**2 - SLOPE_SIGNIFICANCE_THRESHOLD**2 * noise / leverage, 0
    )
    variances = (
        np.square([LEVEL_PRIOR, SLOPE_PRIOR, *[BENDS_PRIOR] * bends.shape[1]]) + evident
    )
    variances[:, 2:] /= max(bends.shape[1], 1)
    return terms, np.sqrt(variances), leverage


def _effect_terms(
    day: np.ndarray,
    count: np.ndarray,
    regressors: np.ndarray,
    settings: ForecastSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weekdays, yearly waves and regressors; the priors that all series share; and the regressors' units."""
    days, day_index = np.unique(day, return_inverse=True)
    weekdays = np.arange(7 * settings.weekly)
    harmonics = np.arange(settings.yearly_harmonics) + 1
    angle = 2 * np.pi * days[:, None] * harmonics / DAYS_PER_YEAR
    # Day 0 is a Thursday.
    calendar = np.hstack(
        [((days[:, None] + 3) % 7 == weekdays) - 1 / 7, np.sin(angle), np.cos(angle)]
    )
    # Regressors are measured against their largest observed value, so their unit doesn't matter.
    reach = np.abs(regressors * (count > 0)[..., None]).max(axis=1)
    reach[reach == 0] = 1
    terms = np.dstack(
        [calendar[day_index.reshape(day.shape)], regressors / reach[:, None, :]]
    )
    priors = [
        [WEEKDAY_PRIOR] * len(weekdays),
        *[YEARLY_PRIOR / harmonics] * 2,
        [REGRESSOR_PRIOR] * reach.shape[1],
    ]
    return terms, np.concatenate(priors), reach


def _unscale_weights(
    weights: np.ndarray, reach: np.ndarray, settings: ForecastSettings
) -> np.ndarray:
    """The weights of `_effect_terms`, restated for weekdays that are 1 or 0 and for regressors in their own units."""
    weekdays, yearly, regressors = np.split(
        weights, [7 * settings.weekly, weights.shape[1] - reach.shape[1]], axis=1
    )
    return np.hstack(
        [weekdays - weekdays.sum(axis=1, keepdims=True) / 7, yearly, regressors / reach]
    )


def _variance_components(
    noise: np.ndarray, leverage: np.ndarray, bends: np.ndarray, span_days: np.ndarray
) -> np.ndarray:
    """The noise, the doubt about the slope, and the drift of a trend that goes on bending as it has so far."""
    slope = 1 / (leverage / noise + SLOPE_PRIOR**-2)
    drift = (bends**2).sum(axis=1, keepdims=True) / np.maximum(span_days, 1) / 3
    return np.hstack([noise, slope / DAYS_PER_YEAR**2, drift / DAYS_PER_YEAR**2])
