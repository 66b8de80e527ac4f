"""Jobs that forecast demand per item, backtest the forecasts and build transfer plans from them."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfshift.forecasting import (
    demand,
    linear,
    models,
    outlook,
    pooled,
    seasonal,
    series,
)
from shelfshift.functions import columns, literal
from shelfshift.jobs._steps import load_stock_positions, with_routes
from shelfshift.plans.gaps import get_open_gaps
from shelfshift.plans.greedy import greedy_plan
from shelfshift.settings import DayLimits, ForecastSettings
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import CAMPAIGNS, HOLIDAYS, InputError, create_empty_df

_MODELS_FILE = "demand_models.parquet"


def demand_forecast(
    spark: SparkSession, data_dir: str, model: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Fit trend and seasonality per item, and return historical and future predictions with intervals."""
    return seasonal.forecast(DataFolder(spark, data_dir).sales, model)


def promotion_holiday_forecast(
    spark: SparkSession, data_dir: str, model: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast demand with fitted holiday and campaign effects, so predictions reflect planned campaigns."""
    data = DataFolder(spark, data_dir)
    return seasonal.forecast(data.sales, model, data.campaigns, data.holidays)


def demand_drivers(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    model: ForecastSettings = ForecastSettings(),
    regressors: str | None = None,
) -> DataFrame:
    """Fit and save a demand model per item, write the forecast, and return the trend and effect coefficients.

    All numeric campaign columns are used as regressors unless `regressors` gives a comma-separated subset.
    """
    data = DataFolder(spark, data_dir)
    results = ResultsFolder(spark, results_dir)
    campaigns = (
        data.read_given(CAMPAIGNS)
        if data.locate(CAMPAIGNS)
        else data.read_optional(CAMPAIGNS)[series.ITEM_DAY_KEY]
    )
    if regressors is not None:
        regressor_cols = [
            name.strip() for name in regressors.split(",") if name.strip()
        ]
        if unknown_cols := sorted(set(regressor_cols) - set(campaigns.columns)):
            raise InputError(
                f"The campaigns have no numeric column {', '.join(unknown_cols)}."
            )
        campaigns = campaigns.select(*series.ITEM_DAY_KEY, *regressor_cols)
    saved_models = results.write_table(
        _MODELS_FILE,
        models.fit_models(data.sales, campaigns, data.read_optional(HOLIDAYS), model),
    )
    results.write_table(
        "model_forecast.parquet",
        saved_model_forecast(spark, data_dir, results.path, model),
    )
    return models.terms(saved_models)


def saved_model_forecast(
    spark: SparkSession,
    data_dir: str,
    results_dir: str,
    model: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast from the models saved by `demand_drivers` and the campaigns in `data_dir`, without reading sales."""
    data = DataFolder(spark, data_dir)
    results = ResultsFolder(spark, results_dir)
    if not results.has(_MODELS_FILE):
        raise InputError(
            f"{results.path_of(_MODELS_FILE)} not found. Run demand_drivers first."
        )
    saved_models = spark.read.parquet(results.path_of(_MODELS_FILE))
    return models.forecast(
        saved_models, data.read_optional(CAMPAIGNS), data.read_optional(HOLIDAYS), model
    )


def stockout_outlook(
    spark: SparkSession,
    data_dir: str,
    model: ForecastSettings = ForecastSettings(frequency="business days"),
) -> DataFrame:
    """Project each item's stockout date and the replenishment required by each forecast date.

    The projection covers `horizon` periods at the given `frequency`, starting after the chain's latest sale.
    """
    data = DataFolder(spark, data_dir)
    empty_effect_tables = create_empty_df(spark, CAMPAIGNS.schema)[
        series.ITEM_DAY_KEY
    ], create_empty_df(spark, HOLIDAYS.schema)
    fitted_models = models.fit_models(
        data.sales, *empty_effect_tables, replace(model, horizon=1)
    )
    return outlook.project_stock_depletion(
        fitted_models,
        data.inventory,
        _get_latest_sale_date(data) or date.today(),
        model,
    )


def cold_start_forecast(
    spark: SparkSession, data_dir: str, model: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast stocked items with insufficient sales history using a model pooled across all stores and products.

    Returns the next `horizon` days, plus holdout predictions for the last `horizon` days as a backtest.
    """
    data = DataFolder(spark, data_dir)
    latest_sale_date = _get_latest_sale_date(data)
    inventory = data.inventory if latest_sale_date else data.inventory.limit(0)
    return pooled.forecast(
        data.sales, inventory, latest_sale_date or date.today(), model
    )


def trend_weekday_forecast(
    spark: SparkSession, data_dir: str, model: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast each item with an interpretable model: a linear trend plus a day-of-week effect."""
    return linear.forecast(DataFolder(spark, data_dir).sales, model)


def forecast_frame(
    spark: SparkSession, data_dir: str, model: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return the dates, sales, campaigns and holidays used to fit and predict each series."""
    data = DataFolder(spark, data_dir)
    model_frame = series.build_model_frame(
        data.sales, model, data.campaigns, data.holidays
    )
    return model_frame.selectExpr(
        "*", "array_join(holidays, ', ') AS holiday_names"
    ).drop("squares", "holidays")


def forecast_backtest(
    spark: SparkSession, data_dir: str, model: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Backtest the seasonal forecast against a mean baseline on the most recent sales."""
    return seasonal.backtest(DataFolder(spark, data_dir).sales, model)


def forecast_gaps(
    spark: SparkSession, data_dir: str, model: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Compute the gap between each item's stock and its demand under the trend-and-weekday forecast."""
    data = DataFolder(spark, data_dir)
    return demand.add_inventory_gaps(
        demand.horizon_demand(linear.forecast(data.sales, model), decimals=6),
        data.inventory,
    )


def forecast_greedy_plan(
    spark: SparkSession,
    data_dir: str,
    limits: DayLimits = DayLimits(),
    model: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Build the rule-based plan from the forecast gaps.

    Falls back to days of cover if the forecast shows no excess or no shortage.
    """
    data = DataFolder(spark, data_dir)
    gaps, routes = with_routes(data, forecast_gaps(spark, data_dir, model))
    has_excess_and_shortage = all(demand.gap_counts(gaps).values())
    demand_source, items = (
        ("forecast", gaps)
        if has_excess_and_shortage
        else ("analysis", load_stock_positions(data, limits))
    )
    return greedy_plan(get_open_gaps(items), routes).select(
        "*", *columns(demand_source=literal(demand_source))
    )


def _get_latest_sale_date(data: DataFolder) -> date | None:
    return data.sales.selectExpr("max(sale_date)").first()[0]
