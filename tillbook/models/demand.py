"""Forecast daily unit demand per category for the next four weeks."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize
from tillbook.functions.measures import zero_if_null, total
from tillbook.plans.lines import DEFAULT_RULES, Rules, kept_lines
from tillbook.registry import job
from tillbook.schemas import Tables
from tillbook.sources.parquet import read_shop_tables

FORECAST_START_DATE = date(2024, 12, 4)
HORIZON_DAYS = 28
MAX_SEASONAL_FACTOR = 2.0

# Use whole weeks so that every weekday is weighted equally.
_BASELINE_DAYS = 56
_YEAR_DAYS = 364


def _sum_lines_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("lines")))


def _compute_daily_factors(history: DataFrame, max_season: float) -> list[float]:
    """Return each forecast day's expected order lines as a fraction of those in the last ``_BASELINE_DAYS`` days.

    Weekly and yearly seasonality are estimated across all categories, since a single category is too noisy.
    """
    age = F.col("age")
    history_days, baseline_last_year, horizon_last_year, *lines_by_weekday = (
        history.agg(
            zero_if_null(F.max(age)),
            _sum_lines_where(age.between(_YEAR_DAYS + 1, _YEAR_DAYS + _BASELINE_DAYS))
            / _BASELINE_DAYS,
            _sum_lines_where(age.between(_YEAR_DAYS - HORIZON_DAYS + 1, _YEAR_DAYS))
            / HORIZON_DAYS,
            *(
                _sum_lines_where(
                    (age <= _YEAR_DAYS) & (F.pmod(-age, F.lit(7)) == weekday)
                )
                + 1
                for weekday in range(7)
            ),
        ).first()
    )
    seasonal_factor = 1.0
    if history_days >= _YEAR_DAYS + _BASELINE_DAYS and baseline_last_year:
        seasonal_factor = min(
            max(horizon_last_year / baseline_last_year, 1 / max_season), max_season
        )
    weeks_observed = min(max(history_days, 1), _BASELINE_DAYS) / 7
    return [
        seasonal_factor
        * lines_by_weekday[day % 7]
        / sum(lines_by_weekday)
        / weeks_observed
        for day in range(HORIZON_DAYS)
    ]


def forecast_demand(
    tables: Tables,
    first_day: date = FORECAST_START_DATE,
    rules: Rules = DEFAULT_RULES,
    max_season: float = MAX_SEASONAL_FACTOR,
) -> DataFrame:
    """Return predicted and actual units per category and day from ``first_day`` on, forecasting from earlier orders.

    The forecast is recent order lines * weekday factor * seasonal factor * units per line. Line counts are more
    stable than units, which rare bulk orders distort, so units per line are averaged over the category's full history.
    The seasonal factor relies on a single period last year, so it is clamped to ``[1 / max_season, max_season]``.
    """
    daily_sales = materialize(
        kept_lines(tables, rules)
        .groupBy("category", "order_date")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    history = daily_sales.withColumn(
        "age", F.datediff(F.lit(first_day), "order_date")
    ).filter(F.col("age") > 0)
    baseline_units = _sum_lines_where(F.col("age") <= _BASELINE_DAYS) * F.greatest(
        F.sum("units") / F.sum("lines"), F.lit(0.0)
    )
    forecasts = (
        history.groupBy("category")
        .agg(baseline_units.alias("level"))
        .select(
            "*",
            F.posexplode(F.lit(_compute_daily_factors(history, max_season))).alias(
                "day", "factor"
            ),
        )
        .withColumn("order_date", F.date_add(F.lit(first_day), "day"))
    )
    return forecasts.join(daily_sales, ["category", "order_date"], "left").select(
        "category",
        F.col("order_date").alias("forecast_date"),
        zero_if_null("units").alias("actual_units"),
        (F.col("level") * F.col("factor")).alias("predicted_units"),
    )


@job
def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_START_DATE,
    max_season: float = MAX_SEASONAL_FACTOR,
) -> DataFrame:
    """Forecast each category's daily units for the next four weeks."""
    return forecast_demand(
        read_shop_tables(spark, data_dir), first_day, max_season=max_season
    )
