"""Forecast daily encounter volume per department.

The forecast is the product of the department's recent level, a day-of-week factor, and a seasonal
factor comparing the same weeks last year with the level at that time. Most departments have too few
encounters for stable estimates, so seasonality is estimated per hospital and day-of-week factors are
shrunk towards the hospital's. All three aggregate daily counts, so the date range bounds each series' size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from tallyward.defaults import CUTOVER_DATE
from tallyward.sources.records import read_encounters
from tallyward.storage.workspace import materialize

_SERIES_KEY = ["datasource", "departmentid"]
_DAYS_PER_WEEK = 7
# Use whole weeks so year-over-year comparisons align on the same weekday.
_DAYS_PER_YEAR = 52 * _DAYS_PER_WEEK
# Daily exponential decay with a four-week half-life.
_DECAY = 0.5 ** (1 / 28)
# A level shift requires both of the last two weeks to deviate by this many standard deviations in the same direction.
_SHIFT_DEVIATIONS = 3
# Approximate relative variation in weekly counts beyond Poisson noise.
_WEEKLY_VARIATION = 0.1
# Prior strengths: an observed pattern gets 50% weight at this many encounters.
_WEEKDAY_EVIDENCE, _SEASON_EVIDENCE = 500, 200


def _smoothed_level(days_ago: int) -> Column:
    """Return the exponentially weighted mean daily count as of `days_ago` days before the origin."""
    age = col("age") - days_ago
    weighted_sum = F.sum(when(age > 0, col("encounters") * F.pow(_DECAY, age - 1)))
    return (
        weighted_sum
        * (1 - _DECAY)
        / (1 - F.pow(_DECAY, greatest(F.max(age), lit(_DAYS_PER_WEEK))))
    )


def _sum_encounters_where(condition: Column) -> Column:
    return F.sum(when(condition, col("encounters")).otherwise(0))


def _current_level() -> Column:
    """Return the smoothed level, or the mean of the last two weeks if both indicate a level shift.

    This adapts quickly to sustained shifts and discards a single-date bulk entry after two normal weeks.
    """
    level = _smoothed_level(0)
    weekly_counts = [
        _sum_encounters_where(col("age").between(start, start + _DAYS_PER_WEEK - 1))
        for start in (1, 1 + _DAYS_PER_WEEK)
    ]
    expected = level * _DAYS_PER_WEEK
    margin = _SHIFT_DEVIATIONS * sqrt(
        expected + 1 + (_WEEKLY_VARIATION * expected) ** 2
    )
    has_shifted = (least(*weekly_counts) > expected + margin) | (
        greatest(*weekly_counts) < expected - margin
    )
    return when(
        has_shifted & (F.max("age") >= 2 * _DAYS_PER_WEEK),
        sum(weekly_counts) / (2 * _DAYS_PER_WEEK),
    ).otherwise(level)


def forecast(daily_counts: DataFrame, origin: date, horizon_days: int) -> DataFrame:
    """Predict each series' daily `forecast_count` from `origin` onwards, using its earlier `encounters` per `day`."""
    history = daily_counts.withColumn("age", datediff(lit(origin), "day")).filter(
        "age > 0"
    )
    weekday_counts = array(
        *(
            _sum_encounters_where(F.weekday("day") == weekday)
            for weekday in range(_DAYS_PER_WEEK)
        )
    )
    prior_year_count = _sum_encounters_where(
        col("age").between(_DAYS_PER_YEAR - horizon_days + 1, _DAYS_PER_YEAR)
    )
    seasonal_factor = (prior_year_count + _SEASON_EVIDENCE) / (
        _smoothed_level(_DAYS_PER_YEAR) * horizon_days + _SEASON_EVIDENCE
    )

    department_stats = history.groupBy(*_SERIES_KEY).agg(
        _current_level().alias("level"),
        weekday_counts.alias("own"),
        F.sum("encounters").alias("own_total"),
    )
    hospital_stats = history.groupBy("datasource").agg(
        when(F.max("age") >= _DAYS_PER_YEAR + horizon_days, seasonal_factor)
        .otherwise(1.0)
        .alias("season"),
        weekday_counts.alias("shared"),
        F.sum("encounters").alias("shared_total"),
    )
    hospital_share = expr("(shared[weekday(forecast_date)] + 1)") / (
        col("shared_total") + _DAYS_PER_WEEK
    )
    department_count = expr("own[weekday(forecast_date)]")
    weekday_share = (department_count + hospital_share * _WEEKDAY_EVIDENCE) / (
        col("own_total") + _WEEKDAY_EVIDENCE
    )
    return (
        department_stats.join(hospital_stats, "datasource")
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("forecast_date", date_add(lit(origin), "ahead"))
        .withColumn(
            "forecast_count",
            col("level") * col("season") * weekday_share * _DAYS_PER_WEEK,
        )
        .select(*_SERIES_KEY, "forecast_date", "forecast_count")
    )


def backtest(encounters: DataFrame, origin: date, horizon_days: int = 28) -> DataFrame:
    """Return the forecast made at `origin`, joined to each day's `actual_count`."""
    daily_counts = materialize(
        encounters.groupBy(*_SERIES_KEY, "encounter_date")
        .count()
        .toDF(*_SERIES_KEY, "day", "encounters")
    )
    actuals = daily_counts.toDF(*_SERIES_KEY, "forecast_date", "actual_count")
    comparison = forecast(daily_counts, origin, horizon_days).join(
        actuals, [*_SERIES_KEY, "forecast_date"], "left"
    )
    return comparison.fillna({"actual_count": 0}).select(
        *actuals.columns, "forecast_count"
    )


def department_volume_forecast(
    spark: SparkSession, raw_folder: str, origin: date = CUTOVER_DATE
) -> DataFrame:
    """Forecast each department's daily encounters four weeks ahead and include the actual counts."""
    return backtest(read_encounters(spark, raw_folder), origin)
