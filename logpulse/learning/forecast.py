"""Hourly traffic forecasting with a multiplicative model: hour-of-day baseline times day-of-week factor.

Both components are averages of clipped counts, so scanner bursts and outages do not distort the seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    stddev_pop,
    try_divide,
    weekday,
)

from logpulse.functions.clock import (
    HOUR,
    SERVICE_ZONE,
    DAYS_PER_WEEK,
    to_local_date,
    day_start,
    seconds_between,
    day_window_starts,
)
from logpulse.operators.windows import (
    fill_idle_windows,
    hourly_counts,
    windows_of_active_days,
)
from logpulse.workspace import materialize

_CLIP_FRACTION = 0.15
_MAX_WEEKDAY_FACTOR = 4


def forecast_hours(
    hourly: DataFrame,
    first_day: date,
    days: int = DAYS_PER_WEEK,
    zone: str = SERVICE_ZONE,
) -> DataFrame:
    """Return (time, forecast) for every hour of `days` days, fitted on (time, requests) counts before `first_day`."""
    training = hourly.filter(to_local_date("time", zone) < lit(first_day))
    hour_window = Window.partitionBy("clock_hour")
    low, high = (
        percentile("requests", q).over(hour_window)
        for q in (_CLIP_FRACTION, 1 - _CLIP_FRACTION)
    )
    baseline = col("usual")
    history = (
        _with_seasonal_features(
            fill_idle_windows(
                training, windows_of_active_days(training, "time", HOUR, zone)
            ),
            zone,
        )
        .withColumn("typical", _clip(col("requests"), low, high))
        .withColumn("usual", avg("typical").over(hour_window))
    )
    levels = history.groupBy("clock_hour").agg(F.max("usual").alias("usual"))
    clipped = _clip(
        col("requests"), baseline / _MAX_WEEKDAY_FACTOR, baseline * _MAX_WEEKDAY_FACTOR
    )
    factors = history.groupBy("weekday").agg(
        try_divide(F.sum(clipped), F.sum(baseline)).alias("factor")
    )

    forecast_days = hourly.sparkSession.range(0, days, 1, 1).select(
        date_add(lit(first_day), col("id").cast("int")).alias("day")
    )
    return (
        _with_seasonal_features(
            forecast_days.withColumn(
                "time", explode(day_window_starts("day", HOUR, zone))
            ),
            zone,
        )
        .join(levels, "clock_hour", "left")
        .join(factors, "weekday", "left")
        .select(
            "time",
            (coalesce(baseline, lit(0.0)) * coalesce("factor", lit(1.0))).alias(
                "forecast"
            ),
        )
    )


def backtest_last_week(requests: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Return (hour, actual, forecast) for the seven days ending with the latest request, fitted on earlier days."""
    hourly = materialize(hourly_counts(requests, zone))
    last_day = hourly.agg(F.max(to_local_date("time", zone))).first()[0]
    if last_day is None:
        forecasts = hourly.select("time", lit(0.0).alias("forecast"))
    else:
        forecasts = forecast_hours(
            hourly, last_day - timedelta(days=DAYS_PER_WEEK - 1), zone=zone
        )
    return fill_idle_windows(hourly, forecasts).select(
        col("time").alias("hour"), col("requests").alias("actual"), "forecast"
    )


def forecast_error(backtest: DataFrame) -> DataFrame:
    """Summarise a backtest as a single row of accuracy metrics."""
    error = F.abs(col("actual") - col("forecast"))
    stddev_product = stddev_pop("actual") * stddev_pop("forecast")
    return backtest.agg(
        count("*").alias("hours"),
        avg(error).alias("mean_absolute_error"),
        try_divide(F.sum(error), F.sum("actual")).alias("relative_error"),
        try_divide(covar_pop("actual", "forecast"), stddev_product).alias(
            "correlation"
        ),
    )


def _with_seasonal_features(hours: DataFrame, zone: str) -> DataFrame:
    clock_hour = floor(seconds_between(day_start("day", zone), "time") / HOUR)
    return hours.withColumns({"clock_hour": clock_hour, "weekday": weekday("day")})


def _clip(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)
