"""Per-store daily revenue forecast for the month after the history ends.

For each store the model is a linear trend over the last ``window_days``
days of history plus a day-of-week effect (the mean residual per weekday),
with days without sales counted as zero revenue.  Everything is a grouped
aggregate: least-squares sums per store, residual means per store and
weekday, and a generated calendar per store (``explode(sequence(...))``), so
no store's history is ever collected in one place beyond its daily series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_revenue_forecast(daily: DataFrame, as_of: dt.date, window_days: int = 91) -> DataFrame:
    """Forecast each day of the calendar month after ``as_of`` for every store.

    ``daily`` holds ``store_id, sale_date, revenue`` (one row per store and
    day with sales).  Returns ``store_id, forecast_date, revenue_forecast``;
    forecasts are never negative.
    """
    start = as_of - dt.timedelta(days=window_days - 1)
    first = (as_of.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    recent = daily.where((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") <= F.lit(as_of)))
    stores = recent.select("store_id").distinct()
    calendar = stores.select("store_id", F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("sale_date"))
    series = calendar.join(recent, ["store_id", "sale_date"], "left").select(
        "store_id",
        "sale_date",
        F.datediff("sale_date", F.lit(start)).cast("double").alias("t"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("y"),
    )
    fit = series.groupBy("store_id").agg(
        F.count("*").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    coef = fit.select("store_id", slope.alias("b"), ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("a"))
    weekday = (
        series.join(coef, "store_id")
        .groupBy("store_id", F.dayofweek("sale_date").alias("dow"))
        .agg(F.avg(F.col("y") - (F.col("a") + F.col("b") * F.col("t"))).alias("effect"))
    )
    horizon = coef.select("store_id", "a", "b", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date"))
    t_future = F.datediff("forecast_date", F.lit(start)).cast("double")
    return (
        horizon.join(weekday, (horizon.store_id == weekday.store_id) & (F.dayofweek(horizon.forecast_date) == weekday.dow), "left")
        .select(
            horizon.store_id,
            "forecast_date",
            F.greatest(F.lit(0.0), F.col("a") + F.col("b") * t_future + F.coalesce(F.col("effect"), F.lit(0.0))).alias(
                "revenue_forecast"
            ),
        )
    )
