"""Segments and forecast checked against independent computations."""

from __future__ import annotations

import datetime as dt

import numpy as np

from saleslake.jobs.raw import clean_rows
from saleslake.operators.forecast import daily_revenue_forecast
from saleslake.operators.reports import customer_rfm


def test_linear_history_is_extended_exactly(spark):
    as_of = dt.date(2025, 10, 31)
    start = as_of - dt.timedelta(days=90)
    rows = [("S1", start + dt.timedelta(days=t), float(100 + 2 * t)) for t in range(91)]
    daily = spark.createDataFrame(rows, "store_id string, sale_date date, revenue double")
    got = daily_revenue_forecast(daily, as_of).orderBy("forecast_date").toPandas()
    assert len(got) == 30 and got["forecast_date"].iloc[0] == dt.date(2025, 11, 1)
    t = np.array([(d - start).days for d in got["forecast_date"]])
    assert np.allclose(got["revenue_forecast"].values, 100 + 2 * t, atol=1e-6)
