"""Forecast jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import forecast
from panelcast.plans.workspace import EnrolmentWorkspace

DEFAULT_TARGET = "nb_eleves_maternelle"


def linear_trend_forecast(spark: SparkSession, root: str, target: str = DEFAULT_TARGET, horizon: int = 5) -> DataFrame:
    """Straight-line trend per municipality: fitted years and the next ``horizon`` years."""
    return forecast.linear_trend_forecast(EnrolmentWorkspace(spark, root).panel, target, horizon)


def changepoint_forecast(spark: SparkSession, root: str, target: str = DEFAULT_TARGET, horizon: int = 5) -> DataFrame:
    """Piecewise-linear trend per municipality with an 80% interval for ``horizon`` years ahead."""
    return forecast.changepoint_forecast(EnrolmentWorkspace(spark, root).panel, target, horizon)
