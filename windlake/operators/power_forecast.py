"""Forecast of each turbine's mean power one day ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["last_day", "week_ago", "so_far"]


def turbine_days(power: DataFrame) -> DataFrame:
    """Each turbine's days from its first reading to the day after its last.

    ``actual`` is the day's mean power, null without readings. The features are
    means of earlier days only: the last one with readings, the same day of the
    week before, and all; ``week_known`` says whether the second had readings,
    or the third stands in for it. ``power`` has one reading per turbine and slot.
    """
    means = power.groupBy("deviceId", F.to_date("window").alias("date")).agg(F.avg("power").alias("actual"))
    spans = means.groupBy("deviceId").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = spans.select("deviceId", F.explode(F.sequence("first", F.date_add("last", 1))).alias("date"))
    time = Window.partitionBy("deviceId").orderBy("date")
    earlier = time.rowsBetween(Window.unboundedPreceding, -1)
    so_far, week_ago = F.avg("actual").over(earlier), F.lag("actual", 7).over(time)
    return calendar.join(means, ["deviceId", "date"], "left").select(
        "deviceId", "date", "actual", F.last("actual", ignorenulls=True).over(earlier).alias("last_day"),
        F.coalesce(week_ago, so_far).alias("week_ago"), so_far.alias("so_far"), week_ago.isNotNull().alias("week_known"),
    )


def train(days: DataFrame, until: dt.date) -> PipelineModel | None:
    """A model of the days up to ``until``; none if no day has earlier readings.

    It learns from days with readings a week before, where there are any.
    """
    known = days.where((F.col("date") <= F.lit(until)) & F.col("actual").isNotNull() & F.col("so_far").isNotNull())
    if known.isEmpty():
        return None
    weekly = known.where("week_known")
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LinearRegression(labelCol="actual", predictionCol="forecast", regParam=0.1)]
    return Pipeline(stages=steps).fit(known if weekly.isEmpty() else weekly)


def forecast(model: PipelineModel | None, days: DataFrame) -> DataFrame:
    """Add ``forecast``, null for days without earlier readings."""
    if model is None:
        return days.withColumn("forecast", F.lit(None).cast("double"))
    made = model.transform(days.where(F.col("so_far").isNotNull())).drop("features")
    return made.unionByName(days.where(F.col("so_far").isNull()), allowMissingColumns=True)


def errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts, and of taking the last day's mean instead."""
    return forecasts.where("actual is not null and forecast is not null").agg(
        F.count("*").alias("days"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("error"),
        F.avg(F.abs(F.col("last_day") - F.col("actual"))).alias("error_of_last_day"),
    )
