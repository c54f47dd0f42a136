"""Predictive maintenance: the chance that a turbine needs maintenance tomorrow.

A logistic regression over a few measures of a turbine's recent days. Fitted
without a penalty, its mean prediction equals the share of maintenance days it
learned from, so the risks can be read as probabilities.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["power", "rpm", "windspeed", "in_maintenance", "power_change", "maintenance_share"]
DAYS_BACK = 7


def turbine_days(gold: DataFrame) -> DataFrame:
    """One row per date and turbine in gold, with the measures of the model.

    They look at the day itself and at the turbine's last days in gold, never
    ahead. A measure without a usable value is 0.
    """
    days = gold.groupBy("date", "deviceId").agg(
        *(F.avg(c).alias(c) for c in ("power", "rpm", "windspeed")),
        F.max("maintenance").cast("double").alias("in_maintenance"),
    )
    by_day = Window.partitionBy("deviceId").orderBy("date")
    measured = days.withColumns({
        "power_change": F.col("power") - F.avg("power").over(by_day.rowsBetween(-DAYS_BACK, -1)),
        "maintenance_share": F.avg("in_maintenance").over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
    })
    usable = {c: F.when(F.abs(c) < 1e100, F.col(c)).otherwise(0.0) for c in MEASURES}
    return measured.withColumns(usable)


def label_next_day(days: DataFrame, maintenance: DataFrame, last_day) -> DataFrame:
    """Add ``label``: 1 if the turbine is under maintenance on the next day, 0 if
    not, null if ``maintenance`` (one row per turbine and day) does not say or
    that day is after ``last_day``."""
    following = maintenance.where(F.col("date") <= F.lit(last_day)).select(
        F.date_sub("date", 1).alias("date"), "deviceId", (F.col("maintenance") == 1).cast("int").alias("label")
    )
    return days.join(following, ["date", "deviceId"], "left")


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model on rows with a label."""
    regression = LogisticRegression(featuresCol="measures", labelCol="label", maxIter=200, tol=1e-9)
    return Pipeline(stages=[VectorAssembler(inputCols=MEASURES, outputCol="measures"), regression]).fit(labelled)


def score(model: PipelineModel, days: DataFrame) -> DataFrame:
    """Add ``risk``, the model's probability of maintenance on the next day."""
    scored = model.transform(days)
    chances = vector_to_array("probability")
    # a model that only ever saw label 0 knows no other class
    risk = F.coalesce(F.get(chances, F.lit(1)), F.lit(0.0))
    return scored.withColumn("risk", risk).select(*days.columns, "risk")


def measure(scored: DataFrame) -> DataFrame:
    """One row on labelled and scored days: how many, the share under
    maintenance, the mean risk, and the mean log loss."""
    risk = F.greatest(F.least("risk", F.lit(1 - 1e-15)), F.lit(1e-15))
    loss = -F.when(F.col("label") == 1, F.log(risk)).otherwise(F.log(1 - risk))
    return scored.agg(
        F.count("label").alias("days"), F.avg("label").alias("maintenance_share"),
        F.avg("risk").alias("mean_risk"), F.avg(loss).alias("log_loss"),
    )


def held_out_measures(labelled: DataFrame, share: float = 0.2) -> DataFrame | None:
    """Train on the earlier days and measure on the latest ``share`` of them;
    ``None`` if there are not enough days for both."""
    day = F.unix_date("date")
    (split,) = labelled.select(day.cast("double").alias("day")).approxQuantile("day", [1 - share], 0.01) or [None]
    earlier = labelled.where(day < F.lit(split))
    if split is None or earlier.isEmpty():
        return None
    return measure(score(train(earlier), labelled.where(day >= F.lit(split))))
