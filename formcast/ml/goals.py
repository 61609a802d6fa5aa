"""Goals of a match by least squares on form."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from formcast.ml.forest import FORM_FEATURES

INPUTS = [*FORM_FEATURES, "home"]


def fit(train: DataFrame, goals: str) -> PipelineModel:
    """A linear model with intercept and no penalty for the column ``goals``.

    The sums of squares and products are added up by Spark, and only they
    reach the driver, so the solution is exact for any number of rows.
    """
    inputs = VectorAssembler(inputCols=INPUTS, outputCol="inputs")
    model = LinearRegression(featuresCol="inputs", labelCol=goals, predictionCol=f"expected_{goals}", solver="normal", regParam=0.0)
    return Pipeline(stages=[inputs, model]).fit(train)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the goals that the model expects, neither rounded nor cut at zero."""
    return model.transform(rows).drop("inputs")
