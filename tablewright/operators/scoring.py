"""Save, load and apply models. A model is an MLlib pipeline that resolves its features by column name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType

from tablewright.sinks.swaps import replace_folders_atomically


@dataclass(frozen=True)
class LinearFormula:
    """A linear model with predefined rather than fitted coefficients."""

    intercept: float
    weights: Mapping[str, float]

    def sql(self) -> str:
        """Return the formula as a SQL expression."""
        terms = [
            f"{float(weight)!r}D * `{name}`" for name, weight in self.weights.items()
        ]
        return f"({' + '.join(terms)} + {float(self.intercept)!r}D)"

    def as_regressor(self) -> PipelineModel:
        """Build a persistable regression model that predicts the formula's value."""
        return _build_sql_model(f"{self.sql()} AS prediction")

    def as_classifier(self) -> PipelineModel:
        """Build a persistable classifier that uses the formula as its logit."""
        return _build_sql_model(f"1 / (1 + exp(-{self.sql()})) AS probability")

    def least_raise(self, feature: str, max_value: int) -> Column:
        """Return the smallest integer increment to ``feature`` that makes the formula positive.

        The result is null if the feature would exceed ``max_value`` or its weight is not positive.
        """
        if self.weights[feature] <= 0:
            return expr("int(NULL)")
        increment_expr = f"floor(-{self.sql()} / {float(self.weights[feature])!r}D) + 1"
        return expr(
            f"int(IF(`{feature}` + {increment_expr} <= {max_value:d}, {increment_expr}, NULL))"
        )


def save_model(model: PipelineModel, root: str, name: str = "model") -> str:
    """Save a model to ``root/name`` and return the path. An existing model is kept until the write completes."""
    replace_folders_atomically(SparkSession.active(), root, {name: model.save})
    return f"{root}/{name}"


def load_model(path: str) -> PipelineModel:
    """Load a saved model."""
    return PipelineModel.load(path)


def predict_class(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the class 1 ``probability`` and a ``prediction`` that is 1 if it exceeds 0.5, otherwise 0."""
    scored = model.transform(df)
    if scored.schema["probability"].dataType != DoubleType():
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        *df.columns, "probability", expr("int(probability > 0.5) AS prediction")
    )


def predict_value(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply any regression pipeline and add its prediction as ``prediction_label``."""
    last_stage = model.stages[-1]
    prediction_column = (
        last_stage.getOrDefault("predictionCol")
        if last_stage.hasParam("predictionCol")
        else "prediction"
    )
    return model.transform(df).select(
        *df.columns, col(prediction_column).alias("prediction_label")
    )


def _build_sql_model(output_expr: str) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {output_expr} FROM __THIS__")]
    )
