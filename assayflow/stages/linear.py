"""A fitted linear model as a pipeline stage."""

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from assayflow.functions import numeric
from assayflow.functions.columns import quoted, with_expressions
from assayflow.runtime import create_df_from_rows
from assayflow.stages.base import Stage, param


class LinearModel(Stage, Model):
    """Predicts intercept + weights * inputs, optionally applying the logistic function.

    The prediction is a single SQL expression, so it also works on streaming DataFrames.
    A model fitted without usable training data has null weights and predicts null.
    """

    columns = param("columns", "the names of the inputs")
    weights = param("weights", "the weight of each input")
    intercept = param("intercept", "the value for inputs of zero")
    logistic = param("logistic", "whether the output is a probability")
    output = param("output", "the name of the added column")
    defaults = {"logistic": False, "output": "predicted"}

    def _transform(self, df: DataFrame) -> DataFrame:
        inputs = [quoted(name) for name in self["columns"]]
        margin = f"({numeric.literal(self['intercept'])} + {numeric.weighted_sum(inputs, self['weights'])})"
        return with_expressions(
            df,
            {
                self["output"]: (
                    f"1 / (1 + exp(-{margin}))" if self["logistic"] else margin
                )
            },
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and each input's coefficient as (term, weight) rows."""
        rows = [
            ("intercept", self["intercept"]),
            *zip(self["columns"], self["weights"]),
        ]
        return create_df_from_rows(spark, rows, "term string, weight double")
