"""Column-wise imputation, scaling and feature selection stages.

The MLlib counterparts produce different results: its imputer does not interpolate, its scaler zeroes
columns with a zero interquartile range, it uses sample variance, and its selector ranks by p-values
that underflow and tie on large datasets.
"""

from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from assayflow.functions import numeric
from assayflow.functions.columns import (
    LABEL,
    existing_columns,
    quoted,
    with_expressions,
)
from assayflow.operators import feature_scores
from assayflow.operators.cleaning import fill_missing
from assayflow.operators.correlation import near_duplicates
from assayflow.operators.profiling import QUARTILES, column_summaries
from assayflow.operators.quantiles import exact_medians, exact_quantiles
from assayflow.operators.reshaping import complete_column_stats
from assayflow.sources.schema import feature_columns
from assayflow.stages.base import Stage, param

MIN_VARIANCE = 0.01
DEFAULT_NUM_FEATURES = 20


class _ColumnStage(Stage):
    columns = param(
        "columns",
        "the names of the columns that the stage works on, in order; by default all features",
    )

    def remaining_columns(self, df: DataFrame) -> list[str]:
        """Return the stage's input columns, excluding any dropped by an earlier stage."""
        return (
            existing_columns(df, self["columns"])
            if self.isSet(self.columns)
            else feature_columns(df)
        )


class ImputerModel(Stage, Model):
    """Imputes missing values and drops columns that have no fitted fill value."""

    fills = param("fills", "the fill of each column, or null")

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_values = {
            name: value for name, value in self["fills"].items() if value is not None
        }
        return fill_missing(
            df.drop(*self["fills"].keys() - fill_values.keys()), fill_values
        )


class MedianImputer(_ColumnStage, Estimator):
    """Computes each column's exact median to use as its fill value."""

    def _fit(self, df: DataFrame) -> ImputerModel:
        return ImputerModel(fills=exact_medians(df, self.remaining_columns(df)))


class ScalerModel(Stage, Model):
    """Scales each column as (x - centre) / scale."""

    centres = param("centres", "the value that becomes 0, by column")
    scales = param("scales", "the distance that becomes 1, by column")

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(
            df,
            {
                name: f"({quoted(name)} - {numeric.literal(centre)}) / {numeric.literal(self['scales'][name])}"
                for name, centre in self["centres"].items()
            },
        )


class RobustScaler(_ColumnStage, Estimator):
    """Computes each column's exact median and interquartile range (IQR). A zero IQR is replaced with 1."""

    def _fit(self, df: DataFrame) -> ScalerModel:
        quartiles = exact_quantiles(df, self.remaining_columns(df), QUARTILES)
        return ScalerModel(
            centres={name: median for name, (_, median, _) in quartiles.items()},
            scales={
                name: q3 - q1 if q3 != q1 else 1.0
                for name, (q1, _, q3) in quartiles.items()
            },
        )


class ColumnDropModel(Stage, Model):
    """Drops the given columns, preserving the order of the rest."""

    dropped = param("dropped", "the names of the columns to drop")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self["dropped"])


class _ColumnFilter(_ColumnStage, Estimator):
    """Base selector that reports one row per `feature` and drops those matching the `rejected` SQL predicate."""

    rejected: str

    def report(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def model_of(self, report: DataFrame) -> ColumnDropModel:
        """Build a model from a precomputed report."""
        return ColumnDropModel(
            dropped=sorted(
                row.feature
                for row in report.where(self.rejected).select("feature").collect()
            )
        )

    def _fit(self, df: DataFrame) -> ColumnDropModel:
        return self.model_of(self.report(df))


class VarianceFilter(_ColumnFilter):
    """Keeps the columns whose population variance is strictly above the threshold."""

    threshold = param("threshold", "the largest variance that is dropped")
    defaults = {"threshold": MIN_VARIANCE}
    rejected = "NOT kept"

    def report(self, df: DataFrame) -> DataFrame:
        """Return a report with columns (feature, n, pop_variance, kept)."""
        columns = self.remaining_columns(df)
        above_threshold = coalesce(col("pop_variance") > self["threshold"], lit(False))
        stats_df = complete_column_stats(
            column_summaries(df, columns), columns, "feature", zero=["n"]
        )
        return stats_df.select(
            "feature", "n", "pop_variance", above_threshold.alias("kept")
        )


class CorrelationFilter(_ColumnFilter):
    """Drops each column that is highly correlated with an earlier column."""

    threshold = param("threshold", "the largest absolute correlation that is tolerated")
    defaults = {"threshold": 0.95}
    rejected = "dropped"

    def report(self, df: DataFrame) -> DataFrame:
        """Return a report with columns (feature, max_abs_r, dropped, first_match)."""
        return near_duplicates(df, self.remaining_columns(df), self["threshold"])

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, ColumnDropModel]]:
        """Fit one model per param map, reusing the correlations across thresholds."""
        if type(self) is not CorrelationFilter or any(
            set(param_map) - {self.threshold} for param_map in paramMaps
        ):
            return super().fitMultiple(dataset, paramMaps)
        max_corrs = (
            self.report(dataset).select("feature", "max_abs_r").dropna().collect()
        )
        cutoffs = (self.copy(param_map)["threshold"] for param_map in paramMaps)
        return enumerate(
            [
                ColumnDropModel(
                    dropped=sorted(name for name, r in max_corrs if r > cutoff)
                )
                for cutoff in cutoffs
            ]
        )


class TopKFeatureSelector(_ColumnFilter):
    """Selects the top `count` features by univariate score against the label."""

    label = param("label", "the name of the label column")
    score = param("score", "regression_f, anova_f or mutual_information")
    count = param("count", "how many columns to keep")
    defaults = {"label": LABEL, "score": "regression_f", "count": DEFAULT_NUM_FEATURES}
    rejected = "NOT selected"

    SCORES = {
        "regression_f": feature_scores.regression_f,
        "anova_f": feature_scores.anova_f,
        "mutual_information": feature_scores.mutual_information,
    }

    def report(self, df: DataFrame) -> DataFrame:
        """Return a report with columns (feature, score, place, selected), where `place` is the rank."""
        columns = self.remaining_columns(df)
        ranked_df = feature_scores.rank_features(
            self.SCORES[self["score"]](df, columns, self["label"]), len(columns)
        )
        return ranked_df.select(
            "feature",
            "score",
            "place",
            (col("place") <= self["count"]).alias("selected"),
        )
