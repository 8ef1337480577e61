"""PCA with centred scores and deterministic component signs, which MLlib's PCA does not provide."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_divide

from assayflow.functions import numeric
from assayflow.functions.columns import existing_columns, quoted
from assayflow.functions.matrices import project_onto_loadings
from assayflow.operators.moments import resolve_component_count, moments
from assayflow.runtime import create_df_from_rows
from assayflow.stages.base import Stage, param


def component_names(count: int, prefix: str = "pc") -> list[str]:
    """Return the names of the first `count` component score columns."""
    return [f"{prefix}{i}" for i in range(1, count + 1)]


def add_component_scores(
    df: DataFrame,
    exprs: Sequence[str],
    means: Sequence[float],
    loadings: Sequence[Sequence[float]],
    prefix: str,
) -> DataFrame:
    """Centre and project the SQL expressions, adding the scores as `<prefix>1`, `<prefix>2` and so on."""
    scores = project_onto_loadings(exprs, means, loadings)
    return (
        df.withColumns(dict(zip(component_names(len(scores), prefix), scores)))
        if scores
        else df
    )


class _ComponentStage(Stage):
    columns = param("columns", "the names of the inputs")
    fill = param(
        "fill",
        "what a missing input counts as; with null, its row is not learned from or scored",
    )
    prefix = param("prefix", "the start of the names of the score columns")

    def inputs(self, columns: Sequence[str]) -> list[str]:
        return [
            numeric.finite_or_default(quoted(name), self["fill"]) for name in columns
        ]


class ComponentsModel(_ComponentStage, Model):
    """Adds principal component scores to each row. Scores are centred but not scaled or whitened."""

    means = param("means", "the training mean of each input")
    loadings = param("loadings", "one unit vector per component, by falling variance")
    variances = param(
        "variances", "the sample variance of the training scores on each component"
    )
    total_variance = param(
        "total_variance", "the summed training variance of all inputs"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        return add_component_scores(
            df,
            self.inputs(self["columns"]),
            self["means"],
            self["loadings"],
            self["prefix"],
        )

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """Return the explained variance per component as (component, explained, share, cumulative_share)."""
        variances = self["variances"]
        rows = [
            (i + 1, variance, sum(variances[: i + 1]))
            for i, variance in enumerate(variances)
        ]
        total_variance = lit(self["total_variance"])
        return create_df_from_rows(
            spark, rows, "component int, explained double, so_far double"
        ).select(
            "component",
            "explained",
            try_divide("explained", total_variance).alias("share"),
            try_divide("so_far", total_variance).alias("cumulative_share"),
        )


class PrincipalComponents(_ComponentStage, Estimator):
    """Fits PCA in a single scan, using the input columns still present in the DataFrame."""

    components = param(
        "components",
        "how many to keep: a number, a share of variance to exceed, or null for all",
    )
    defaults = {"components": None, "fill": None, "prefix": "pc"}

    def _fit(self, df: DataFrame) -> ComponentsModel:
        columns = existing_columns(df, self["columns"])
        input_moments = moments(df, self.inputs(columns))
        variances, loadings = input_moments.principal_axes()
        num_components = resolve_component_count(variances, self["components"])
        if num_components > len(variances):
            raise ValueError(
                f"{num_components} components need at least as many columns, not {len(variances)}"
            )
        return ComponentsModel(
            columns=columns,
            fill=self["fill"],
            prefix=self["prefix"],
            means=input_moments.mean.tolist(),
            loadings=loadings[:num_components].tolist(),
            variances=variances[:num_components].tolist(),
            total_variance=float(variances.sum()),
        )
