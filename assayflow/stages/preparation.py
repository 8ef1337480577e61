"""Preprocessing for every model: imputation, variance filtering, scaling, feature selection and PCA.

Fitting these steps sequentially would scan the training data a dozen times per fold and hyperparameter
setting. All five can instead be derived from per-feature quartiles and one co-moment matrix, which are
computed for all folds at once. Evaluating more settings then requires no additional scans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from assayflow.errors import FitError
from assayflow.functions import numeric
from assayflow.functions.columns import LABEL, quoted
from assayflow.functions.matrices import deterministic_matmul, to_matrix, to_vector
from assayflow.operators.batches import aggregate_batches, compute_fan_in, merge_by_key
from assayflow.operators.feature_scores import (
    PERFECT_FIT_TOLERANCE,
    top_k_indices,
    mutual_information_by_subset,
)
from assayflow.operators.moments import Moments, resolve_component_count
from assayflow.operators.profiling import QUARTILES
from assayflow.operators.quantiles import ALL_ROWS, OrderStatistics
from assayflow.runtime import checkpointed
from assayflow.stages.base import Stage, param
from assayflow.stages.columnwise import DEFAULT_NUM_FEATURES, MIN_VARIANCE
from assayflow.stages.components import component_names, add_component_scores

FEATURES_COL = "features"

# Takes the rows (`features`, `label`) and each training set's SQL predicate and moments (label last).
# Returns scores indexed by training set and feature. Higher is better, and NaN means undefined.
Scorer = Callable[[DataFrame, Sequence[str], Sequence[Moments]], np.ndarray]


def by_correlation(
    rows: DataFrame, subsets: Sequence[str], moments: Sequence[Moments]
) -> np.ndarray:
    """Score features by absolute Pearson correlation with the label, giving the same ranking as the F statistic."""
    scatter = np.array([subset_moments.scatter for subset_moments in moments])
    norms = np.sqrt(np.diagonal(scatter, axis1=1, axis2=2))
    denominator = norms[:, :-1] * norms[:, -1:]
    return np.abs(scatter[:, -1, :-1]) / np.where(denominator > 0, denominator, np.nan)


def by_anova_f(
    rows: DataFrame, subsets: Sequence[str], moments: Sequence[Moments]
) -> np.ndarray:
    """Score features by the one-way ANOVA F statistic, derived from their correlation with a 0/1 label."""
    r_squared = by_correlation(rows, subsets, moments) ** 2
    dof = np.array(
        [
            [subset_moments.n - 2 if subset_moments.n > 2 else np.nan]
            for subset_moments in moments
        ]
    )
    return dof * np.where(
        1 - r_squared < PERFECT_FIT_TOLERANCE,
        np.inf,
        r_squared / np.maximum(1 - r_squared, PERFECT_FIT_TOLERANCE),
    )


def by_mutual_information(
    rows: DataFrame, subsets: Sequence[str], moments: Sequence[Moments]
) -> np.ndarray:
    """Score features by mutual information with the label, using equal-frequency bins."""
    return mutual_information_by_subset(
        rows, FEATURES_COL, len(moments[0].mean) - 1, LABEL, subsets
    )


SCORERS = {
    "correlation": by_correlation,
    "anova_f": by_anova_f,
    "mutual_information": by_mutual_information,
}


class PackedTable(NamedTuple):
    """A DataFrame with a `label` column and a `features` array column, paired with the feature names."""

    rows: DataFrame
    features: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str = LABEL,
        keep: Sequence[str] = (),
    ) -> "PackedTable":
        """Pack the features of rows where the SQL expression `label` is finite, passing through the `keep` columns."""
        packed_df = df.selectExpr(
            *keep,
            f"double({label}) AS {LABEL}",
            f"{numeric.packed(features)} AS {FEATURES_COL}",
        )
        return cls(packed_df.where(numeric.is_finite(LABEL)), features)

    def stored(self) -> "PackedTable":
        """Return a checkpointed copy so that repeated scans do not recompute the table."""
        return self._replace(rows=checkpointed(self.rows))

    def unpacked(self) -> DataFrame:
        """Expand the `features` array into one column per feature."""
        feature_exprs = (
            f"{FEATURES_COL}[{i}] AS {quoted(name)}"
            for i, name in enumerate(self.features)
        )
        return self.rows.selectExpr(
            *(name for name in self.rows.columns if name != FEATURES_COL),
            *feature_exprs,
        )


class Projection(NamedTuple):
    """Fitted preprocessing parameters: the selected feature indices and their mapping to component scores."""

    positions: np.ndarray
    medians: np.ndarray
    scales: np.ndarray
    means: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray

    def leading(self, num_components: int) -> "Projection":
        """Truncate the projection to its first `num_components` components. `variances` is not truncated."""
        return self._replace(loadings=self.loadings[:num_components])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute component scores from the full feature matrix."""
        selected = features[:, self.positions]
        scaled = (
            np.where(np.isfinite(selected), selected, self.medians) - self.medians
        ) / self.scales
        return deterministic_matmul(scaled - self.means, self.loadings.T)


@dataclass(frozen=True)
class TrainingProfile:
    """The statistics needed to fit all preprocessing steps on one training set.

    `moments` are computed after imputation. Features at the `excluded` indices are never selected.
    """

    medians: np.ndarray
    scales: np.ndarray
    moments: Moments
    scores: np.ndarray
    excluded: Sequence[int] = ()

    def varied(self, min_variance: float = MIN_VARIANCE) -> np.ndarray:
        """Return the indices of the non-excluded features that pass the variance filter."""
        indices = np.flatnonzero(
            np.diag(self.moments.scatter)[:-1] / max(self.moments.n, 1) > min_variance
        )
        return indices[~np.isin(indices, self.excluded)]

    def projection(
        self,
        top_k: int | str = DEFAULT_NUM_FEATURES,
        min_variance: float = MIN_VARIANCE,
    ) -> Projection:
        """Fit a projection onto all principal components of the `top_k` highest-scoring features (or "all")."""
        if not len(eligible := self.varied(min_variance)):
            raise FitError("no feature varies in the training rows")
        selected = (
            eligible
            if top_k == "all"
            else eligible[top_k_indices(self.scores[eligible], top_k)]
        )
        scaled = self.moments.of_columns(selected).rescaled(
            self.medians[selected], self.scales[selected]
        )
        variances, loadings = scaled.principal_axes()
        return Projection(
            selected,
            self.medians[selected],
            self.scales[selected],
            scaled.mean,
            loadings,
            variances,
        )

    def width(self, projection: Projection, components: int | float | None) -> int:
        """Resolve the `components` setting to the number of components to keep from a projection."""
        num_components = resolve_component_count(projection.variances, components)
        if components is not None and num_components > min(
            len(projection.variances), self.moments.n
        ):
            raise FitError(
                f"{num_components} components need at least as many features and rows"
            )
        return num_components


def profile_training_sets(
    rows: DataFrame,
    num_features: int,
    scorer: Scorer,
    subsets: Sequence[str] = ALL_ROWS,
) -> list[TrainingProfile]:
    """Profile one training set per SQL predicate in `subsets`. `rows` must have a `features` array and a `label`."""
    order_stats = OrderStatistics(rows, FEATURES_COL, num_features, subsets)
    # An all-missing feature is imputed with zeros, so the variance filter drops it.
    q1, medians, q3 = np.nan_to_num(
        order_stats.quantiles(QUARTILES, fill_gaps=True)
    ).transpose(2, 0, 1)

    def compute_batch_moments(batch) -> dict[int, Moments]:
        matrix = np.column_stack(
            [to_matrix(batch[FEATURES_COL]), to_vector(batch[LABEL])]
        )
        missing_rows, missing_cols = np.nonzero(~np.isfinite(matrix[:, :-1]))
        batch_moments = {}
        for subset_index, mask in enumerate(to_matrix(batch["members"]).T):
            matrix[missing_rows, missing_cols] = medians[subset_index, missing_cols]
            batch_moments[subset_index] = Moments.of(matrix[mask])
        return batch_moments

    flagged_df = rows.where(numeric.any_of(subsets)).selectExpr(
        FEATURES_COL, LABEL, f"{numeric.boolean_array(subsets)} AS members"
    )
    fan_in = compute_fan_in(len(subsets) * (num_features + 1) ** 2)
    merged = aggregate_batches(
        flagged_df, compute_batch_moments, merge_by_key(Moments.merge), fan_in
    )
    moments = [
        merged[i] if merged else Moments.of(np.empty((0, num_features + 1)))
        for i in range(len(subsets))
    ]
    scales = np.where(q3 > q1, q3 - q1, 1.0)
    return [
        TrainingProfile(*stats)
        for stats in zip(medians, scales, moments, scorer(rows, subsets, moments))
    ]


class PreparationModel(Stage, Model):
    """Adds the component score columns (pc1, pc2, ...), reading only the selected features."""

    columns = param("columns", "the names of the selected features")
    medians = param("medians", "each feature's fill and centre")
    scales = param("scales", "each feature's interquartile range, or 1")
    means = param("means", "each scaled feature's training mean")
    loadings = param("loadings", "one unit vector per component, by falling variance")

    @classmethod
    def of(cls, projection: Projection, features: Sequence[str]) -> "PreparationModel":
        params = {
            name: getattr(projection, name).tolist()
            for name in ("medians", "scales", "means", "loadings")
        }
        return cls(columns=[features[i] for i in projection.positions], **params)

    def outputs(self) -> list[str]:
        """Return the names of the component score columns."""
        return component_names(len(self["loadings"]))

    def transform_packed(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace the `features` array of packed rows with the component scores."""
        feature_exprs = [
            f"{FEATURES_COL}[{features.index(name)}] AS {quoted(name)}"
            for name in self["columns"]
        ]
        return self.transform(rows.selectExpr("*", *feature_exprs)).drop(
            FEATURES_COL, *self["columns"]
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = [
            f"({numeric.finite_or_default(quoted(name), median)} - {numeric.literal(median)}) / {numeric.literal(scale)}"
            for name, median, scale in zip(
                self["columns"], self["medians"], self["scales"]
            )
        ]
        return add_component_scores(
            df, scaled_exprs, self["means"], self["loadings"], "pc"
        )


class Preparation(Stage, Estimator):
    """Fits all five preprocessing steps as a single estimator.

    Equivalent to a pipeline of `MedianImputer`, `VarianceFilter`, `RobustScaler`, `TopKFeatureSelector` and
    `PrincipalComponents`.
    """

    columns = param("columns", "the names of the features, in order")
    label = param("label", "the name of the label column")
    score = param("score", "correlation, anova_f or mutual_information")
    kept_features = param("kept_features", 'how many features to select, or "all"')
    components = param(
        "components",
        "how many to keep: a number, a share of variance to exceed, or null for all",
    )
    min_variance = param(
        "min_variance", "the largest population variance that is dropped"
    )
    defaults = {
        "label": LABEL,
        "score": "correlation",
        "kept_features": DEFAULT_NUM_FEATURES,
        "components": None,
        "min_variance": MIN_VARIANCE,
    }

    def _fit(self, df: DataFrame) -> PreparationModel:
        return self.fit_packed(
            PackedTable.of(df, self["columns"], quoted(self["label"])).stored().rows
        )

    def fit_packed(self, rows: DataFrame) -> PreparationModel:
        """Fit on labelled rows whose input columns are already packed into a `features` array."""
        (profile,) = profile_training_sets(
            rows, len(self["columns"]), SCORERS[self["score"]]
        )
        projection = profile.projection(self["kept_features"], self["min_variance"])
        return PreparationModel.of(
            projection.leading(profile.width(projection, self["components"])),
            self["columns"],
        )
