"""Univariate scores that measure each feature's association with a label.

Every score function returns (position, feature, score), with null for an undefined score.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr, var_pop

from assayflow.functions import numeric
from assayflow.functions.columns import quoted
from assayflow.functions.matrices import to_matrix
from assayflow.operators.batches import aggregate_batches
from assayflow.operators.ordering import top_n_with_rank
from assayflow.operators.quantiles import ALL_ROWS, OrderStatistics
from assayflow.operators.reshaping import (
    POSITION,
    VALUE,
    unpivot_columns,
    complete_column_stats,
)
from assayflow.runtime import checkpointed, create_df_from_columns

# Scores that agree to this many significant digits are tied, and the later feature ranks first.
TIE_DECIMALS = 9
MUTUAL_INFORMATION_BINS = 10

# A fraction of unexplained variance below this is floating-point noise on a perfect correlation.
PERFECT_FIT_TOLERANCE = 1e-14


def _unpivot_with_label(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    labelled_df = df.where(numeric.is_finite(quoted(label)))
    return unpivot_columns(
        labelled_df, features, [f"double({quoted(label)}) AS y"]
    ).where(f"{VALUE} IS NOT NULL")


def regression_f(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute the linear regression F statistic, (n - 2) r^2 / (1 - r^2); infinite for a perfect fit."""
    is_defined = f"count(*) > 2 AND min({VALUE}) < max({VALUE}) AND min(y) < max(y)"
    stats_df = (
        _unpivot_with_label(df, features, label)
        .groupBy(POSITION)
        .agg(
            count("*").alias("n"),
            expr(f"if({is_defined}, regr_r2(y, {VALUE}), NULL) AS r2"),
        )
    )
    score_expr = f"if(1 - r2 < {numeric.literal(PERFECT_FIT_TOLERANCE)}, {numeric.INFINITY}, (n - 2) * r2 / (1 - r2))"
    return complete_column_stats(
        stats_df.selectExpr(POSITION, f"{score_expr} AS score"), features, "feature"
    )


def anova_f(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute the one-way ANOVA F statistic between the label's classes; infinite if each class is constant."""
    class_stats_df = (
        _unpivot_with_label(df, features, label)
        .groupBy(POSITION, "y")
        .agg(
            count("*").alias("n"),
            F.min(VALUE).alias("low"),
            F.max(VALUE).alias("high"),
            avg(VALUE).alias("mean"),
            var_pop(VALUE).alias("variance"),
        )
    )
    window = Window.partitionBy(POSITION)
    stats_df = (
        class_stats_df.withColumn(
            "overall", F.sum(expr("n * mean")).over(window) / F.sum("n").over(window)
        )
        .groupBy(POSITION)
        .agg(
            expr(
                "count(*) > 1 AND sum(n) > count(*) AND min(low) < max(high) AS is_defined"
            ),
            expr("try_divide(sum(n * pow(mean - overall, 2)), count(*) - 1) AS across"),
            expr(
                "try_divide(sum(if(low = high, 0D, n * variance)), sum(n) - count(*)) AS inside"
            ),
        )
    )
    score_expr = f"if(is_defined, coalesce(try_divide(across, inside), {numeric.INFINITY}), NULL)"
    return complete_column_stats(
        stats_df.selectExpr(POSITION, f"{score_expr} AS score"), features, "feature"
    )


def mutual_information(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute mutual information in nats over equal-frequency bins, which also detects non-linear relationships.

    Equal values share a bin, so a constant scores exactly 0. Missing values are imputed with the feature's median.
    """
    labelled_df = df.where(numeric.is_finite(quoted(label)))
    packed_df = checkpointed(
        labelled_df.selectExpr(
            f"{numeric.packed(features)} AS x", f"double({quoted(label)}) AS y"
        )
    )
    (scores,) = mutual_information_by_subset(
        packed_df, "x", len(features), "y", ALL_ROWS
    )
    columns = [np.arange(len(features)), list(features), scores]
    return create_df_from_columns(
        df.sparkSession, columns, f"{POSITION} int, feature string, score double"
    )


def mutual_information_by_subset(
    df: DataFrame,
    array_col: str,
    num_features: int,
    label: str,
    subsets: Sequence[str],
    bins: int = MUTUAL_INFORMATION_BINS,
) -> np.ndarray:
    """Compute `mutual_information` for each element of an array column, indexed by row subset and element."""
    values_expr = f"array_append({array_col}, double({label}))"
    order_stats = OrderStatistics(df, values_expr, num_features + 1, subsets)
    row_counts = (order_stats.n_present + order_stats.n_missing)[..., None]
    # A value with k smaller values falls in bin floor(bins * k / n): it exceeds that many of these edges.
    edge_ranks = -(-np.arange(1, bins) * row_counts // bins) - 1
    quantiles = order_stats.after_filling(
        np.concatenate([order_stats.n_present[..., None] // 2, edge_ranks], axis=-1)
    )
    medians = quantiles[..., 0]
    edges = quantiles[..., 1:]

    def compute_joint_counts(batch: pa.RecordBatch) -> np.ndarray:
        values, counts = to_matrix(batch["values"]), []
        for subset_mask, subset_medians, subset_edges in zip(
            to_matrix(batch["members"]).T, medians, edges
        ):
            imputed = np.where(
                np.isfinite(subset_values := values[subset_mask]),
                subset_values,
                subset_medians,
            )
            binned = sum((imputed > edge).view(np.uint8) for edge in subset_edges.T)
            flat_indices = (
                np.arange(num_features) * bins + binned[:, :-1]
            ) * bins + binned[:, -1:]
            counts.append(
                np.bincount(flat_indices.ravel(), minlength=num_features * bins**2)
            )
        return np.reshape(counts, (len(subsets), num_features, bins, bins)).astype(
            float
        )

    columns = f"{values_expr} AS values", f"{numeric.boolean_array(subsets)} AS members"
    joint_counts = aggregate_batches(
        df.where(numeric.any_of(subsets)).selectExpr(*columns),
        compute_joint_counts,
        np.add,
    )
    if joint_counts is None:
        return np.zeros((len(subsets), num_features))
    n, n_x, n_y = (
        joint_counts.sum(axis=axes, keepdims=True) for axes in ((2, 3), 3, 2)
    )
    lift = np.divide(
        joint_counts * n,
        n_x * n_y,
        out=np.ones_like(joint_counts),
        where=joint_counts > 0,
    )
    return (joint_counts / np.maximum(n, 1) * np.log(lift)).sum(axis=(2, 3))


def rank_features(scores_df: DataFrame, features: int) -> DataFrame:
    """Rank by descending score as `place`, with undefined scores last. `features` is the number of features."""
    score_desc = expr(
        numeric.round_significant("score", TIE_DECIMALS)
    ).desc_nulls_last()
    return top_n_with_rank(scores_df, [score_desc, desc(POSITION)], features)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores in ascending order, using the same ranking as `rank_features`."""
    sort_keys = np.array(
        [
            -np.inf if np.isnan(score) else float(f"{score:.{TIE_DECIMALS - 1}e}")
            for score in scores
        ]
    )
    return np.sort(np.argsort(sort_keys, kind="stable")[::-1][:k])
