"""ROC and precision-recall curves, and their areas, for `probability` against `actual_class`.

All are computed from a *threshold table* with one row per group and threshold:
    positives, negatives    row counts per class exactly at the threshold
    tp, fp                  cumulative counts at or above the threshold
    n_positive, n_negative  total counts for the group
    is_corner               false for redundant ROC points that are collinear with their neighbours
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from assayflow.functions import numeric
from assayflow.operators.joins import join_group_summary
from assayflow.operators.ordering import add_running_totals, compute_slice_boundaries

# An approximate threshold table splits each group's positives into 2 ** APPROX_THRESHOLD_BITS quantile bins.
APPROX_THRESHOLD_BITS = 11

_CLASS_COUNTS = (
    "count_if(actual_class = 1) AS positives",
    "count_if(actual_class = 0) AS negatives",
)
_IS_LOWEST_THRESHOLD = "tp + fp = positives + negatives"


def _filter_valid_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    valid_df = scores.where(
        f"actual_class IN (0, 1) AND {numeric.is_finite('probability')}"
    )
    return valid_df.select(*by, "actual_class", "probability")


def exact_thresholds(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a threshold table with one threshold per distinct probability."""
    valid_df = _filter_valid_scores(scores, by)
    counts = valid_df.groupBy(*by, col("probability").alias("threshold")).agg(
        *map(expr, _CLASS_COUNTS)
    )
    boundaries = compute_slice_boundaries(valid_df, "probability")
    return add_running_totals(
        counts, by, "threshold", ["positives", "negatives"], boundaries, descending=True
    ).selectExpr(
        *counts.columns,
        "running_positives AS tp",
        "running_negatives AS fp",
        "total_positives AS n_positive",
        "total_negatives AS n_negative",
        "NOT (positives <=> next_positives AND negatives <=> next_negatives) AS is_corner",
    )


def approx_thresholds(
    scores: DataFrame, by: Sequence[str] = (), bits: int = APPROX_THRESHOLD_BITS
) -> DataFrame:
    """Build a threshold table with fewer than 2 ** (bits + 1) rows per group, regardless of group size.

    Cut points are approximate quantiles of the probabilities of the group's positive rows. Rows equal to a
    cut point get their own threshold, and rows between two cut points are treated as ties. Each bin thus
    merges only about 2 ** -bits of the positives, which bounds the error of both areas for any distribution.
    """
    valid_df = _filter_valid_scores(scores, by)
    num_bins = 2**bits
    quantiles = ", ".join(numeric.literal(i / num_bins) for i in range(1, num_bins))
    cuts_sql = f"percentile_approx(if(actual_class = 1, probability, NULL), array({quantiles}), {10 * num_bins}) AS cuts"
    binned_df = join_group_summary(
        valid_df, valid_df.groupBy(*by).agg(expr(cuts_sql)), by, row_bytes=8 * num_bins
    )

    # Binary search, unrolled to stay within codegen. `passed` counts the cut points below the row's probability.
    binned_df = binned_df.withColumn("passed", lit(0))
    for stride in (num_bins >> shift for shift in range(1, bits + 1)):
        step = f"if(cuts[passed + {stride - 1}] < probability, {stride}, 0)"
        binned_df = binned_df.withColumn("passed", expr(f"passed + {step}"))
    counts = (
        binned_df.groupBy(
            *by, "passed", expr("get(cuts, passed) <=> probability AS on_cut")
        )
        .agg(F.min("probability").alias("threshold"), *map(expr, _CLASS_COUNTS))
        .drop("passed", "on_cut")
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("threshold"))
    return counts.withColumns(
        {
            "tp": F.sum("positives").over(cumulative_window),
            "fp": F.sum("negatives").over(cumulative_window),
            "n_positive": F.sum("positives").over(group_window),
            "n_negative": F.sum("negatives").over(group_window),
            "is_corner": lit(True),
        }
    )


def _with_origin(thresholds: DataFrame) -> DataFrame:
    """Add each group's curve origin: a row with a null threshold and no predicted positives."""
    origin_flags = expr(f"if({_IS_LOWEST_THRESHOLD}, array(true, false), array(false))")
    exploded_df = thresholds.withColumn("is_origin", explode(origin_flags))
    origin = {"threshold": "NULL", "tp": "0L", "fp": "0L"}
    return exploded_df.withColumns(
        {
            name: expr(f"if(is_origin, {value}, {name})")
            for name, value in origin.items()
        }
    )


def roc_curve(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (*by, tp, fp, threshold, tpr, fpr) without redundant points. A rate is null if its class is absent."""
    return _with_origin(
        thresholds.where(f"is_corner OR {_IS_LOWEST_THRESHOLD}")
    ).selectExpr(
        *by,
        "tp",
        "fp",
        "threshold",
        "try_divide(tp, n_positive) AS tpr",
        "try_divide(fp, n_negative) AS fpr",
    )


def precision_recall_curve(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (*by, n_selected, threshold, precision, recall), including the endpoint at precision 1, recall 0."""
    return _with_origin(thresholds).selectExpr(
        *by,
        "tp + fp AS n_selected",
        "threshold",
        "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
        "if(is_origin, 0D, coalesce(try_divide(tp, n_positive), 1D)) AS recall",
    )


def ranking_metrics(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC and average precision, returning (*by, n, n_positive, auc, avg_precision).

    `auc` is the fraction of positive-negative pairs that are ranked correctly, with ties counting as half.
    It is null if either class is absent. `avg_precision` is a step-wise sum without interpolation.
    """
    metrics = (
        "sum(positives + negatives) AS n",
        "sum(positives) AS n_positive",
        "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives)) AS auc",
        "coalesce(try_divide(sum(positives * (tp / (tp + fp))), sum(positives)), 0D) AS avg_precision",
    )
    return (
        thresholds.drop("n_positive")
        .groupBy(*by)
        .agg(*map(expr, metrics))
        .where("n > 0")
    )
