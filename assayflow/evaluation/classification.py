"""Binary classification metrics. Rows where `predicted_class` or `actual_class` is not 0 or 1 are excluded.

All metrics derive from the four confusion counts per group, so each report needs only one small aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# Confusion matrix cell names, keyed by (actual, predicted) class.
_CONFUSION_CELLS = {(1, 1): "tp", (1, 0): "fn", (0, 1): "fp", (0, 0): "tn"}
_CLASS_METRICS = ("precision", "recall", "f1")


def predict_class(probability_col: str) -> Column:
    """Return 1 where the positive-class probability exceeds 0.5. Exactly 0.5 maps to class 0."""
    return (col(probability_col) > 0.5).cast("int")


def confusion_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (*by, tp, fn, fp, tn, accuracy) for each group with valid rows. Supports streaming input."""
    count_exprs = [
        expr(
            f"count_if(actual_class = {actual} AND predicted_class = {predicted}) AS {cell}"
        )
        for (actual, predicted), cell in _CONFUSION_CELLS.items()
    ]
    return (
        scores.where("actual_class IN (0, 1) AND predicted_class IN (0, 1)")
        .groupBy(*by)
        .agg(*count_exprs)
        .where("tp + fn + fp + tn > 0")
        .withColumn("accuracy", expr("(tp + tn) / (tp + fn + fp + tn)"))
    )


def confusion_matrix(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four (*by, actual_class, predicted_class, n) rows per group, including zero counts."""
    cells = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for (actual, predicted), cell in _CONFUSION_CELLS.items()
    )
    return confusion_counts(scores, by).selectExpr(
        *by, f"stack(4, {cells}) AS (actual_class, predicted_class, n)"
    )


def class_report(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (*by, entry, precision, recall, f1, support, accuracy), treating 0/0 as 0.

    There is one entry per class present in the labels or predictions, plus "macro" (unweighted average)
    and "weighted" (support-weighted average).
    """

    def class_metrics_sql(label: int, tp: str, fn: str, fp: str) -> str:
        return f"""struct('{label}' AS entry,
            coalesce(try_divide({tp}, {tp} + {fp}), 0D) AS precision,
            coalesce(try_divide({tp}, {tp} + {fn}), 0D) AS recall,
            try_divide(2 * {tp}, 2 * {tp} + {fn} + {fp}) AS f1,
            {tp} + {fn} AS support)"""

    def sum_sql(term: str) -> str:
        return f"aggregate(classes, 0D, (acc, class) -> acc + {term})"

    def average_sql(entry: str, weight: str) -> str:
        means = ", ".join(
            f"{sum_sql(f'{weight} * class.{name}')} / {sum_sql(weight)} AS {name}"
            for name in _CLASS_METRICS
        )
        return f"struct('{entry}' AS entry, {means}, tp + fn + fp + tn AS support)"

    # F1 is null if and only if the class is absent from both the labels and the predictions.
    class_metrics = f"array({class_metrics_sql(0, 'tn', 'fp', 'fn')}, {class_metrics_sql(1, 'tp', 'fn', 'fp')})"
    entries = f"concat(classes, array({average_sql('macro', '1')}, {average_sql('weighted', 'class.support')}))"
    return (
        confusion_counts(scores, by)
        .withColumn(
            "classes", expr(f"filter({class_metrics}, class -> class.f1 IS NOT NULL)")
        )
        .selectExpr(*by, f"inline({entries})", "accuracy")
    )
