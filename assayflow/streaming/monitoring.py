"""Daily metrics for each model run, computed from a stream of logged predictions.

No watermark is set, so late rows always count towards their event date. This is affordable because the
state is one small row per run and day, and partial aggregation mitigates skew from high-volume runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from assayflow.evaluation.classification import confusion_counts
from assayflow.evaluation.regression import regression_metrics
from assayflow.streaming.runner import StreamJob, start_upserts

# Timestamps are stored without a time zone and represent UTC.
REGRESSION_SCORE_SCHEMA = "run_id bigint, sample_id bigint, actual double, predicted double, scored_at timestamp_ntz"
CLASSIFIER_SCORE_SCHEMA = """run_id bigint, sample_id bigint, actual_class int, predicted_class int, probability double,
                       scored_at timestamp_ntz"""

_GROUP_KEYS = ["run_id", "day"]


def _add_day_column(scores: DataFrame) -> DataFrame:
    return scores.where("scored_at IS NOT NULL").withColumn("day", to_date("scored_at"))


def track_regression_errors(
    scores: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain a table of daily regression metrics: (run_id, day, n, mae, mse, rmse, r2)."""
    return start_upserts(
        regression_metrics(_add_day_column(scores), _GROUP_KEYS),
        output_dir,
        _GROUP_KEYS,
        interval,
    )


def track_confusion_counts(
    scores: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain a table of daily confusion matrix counts: (run_id, day, tp, fn, fp, tn, accuracy)."""
    return start_upserts(
        confusion_counts(_add_day_column(scores), _GROUP_KEYS),
        output_dir,
        _GROUP_KEYS,
        interval,
    )
