"""Streaming jobs that profile and score candidate compounds submitted for screening."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from assayflow.functions import numeric
from assayflow.operators.profiling import column_summaries
from assayflow.operators.reshaping import POSITION
from assayflow.plans.baselines import LOG_IC50
from assayflow.plans.screening import fit_core_descriptor_model
from assayflow.runtime import create_df_from_columns
from assayflow.sources import storage
from assayflow.sources.keyed_table import COMMITTED, KeyedTable
from assayflow.sources.schema import CANDIDATE_ID, CORE_DESCRIPTORS, value_columns
from assayflow.streaming.runner import StreamJob, start, start_upserts

PREDICTION_SCHEMA = f"{CANDIDATE_ID} bigint, n_filled int, log_ic50 double"


def profile_descriptors(
    candidates: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain running statistics (feature, n, n_missing, mean, std, min_value, max_value) over all input rows.

    The state size is constant per descriptor, regardless of the number of rows.
    """
    descriptors = value_columns(candidates)
    profile_df = column_summaries(candidates, descriptors).select(
        lit(descriptors)[col(POSITION)].alias("feature"),
        "n",
        "n_missing",
        "mean",
        "std",
        "min_value",
        "max_value",
    )
    job = start_upserts(profile_df, output_dir, ["feature"], interval)
    features_df = create_df_from_columns(
        candidates.sparkSession, [descriptors], "feature string"
    )
    # Left join so that every descriptor is listed, with counts of 0, even before the first row arrives.
    return StreamJob(
        job.query,
        lambda: features_df.join(job.read(), "feature", "left").fillna(
            0, ["n", "n_missing"]
        ),
    )


def score_submissions(
    candidates: DataFrame,
    load_assays: Callable[[], DataFrame],
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Upsert one predicted ln(1 + IC50) per candidate, along with the number of imputed inputs.

    The model is trained on the first run and reloaded on restarts. Upserts are therefore idempotent no matter
    how late a duplicate arrives, and the stream needs neither state nor a watermark.
    """
    spark = candidates.sparkSession
    model_path = f"{output_dir}/model"
    if not storage.exists(spark, f"{model_path}/{COMMITTED}"):
        fit_core_descriptor_model(
            load_assays(), LOG_IC50, "log_ic50"
        ).write().overwrite().save(model_path)
        storage.touch(spark, f"{model_path}/{COMMITTED}")

    missing_count_expr = numeric.total(
        [f"if({numeric.is_finite(name)}, 0, 1)" for name in CORE_DESCRIPTORS]
    )
    input_df = candidates.selectExpr(
        CANDIDATE_ID, f"{missing_count_expr} AS n_filled", *CORE_DESCRIPTORS
    )
    table = KeyedTable(spark, f"{output_dir}/table", [CANDIDATE_ID], PREDICTION_SCHEMA)
    predictions_df = (
        PipelineModel.load(model_path).transform(input_df).select(*table.schema.names)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.dropDuplicates([CANDIDATE_ID]), batch_id)

    return StreamJob(
        start(predictions_df, output_dir, write_batch, interval=interval), table.read
    )
