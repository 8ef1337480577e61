"""Skew-tolerant joins of per-group statistics back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from assayflow.functions.columns import quoted

BROADCAST_BYTES = 32 * 2**20
# Only the largest groups are salted, so any unsalted group has under a thousandth of the rows.
MAX_SALTED_GROUPS = 1024
NUM_SALTS = 512


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    row_bytes: int = 256,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join each row to its group's single row in `summary_df`. Join keys must not be null.

    The summary is broadcast only if its actual row count times `row_bytes` fits in `broadcast_bytes`.
    Otherwise a salted join is used, so that skewed groups are spread over many tasks.
    """
    max_broadcast_rows = broadcast_bytes // row_bytes
    if not join_keys:
        summary_row = summary_df.first()
        literals = {
            field.name: lit(summary_row and summary_row[field.name]).cast(
                field.dataType
            )
            for field in summary_df.schema
        }
        return df.withColumns(literals).where(lit(summary_row is not None))

    summary_head = summary_df.limit(max_broadcast_rows + 1).toArrow()
    if summary_head.num_rows <= max_broadcast_rows:
        return df.join(
            broadcast(df.sparkSession.createDataFrame(summary_head, summary_df.schema)),
            list(join_keys),
        )

    hash_expr = f"xxhash64({', '.join(map(quoted, join_keys))})"
    hot_keys = (
        df.groupBy(expr(hash_expr))
        .count()
        .orderBy(desc("count"))
        .limit(MAX_SALTED_GROUPS)
        .collect()
    )
    num_salts_expr = f"if({hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash, _ in hot_keys) or 'NULL'}), {NUM_SALTS}, 1)"
    # Salt by input partition so that even exact duplicate rows are spread out. Every salt matches
    # the same summary row, so the result does not depend on which salt a retried task gets.
    salted_df = df.withColumn(
        "_salt", expr(f"pmod(spark_partition_id(), {num_salts_expr})")
    )
    replicated_df = summary_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts_expr} - 1))")
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"]).drop(
        "_salt"
    )
