"""Deterministic holdout splits and cross-validation folds with exact sizes.

Rows are ordered by the MD5 hash of a seed and their id, so a split depends only on which rows
exist. It is unaffected by input order, partitioning or task retries.
"""

import bisect
import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    md5,
    struct,
    substring,
    when,
)

from assayflow.functions.columns import ROW_ID
from assayflow.functions.matrices import to_vector
from assayflow.runtime import checkpointed

IS_TEST = "is_test"
FOLD = "fold"
SEED = 42
TEST_FRACTION = 0.3
NUM_FOLDS = 5

DIGEST_LENGTH = 32
# Hashes are uniform, so three hex digits give 4,096 buckets of roughly equal size. Very large tables use four.
SLICE_PREFIX_LENGTH = 3
# Bucket offsets are broadcast for every stratum, so the number of strata is capped.
MAX_STRATA = 64


def digest(seed: int = SEED, key: str = ROW_ID) -> Column:
    """Return the seeded MD5 hash of `key`, used as a pseudorandom sort key."""
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def split_holdout(
    df: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    key: str = ROW_ID,
) -> DataFrame:
    """Add `is_test`, true for the first ceil(test_share * n) rows in hash order.

    The boundary is found from counts per hash prefix, so the rows themselves are not sorted or shuffled.
    """
    return df.withColumn(
        IS_TEST, _is_test(checkpointed(df.select(key)), test_share, digest(seed, key))
    )


def _is_test(keys_df: DataFrame, test_share: float, row_hash: Column) -> Column:
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1: {test_share}")
    boundary, remaining = "", None
    while len(boundary) < DIGEST_LENGTH:
        prefix = substring(row_hash, 1, len(boundary) + SLICE_PREFIX_LENGTH)
        bucket_counts = sorted(
            keys_df.where(row_hash.startswith(boundary))
            .groupBy(prefix)
            .count()
            .collect()
        )
        cumulative_counts = list(
            itertools.accumulate((size for _, size in bucket_counts), initial=0)
        )
        if remaining is None:
            remaining = math.ceil(Fraction(str(test_share)) * cumulative_counts[-1])
        if not remaining:
            return lit(False)
        boundary_index = bisect.bisect_left(cumulative_counts, remaining) - 1
        (boundary, size), remaining = (
            bucket_counts[boundary_index],
            remaining - cumulative_counts[boundary_index],
        )
        if remaining == size:
            break
    return substring(row_hash, 1, len(boundary)) <= boundary


def assign_folds(
    df: DataFrame,
    stratify_by: str | None = None,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
    key: str = ROW_ID,
) -> DataFrame:
    """Add `fold`, assigned round-robin in hash order so that fold sizes differ by at most one.

    With `stratify_by`, a low-cardinality column, rows are assigned class by class, so per-class counts also
    differ by at most one. Rows are numbered per hash prefix, so no task has to process an entire class.
    """
    numbered_df = _add_row_numbers(
        df, df, [stratify_by] if stratify_by else [], digest(seed, key)
    )
    return numbered_df.withColumn(FOLD, (col("_number") % num_folds).cast("int")).drop(
        "_number"
    )


def assign_holdout_and_folds(
    df: DataFrame,
    stratify_by: str | None = None,
    num_folds: int = NUM_FOLDS,
    keys_df: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `is_test`, and `fold` for the training rows. Test rows have a null fold.

    All counts are computed on `keys_df`, a materialised table of the same rows' ids and classes. `df` is
    read once and shuffled once, into `num_partitions` partitions if specified.
    """
    strata = [stratify_by] if stratify_by else []
    keys_df = checkpointed(df.select(ROW_ID, *strata)) if keys_df is None else keys_df
    is_test = _is_test(keys_df, TEST_FRACTION, digest())
    # Training rows sort first, so the test rows do not affect their row numbers.
    flagged_dfs = (table.withColumn(IS_TEST, is_test) for table in (df, keys_df))
    numbered_df = _add_row_numbers(
        *flagged_dfs, [IS_TEST, *strata], digest(), num_partitions
    )
    return numbered_df.withColumn(
        FOLD, when(~col(IS_TEST), col("_number") % num_folds).cast("int")
    ).drop("_number")


def _add_row_numbers(
    df: DataFrame,
    keys_df: DataFrame,
    strata: Sequence[str],
    row_hash: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a zero-based `_number` ordered by strata, then hash: the bucket offset plus the index within the bucket."""
    prefix_length = SLICE_PREFIX_LENGTH + (
        4 * (num_partitions or 0) > 16**SLICE_PREFIX_LENGTH
    )
    bucket_key = struct(
        *strata, substring(row_hash, 1, prefix_length).alias("_prefix")
    ).alias("_slice")
    max_buckets = MAX_STRATA * 16**prefix_length
    buckets = (
        keys_df.groupBy(bucket_key)
        .count()
        .orderBy("_slice")
        .limit(max_buckets + 1)
        .toArrow()
    )
    if buckets.num_rows > max_buckets:
        raise ValueError(f"cannot stratify by more than {MAX_STRATA} classes")
    sizes = to_vector(buckets["count"])
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_slice": buckets["_slice"], "_start": sizes.cumsum() - sizes})
    )
    bucketed_df = df.select("*", bucket_key).join(broadcast(offsets_df), "_slice")
    partitioned_df = (
        bucketed_df.repartition(num_partitions, "_slice")
        if num_partitions
        else bucketed_df
    )
    row_number = (
        col("_start")
        + F.row_number().over(Window.partitionBy("_slice").orderBy(row_hash))
        - 1
    )
    return partitioned_df.withColumn("_number", row_number).drop("_slice", "_start")
