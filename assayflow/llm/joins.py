"""Join helpers that handle key skew and avoid shuffling document text."""

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from assayflow.llm.bitmaps import Bitmap
from assayflow.llm.scratch import stored
from assayflow.llm.texts import document_id, text_digest

BROADCAST_BYTES = 32 * 2**20
# Minimum row count of a hot key. Only the top MAX_HOT_KEYS are salted; any other key has at most 1/16,384 of the rows.
HOT_ROWS = 1000
MAX_HOT_KEYS = 2**14
MAX_SALTS = 2**16


def is_small(table: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return (
        table.agg(F.sum(lit(row_bytes).cast("long"))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if the table is small enough, or a sort-merge join hint otherwise."""
    return broadcast(table) if is_small(table, row_bytes) else table.hint("merge")


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values in the `key` column, grouped by their number of salt buckets."""

    key: str
    by_salts: dict[int, list[int]]

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, share: float = 1.0, weight: Column | int = 1
    ) -> "HotKeys":
        """Detect hot keys in `rows`, where `share` is the sampling fraction and each row counts as `weight` rows."""
        key_counts = rows.groupBy(xxhash64(key)).agg(
            (F.sum(lit(weight)) / share).alias("rows")
        )
        by_salts: dict[int, list[int]] = {}
        for key_hash, count in (
            key_counts.where(col("rows") >= HOT_ROWS)
            .orderBy(desc("rows"))
            .take(MAX_HOT_KEYS)
        ):
            by_salts.setdefault(
                min(4 ** math.ceil(math.log(4 * count / HOT_ROWS, 4)), MAX_SALTS), []
            ).append(key_hash)
        return cls(key, by_salts)

    def salts(self) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        cases = [
            f"WHEN xxhash64({self.key}) IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)}) THEN {num_salts}"
            for num_salts, key_hashes in self.by_salts.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add a `salt` column hashed from the whole row, so partitioning is deterministic across task retries."""
        return rows.withColumn("salt", pmod(F.hash(*rows.columns), self.salts()))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, salting hot keys to spread them across tasks.

    `rows` is scanned twice unless its `hot` keys are provided.
    """
    hot = hot or HotKeys.of(rows, key)
    if not hot.by_salts:
        return rows.join(table, key, how)
    replicated_df = table.withColumn("salt", explode(sequence(lit(0), hot.salts() - 1)))
    return hot.salted(rows).join(replicated_df, [key, "salt"], how).drop("salt")


def adaptive_join(
    rows: DataFrame, table: DataFrame, key: str, row_bytes: Column | int = 64
) -> DataFrame:
    """Inner join by broadcast if `table` is small, or with `salted_join` otherwise. `rows` is computed only once."""
    if is_small(table, row_bytes):
        return rows.join(broadcast(table), key)
    return salted_join(stored(rows, "joined-rows"), table.hint("merge"), key)


def join_doc_results(
    docs: DataFrame, results: DataFrame, row_bytes: Column | int = 64
) -> tuple[DataFrame, str]:
    """Left join the `verdict` column of `results` onto `docs`, matching on `doc_id` and text `digest`.

    If `results` is too large to broadcast, a bitmap filter on its ids keeps non-matching rows out of the shuffle.
    Returns the joined DataFrame and the name of the new column, which is generated to avoid name collisions.
    """
    result_col = f"verdict_{uuid.uuid4().hex}"
    id_col, digest_col, bitmap_col, may_match_col = (
        f"{result_col}_{suffix}" for suffix in ("id", "digest", "bitmap", "named")
    )
    lookup_df = results.select("doc_id", "digest", "verdict").toDF(
        id_col, digest_col, result_col
    )
    join_condition = document_id().eqNullSafe(col(id_col)) & (
        text_digest() == col(digest_col)
    )
    if is_small(results, row_bytes):
        return (
            docs.join(broadcast(lookup_df), join_condition, "left").drop(
                id_col, digest_col
            ),
            result_col,
        )

    id_bitmap = Bitmap.of(results.select(xxhash64(document_id())))
    flagged_df = id_bitmap.derive(
        docs,
        may_match_col,
        id_bitmap.may_hold("xxhash64(bigint(doc_id))", bitmap_col),
        bitmap_col,
    )
    joined_df = (
        flagged_df.where(may_match_col)
        .join(lookup_df.hint("merge"), join_condition, "left")
        .drop(id_col, digest_col)
    )
    unmatched_df = flagged_df.where(~col(may_match_col)).withColumn(
        result_col, lit(None).cast(lookup_df.schema[result_col].dataType)
    )
    return joined_df.union(unmatched_df).drop(may_match_col), result_col
