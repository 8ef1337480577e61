"""Shards by jump consistent hashing (Lamping and Veach, 2014), with built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from assayflow.llm.texts import document_id

# The multiplier of the paper's 64-bit linear congruential generator, as high * 2**32 + low. The low part is
# signed, which keeps its product with any 32-bit value inside a long.
MULTIPLIER = 2862933555777941757
_MULTIPLIER_HIGH = (MULTIPLIER + 2**31) >> 32
_MULTIPLIER_LOW = MULTIPLIER - (_MULTIPLIER_HIGH << 32)
_LOW_32_MASK = 2**32 - 1
# A key jumps about ln(shards) times. For any 31-bit shard count, the chance of this many jumps is below 1e-50.
MAX_JUMPS = 128
# Slots are numbered within this many slices of all shards together, whose sizes are broadcast.
SLICES = 2**16


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key. With one more shard, a key stays or moves to the new one."""
    if not 0 < shards < 2**31:
        raise ValueError(f"cannot deal keys into {shards} shards")

    def state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(now: Column, _: Column) -> Column:
        product = now.low * _MULTIPLIER_LOW + 1
        crossed = (now.high * _MULTIPLIER_LOW).bitwiseAND(_LOW_32_MASK) + (
            now.low * _MULTIPLIER_HIGH
        ).bitwiseAND(_LOW_32_MASK)
        high = (shiftright(product, 32) + crossed).bitwiseAND(_LOW_32_MASK)
        target = floor((now.target + 1) * (float(2**31) / (shiftright(high, 1) + 1)))
        return when(
            now.target < shards,
            state(high, product.bitwiseAND(_LOW_32_MASK), now.target, target),
        ).otherwise(now)

    zero = lit(0).cast("long")
    start = state(shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), zero, zero)
    return aggregate(
        sequence(lit(1), lit(min(shards, MAX_JUMPS))), start, jump
    ).shard.cast("int")


def document_shard_id(shards: int) -> Column:
    """The shard that a row's `doc_id` belongs to. Rows without an id share one shard."""
    return jump_hash(xxhash64(document_id()), shards)


def assign_shards(docs: DataFrame, shards: int, **carried: Column) -> DataFrame:
    """`doc_id`, the `carried` columns, `shard` and `slot` for every row.

    Slots run from 0 without gaps in each shard, in an order that is shuffled by a hash of the id. They are
    numbered within slices, so no task sees a whole shard. Texts play no part, so copies spread like any other
    rows. Rows that share an id share a shard and get slots of their own, ordered by `carried`. Rows without an id
    share a shard too, and are dealt over its slices by `carried`.
    Long texts count whole, other columns are ignored whatever their names, and an empty table gives no rows.
    """
    shard = document_shard_id(shards)
    slices = max(SLICES // shards, 1)
    row = struct(
        document_id().alias("doc_id"),
        *(value.alias(name) for name, value in carried.items()),
    )
    stand_in = when(document_id().isNull(), row)
    rows = docs.select(
        row.alias("row"),
        shard.alias("shard"),
        pmod(xxhash64(lit("slot"), document_id(), stand_in), lit(slices)).alias(
            "slice"
        ),
    )
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - col(
        "count"
    )
    offsets = (
        rows.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", before.alias("before"))
    )
    place = row_number().over(
        Window.partitionBy("shard", "slice").orderBy(xxhash64("row.doc_id"), "row")
    )
    offsets = broadcast(offsets) if shards <= SLICES else offsets
    placed = rows.withColumn("place", place).join(offsets, ["shard", "slice"])
    return placed.selectExpr("row.*", "shard", "before + place - 1 AS slot")


def moves(docs: DataFrame, shards: int, grown_shards: int) -> DataFrame:
    """`doc_id`, `shard` and `grown_shard` of just the rows that must move when the number of shards changes."""
    both = (
        document_shard_id(shards).alias("shard"),
        document_shard_id(grown_shards).alias("grown_shard"),
    )
    return docs.select(document_id().alias("doc_id"), *both).where(
        "shard <> grown_shard"
    )


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write all rows as Parquet under a new `<folder>/shard=<n>`, a large shard by many tasks.

    A column of the caller's that is named `shard` is replaced.
    """
    dealt = docs.withColumn("shard", document_shard_id(shards)).hint(
        "rebalance", "shard"
    )
    dealt.write.parquet(folder, partitionBy="shard")
