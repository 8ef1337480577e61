import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, length, spark_partition_id

from assayflow.llm import sharding
from assayflow.llm.sharding import assign_shards, jump_hash, moves, write_shards
from tests.llm.corpus import count_rows_by_value, edge_case_rows, table


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * sharding.MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def expected_shard(doc_id: int | None, num_shards: int) -> int:
    key = (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    return jump_consistent_hash(key, num_shards)


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_python_reference(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    sharded_df = spark.createDataFrame(zip(keys), "key long").withColumn(
        "shard", jump_hash(col("key"), shards)
    )
    assert dict(sharded_df.collect()) == {
        key: jump_consistent_hash(key % 2**64, shards) for key in keys
    }


@pytest.mark.parametrize("slices", [4, 32, sharding.SLICES])
def test_assigns_expected_shards_and_contiguous_slots(spark, monkeypatch, slices):
    monkeypatch.setattr(sharding, "SLICES", slices)
    rows = [(doc_id, "the same") for doc_id in range(400)] + edge_case_rows()
    actual = assign_shards(table(spark, rows), 8, slice=length("text")).collect()
    expected = Counter(
        (doc_id, None if text is None else len(text), expected_shard(doc_id, 8))
        for doc_id, text in rows
    )
    assert Counter(row[:3] for row in actual) == expected
    sizes = Counter(row.shard for row in actual)
    assert sorted(row[2:] for row in actual) == [
        (shard, slot) for shard in range(8) for slot in range(sizes[shard])
    ]


def test_null_doc_ids_are_numbered_without_partition_skew(spark):
    null_id_df = spark.range(2000).selectExpr(
        "bigint(NULL) AS doc_id", "string(id) AS text"
    )
    spark.conf.set(
        coalesce_key := "spark.sql.adaptive.coalescePartitions.enabled", False
    )
    try:
        actual = (
            assign_shards(null_id_df, 8, text=col("text"))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset(coalesce_key)
    assert sorted((row.shard, row.slot) for row in actual) == [
        (expected_shard(None, 8), slot) for slot in range(2000)
    ]
    assert max(Counter(row.task for row in actual).values()) < 500


def test_adding_a_shard_moves_only_a_proportional_share_of_rows(spark):
    move_counts = count_rows_by_value(
        moves(spark.range(18_000).toDF("doc_id"), 8, 9), "shard", "grown_shard"
    )
    assert move_counts.keys() == {(shard, 8) for shard in range(8)}
    assert move_counts.total() == pytest.approx(2000, rel=0.1)


def test_write_shards_partitions_rows_by_shard(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(50)]
    write_shards(table(spark, rows), str(tmp_path / "shards"), 4)
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert count_rows_by_value(shard_df, "doc_id", "text") == Counter(
        row for row in rows if expected_shard(row[0], 4) == 2
    )


def test_assign_shards_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(table(spark, []), 8).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(table(spark, []), 0)
