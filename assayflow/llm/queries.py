"""Predefined reports on the `documents` table of a data directory. Each report takes `(spark, data_dir)`."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, octet_length, sha2

from assayflow.llm import quality
from assayflow.llm.decontamination import benchmark_matches
from assayflow.llm.divergence import audit_sources
from assayflow.llm.language_model import score_documents
from assayflow.llm.licenses import scan_licenses
from assayflow.llm.line_dedup import BoilerplateRule, line_report
from assayflow.llm.passages import find_repeated_passages
from assayflow.llm.pieces import encode_documents
from assayflow.llm.ranking import rank_documents
from assayflow.llm.sharding import assign_shards, document_shard_id
from assayflow.llm.simhash import find_near_duplicate_groups
from assayflow.llm.texts import sanitized_text
from assayflow.llm.token_files import read_token_files, write_token_files
from assayflow.runtime import new_run_folder
from assayflow.sources.tables import read_table

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BOILERPLATE = BoilerplateRule(min_chars=40, min_documents=5, descending=True)
NUM_SHARDS = 8
SCORE_THRESHOLD = 0.7


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(
        _documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain an item from the `benchmark` table, with the item, position and similarity."""
    return benchmark_matches(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 6/7 of the corpus."""
    scored = score_documents(
        _documents(spark, data_dir),
        held_out=expr("crc32(CAST(doc_id AS string)) % 7 = 2"),
    )
    train_tokens = f"{scored.mixture.tokens}L AS train_tokens"
    score_cols = ("base_score", "score", "unseen_score")
    return scored.scores.selectExpr(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, *score_cols
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token files, and read back each document's offset, length and checksum."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(
        _documents(spark, data_dir), folder, tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and checksum, its shard and slot with eight shards, and its shard with nine."""
    metadata = {
        "size": octet_length(sanitized_text()).cast("long") + 1,
        "text_crc32": crc32(sanitized_text()),
    }
    assigned = assign_shards(_documents(spark, data_dir), NUM_SHARDS, **metadata)
    new_shard = document_shard_id(NUM_SHARDS + 1).alias("grown_shard")
    return assigned.select(
        "doc_id", *metadata, lit("key").alias("law"), "shard", "slot", new_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, its bitmask of failed rules, and whether it passes the standard policy."""
    results = quality.apply_policy(
        quality.compute_quality_metrics(_documents(spark, data_dir))
    )
    base_failed = (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "policy"
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words whose outcome depends on that rule alone."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(_documents(spark, data_dir))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and where it mentions the MIT, Apache or General Public License."""
    return scan_licenses(_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS long) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    report = line_report(_documents(spark, data_dir), BOILERPLATE)
    return report.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitized_text(), 256).alias("kept_sha256"),
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode_documents(
        _documents(spark, data_dir), tokenizer_path(SENTENCEPIECE_MODEL)
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of at least 50 words that have an exact or near duplicate in another document."""
    return find_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id", "source_id", "start", "end", "is_source"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances within each language and each source's 50 most overrepresented terms."""
    audit = audit_sources(_documents(spark, data_dir))
    pairs = audit.distances().selectExpr(
        "lang", "source", "'pair'", "other", "distance", "rank"
    )
    terms = audit.telling_terms(top=50).selectExpr(
        "lang", "source", "'term'", "term", "excess", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from 0 to 1 with a model trained on 3/4 of the `labels`. The threshold is 0.7."""
    held_out = expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
    ranked = rank_documents(
        _documents(spark, data_dir),
        read_table(spark, data_dir, "labels").where(~held_out),
    )
    score = ranked.cut.score(SCORE_THRESHOLD)
    predicted = col("kept").cast("int")
    return ranked.scores.select("doc_id", held_out, score, predicted).toDF(
        "doc_id", "held_out", "score", "predicted"
    )
