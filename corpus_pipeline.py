"""Tokenize raw documents after quality filtering, line deduplication, near-duplicate removal and decontamination.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

The data folder contains the `documents` and `benchmark` tables. Each stage writes Parquet that the next stage reads.
If a run is interrupted, rerun the same command to resume from the first incomplete stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from assayflow.llm.decontamination import drop_contaminated
from assayflow.llm.line_dedup import drop_repeated_lines
from assayflow.llm.pieces import encode_documents
from assayflow.llm.quality import drop_low_quality
from assayflow.llm.queries import BOILERPLATE, SENTENCEPIECE_MODEL, tokenizer_path
from assayflow.llm.simhash import drop_near_duplicates
from assayflow.llm.stage_tables import StageTables
from assayflow.runtime import build_session, new_run_folder
from assayflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including those with null or empty text.

    Duplicate rows get the same result, and a metric equal to its threshold passes.
    Long texts are not truncated, other columns are preserved regardless of name, and empty input gives empty output.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and update `n_chars` if present. No rows are dropped.

    Null and empty texts are unchanged. Rows with the same id count as one document, and each is rewritten.
    Long texts are not truncated, other columns are preserved regardless of name, and empty input gives empty output.
    """
    deduplicated_df = drop_repeated_lines(docs, BOILERPLATE)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Texts with no words, including nulls, form a single group. Duplicate rows are reduced to one.
    Long texts are not truncated, other columns are preserved regardless of name, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match and are kept.

    Each row is evaluated on its own text, so duplicate rows get the same result.
    Long texts are not truncated, other columns are preserved regardless of name, and empty input gives empty output.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, verified by a decode round trip. Null and empty texts produce no ids.

    Long texts are not truncated, and duplicate rows are each encoded. Other columns are ignored regardless of name,
    and empty input gives empty output.
    """
    return encode_documents(docs, tokenizer_path(SENTENCEPIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each to `<output>/<stage>`, and return the final table.

    Stages already completed in `output` by an earlier run on the same input are skipped; see `StageTables`.
    If `output` is omitted, tables are written to a new folder under the session's shared folder.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    tables = StageTables.of(output or new_run_folder(spark, "corpus"), docs, benchmark)
    for name, stage in STAGES:
        docs = tables.once(name, partial(stage, spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    encoded_df = run(build_session(), args.data, args.output)
    encoded_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
