from collections import Counter

from pyspark.sql.functions import lit, xxhash64

from assayflow.llm.bitmaps import Bitmap
from assayflow.llm.joins import join_doc_results
from assayflow.llm.texts import text_digest
from tests.llm.corpus import (
    count_rows_by_value,
    check_filtered_rows,
    edge_case_rows,
    table,
)


def test_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    bitmap = Bitmap.of(spark.range(10_000).select(xxhash64("id")))
    matched_df = bitmap.derive(
        spark.range(100_000), "held", bitmap.may_hold("xxhash64(id)")
    ).where("held")
    assert (
        matched_df.where("id < 10000").count() == 10_000 and matched_df.count() < 10_200
    )


def test_join_matches_results_to_documents_and_preserves_all_rows(spark, any_scale):
    docs = table(spark, edge_case_rows())
    selected_df = docs.where("doc_id IS NULL OR doc_id IN (9001, 9008)")
    results_df = selected_df.select(
        "doc_id", text_digest().alias("digest"), lit(True).alias("verdict")
    ).distinct()
    joined_df, result_col = join_doc_results(docs, results_df)
    expected = Counter(
        (doc_id, doc_id in (None, 9001, 9008) or None) for doc_id, _ in edge_case_rows()
    )
    assert count_rows_by_value(joined_df, "doc_id", result_col) == expected
    assert check_filtered_rows(joined_df.drop(result_col), docs) == Counter(
        edge_case_rows()
    )
