"""Correlation filtering and PCA for tables with thousands of features, such as fingerprints or descriptor products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from assayflow.operators.subspace import fit_leading_components
from assayflow.operators.tiled_correlation import features_to_keep, tiled_correlations
from assayflow.operators.wide_tables import WideTable
from assayflow.sources.reports import Reports


def find_correlated_pairs(
    table: WideTable,
    output_dir: str,
    threshold: float = 0.95,
    learn_from: Column | str = "true",
) -> DataFrame:
    """Return (col_a, col_b, r) for feature pairs whose absolute correlation exceeds the threshold.

    Correlations are computed on the rows matching `learn_from`. Writes the full matrix to
    `<output_dir>/correlations`, and the features that are not `col_b` of any returned pair to
    `<output_dir>/kept_features`.
    """
    reports = Reports(output_dir)
    correlations_df = reports.write(
        "correlations", tiled_correlations(table.where(learn_from))
    )
    correlated_pairs_df = correlations_df.where(
        (col("r") > threshold) | (col("r") < -threshold)
    )
    reports.write("kept_features", features_to_keep(correlated_pairs_df, table.names))
    return correlated_pairs_df.select("col_a", "col_b", "r")


def compute_principal_components(
    table: WideTable,
    output_dir: str,
    n_components: int = 10,
    learn_from: Column | str = "true",
) -> DataFrame:
    """Fit PCA on the rows matching `learn_from` and return (component, feature, loading, explained, share).

    Writes the scores of all rows to `<output_dir>/scores`, and saves the leading components to
    `<output_dir>/components` for reuse on other tables.
    """
    spark = table.rows.sparkSession
    reports = Reports(output_dir)
    pca_model = fit_leading_components(table.where(learn_from), n_components)
    pca_model.save(spark, reports.path("components"))
    reports.write("scores", pca_model.scores(table))
    return pca_model.loading_table(spark)
