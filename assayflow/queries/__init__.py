"""Built-in reports over a data directory, each a function of (spark, data_dir).

A data directory contains the Parquet tables `compounds`, `screening_compounds`, `export_lines`,
`feature_applicability`, `model_runs`, `regression_scores` and `classifier_scores`. Queries write any
side outputs to a new directory in the cluster's shared storage. The `_sql` modules compute the
same results in DuckDB SQL as an independent check.
"""
