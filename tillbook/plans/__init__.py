"""Batch jobs. Each takes ``(spark, data_dir)`` plus keyword options and returns a DataFrame.

Jobs that write output take ``store_dir`` (a table store to commit a new version to) or
``output_dir`` (a directory for new files). If omitted, they write to a new directory under
``spark.checkpoint.dir``. Input files are never modified.

Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL, used as a test reference.
"""
