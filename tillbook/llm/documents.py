"""Helpers for reading corpus tables and joining per-document results back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tillbook.sources.store import get_table_path

KEY_TYPE = "struct<id: bigint, revision: int>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def document_key(id_column: str = "doc_id") -> Column:
    """Build a composite join key from a row's id and a hash of its text.

    The key is null-safe in joins and distinguishes different texts with duplicate or null ids.
    """
    return struct(
        col(id_column).cast("long").alias("id"), F.hash("text").alias("revision")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key (as ``doc``) and ``text``."""
    return docs.select(document_key().alias("doc"), "text")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def left_join_by_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``doc`` key, onto ``docs``.

    The added columns are null for unmatched documents and replace existing columns of the same
    name.
    """
    struct_col = _unused_column_name(docs)
    new_columns = {
        name: col(struct_col)[name] for name in results.columns if name != "doc"
    }
    packed = results.select(struct("*").alias(struct_col))
    joined = docs.join(packed, document_key() == col(struct_col)["doc"], "left")
    return joined.withColumns(new_columns).drop(struct_col)


def anti_join_by_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``doc`` column of ``results``."""
    key_col = _unused_column_name(docs)
    keys = results.select(col("doc").alias(key_col))
    return docs.join(keys, document_key() == col(key_col), "left_anti")


def select_one_per_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents whose key is in the ``doc`` column of ``results``, one per key."""
    key_col = _unused_column_name(docs)
    keyed = docs.select(document_key().alias(key_col), "*")
    matched = keyed.join(
        results.select(col("doc").alias(key_col)), key_col, "left_semi"
    )
    return matched.dropDuplicates([key_col]).drop(key_col)


def _unused_column_name(docs: DataFrame) -> str:
    return "_" * max(map(len, docs.columns)) + "found"
