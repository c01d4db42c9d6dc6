"""Read and write JSON Lines exports from a spreadsheet-like source with no schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
)

from tillbook.operators.ordering import with_row_number
from tillbook.schema import EXPORT_LINES
from tillbook.sources.files import Folder
from tillbook.sources.store import Snapshot, open_tables

EXPORT_FOLDER = "export"


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export as rows of ``line_id``, ``sheet`` and ``body``.

    Uses the JSON Lines files in ``data_dir/export`` if that directory exists, and otherwise falls
    back to the ``export_lines`` table, which stores the raw lines of such files.
    """
    if Folder(spark, data_dir).has(EXPORT_FOLDER):
        return read_export_files(spark, f"{data_dir}/{EXPORT_FOLDER}")
    return open_tables(spark, data_dir)[EXPORT_LINES.name]


def read_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read lines from ``<sheet>.jsonl`` or ``<sheet>.<part>.jsonl`` files, optionally compressed.

    Each path may also be a directory of part files. Lines are read as text, so malformed JSON does
    not fail the read. They are numbered from 1 by file path and position in the file, regardless of
    how Spark splits the input.
    """
    sheet = regexp_extract(
        "_metadata.file_path", r"/([^/.]+)[^/]*\.jsonl[^/]*(?:/[^/]+)?\z", 1
    )
    lines = spark.read.text(f"{export_dir}/*.jsonl*").select(
        url_decode(replace(sheet, lit("+"), lit("%2B"))).alias("sheet"),
        col("value").alias("body"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
    )
    numbered = with_row_number(
        lines, "line_id", ["file_path", "file_block_start", "read_order"]
    )
    return numbered.select(EXPORT_LINES.columns)


def write_export_sheet(lines: DataFrame, sheet: str, data_dir: str) -> None:
    """Write ``body`` values in ``line_id`` order to the directory :func:`read_export` reads."""
    bodies = lines.orderBy("line_id").select("body")
    bodies.write.text(f"{data_dir}/{EXPORT_FOLDER}/{sheet}.jsonl")


def has_matching_export(store: Snapshot, data_dir: str) -> bool:
    """Return whether the store's ``export_lines`` uses the same files as :func:`read_export`."""
    source = open_tables(store.spark, data_dir)
    store_files, source_files = (
        tables.files.get(EXPORT_LINES.name) for tables in (store, source)
    )
    return (
        not source.folder.has(EXPORT_FOLDER)
        and store_files is not None
        and store_files.parts == source_files.parts
    )
