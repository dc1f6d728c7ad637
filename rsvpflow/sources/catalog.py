"""Reading the named Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Only the columns a plan uses are read: Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def table_stream_path(folder: str, name: str) -> str:
    """Path for a file stream over one table.

    A file stream needs a directory or a glob; the brace glob matches the
    table whether it is a single Parquet file or a folder of files.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"
