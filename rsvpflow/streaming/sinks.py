"""Batch-id-versioned Parquet folders: idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
# Rows that a file of a compacted table holds, about.
FILE_ROWS = 2_000_000


def files_for(df: DataFrame, file_rows: int = FILE_ROWS) -> int:
    """Number of files that suits the rows of ``df``."""
    return df.count() // file_rows + 1


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch below ``path``, replacing only that batch's folders.

    Dynamic partition overwrite touches just the partitions present in the
    batch, so a replayed batch replaces its own earlier output and nothing else.
    """
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_COLUMN).parquet(path))


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written so far below ``path``; empty (with ``schema``) before the first batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
        raise


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
