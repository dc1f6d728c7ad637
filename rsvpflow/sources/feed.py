"""Landed feed files: line-delimited RSVP documents.

A file may be read in several blocks by several tasks; its lines are numbered
from the line counts of the blocks before.  Keep-alive lines (empty or white
space) are dropped by the consumers, not here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _with_origin(lines: DataFrame) -> DataFrame:
    """Scanned lines with their file, the block of it they were read in, and when it landed."""
    return lines.select(F.input_file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Replace ``block`` by ``line_no``, the line's place in its file (from 0).

    ``lines`` come straight from a scan, so the rows of a block follow one another.
    """
    rows = lines.withColumn("_row", F.monotonically_increasing_id())
    blocks = rows.groupBy("file_name", "block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    shifts = blocks.select("file_name", "block", (before - F.col("_first")).alias("_shift"))
    return (rows.join(shifts, ["file_name", "block"])
            .withColumn("line_no", F.col("_row") + F.col("_shift")).drop("block", "_row", "_shift"))


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of the landed files below ``path``."""
    lines = _with_origin(spark.read.option("lineSep", "\n").text(path))
    return numbered_lines(lines).select("file_name", "line_no", "line")


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landed files as a stream of ``(file_name, block, landed_at, line)`` rows.

    :func:`numbered_lines` numbers the lines of a micro-batch, which holds whole files.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_origin(reader.load(path))
