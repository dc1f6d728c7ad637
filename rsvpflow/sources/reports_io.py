"""Storing report documents and reading them back for serving.

Each report is one JSON document written as the single line of its own
folder (overwritten on every run).  Readers take the folder, not a part-file
name, and keep the last non-blank line should a folder hold several.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def report_path(output_folder: str, name: str) -> str:
    return f"{output_folder.rstrip('/')}/{name}"


def write_report(document: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the document of a one-row DataFrame as one line."""
    document.select("document").coalesce(1).write.mode("overwrite").text(path)


def write_reports(documents: Mapping[str, DataFrame], output_folder: str) -> None:
    for name, document in documents.items():
        write_report(document, report_path(output_folder, name))


def read_reports(spark: SparkSession, output_folder: str,
                 names: Sequence[str] = ("query1", "query2", "query3")) -> DataFrame:
    """``(report, document)``: the last non-blank line of each report folder."""
    paths = [report_path(output_folder, n) for n in names]
    lines = (spark.read.text(paths)
             .where(F.length(F.btrim(F.col("value"))) > 0)
             .select(F.regexp_extract(F.input_file_name(), r"([^/]+)/[^/]+$", 1).alias("report"),
                     F.input_file_name().alias("_file"),
                     F.monotonically_increasing_id().alias("_line"),
                     F.col("value").alias("document")))
    return (lines.groupBy("report")
            .agg(F.max_by("document", F.struct("_file", "_line")).alias("document")))
