"""Tables made of folders, of which a reader sees one whole version.

A version is a small file that names its folders.  It appears in one step, when
they are complete, and they never change afterwards.  A job that stops before
that leaves the former version, and folders that no version names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "version long, folders array<struct<part: string, path: string, rows: long>>"


@dataclass(frozen=True)
class Folder:
    """A folder of a version: the part of the table it holds and its rows."""

    part: str
    path: str
    rows: int


def publish_version(spark: SparkSession, root: str, version: int, folders: list[Folder]) -> None:
    """Make ``folders`` the table at ``root`` from now on; ``version`` must be above the ones before."""
    rows = [(version, [(folder.part, folder.path, folder.rows) for folder in folders])]
    spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("append").json(f"{root}/versions")


def latest_version(spark: SparkSession, root: str) -> tuple[int, list[Folder]]:
    """Number and folders of the latest version; -1 and none before the first."""
    try:
        last = (spark.read.schema(_SCHEMA).json(f"{root}/versions")
                .agg(F.max_by(F.struct("version", "folders"), "version").alias("last")).first().last)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        last = None
    return (-1, []) if last is None else (last.version, [Folder(*folder) for folder in last.folders])


def read_folders(spark: SparkSession, folders: list[Folder], schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[folder.path for folder in folders])
