"""Redoing single days of the archive from the message log.

The stored archive is one folder per day, named by a version.  A day that is
redone gets a new folder and the archive a new version, so readers see the day
either old or new, and the other days stay as they are.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.time import epoch_ms, in_timestamp_range, utc_date_of_ms
from rsvpflow.operators.flatten import ARCHIVE_COLUMNS, archive_rows
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.schemas import ARCHIVE_CSV_SCHEMA
from rsvpflow.session import new_run_folder
from rsvpflow.sources.catalog import read_table
from rsvpflow.sources.log import read_log
from rsvpflow.sources.versions import Folder, latest_version, publish_version, read_folders

FIRST_MISSING_DAY = "2026-05-11"
_SCHEMA = ", ".join(f"{field.name} string" for field in ARCHIVE_CSV_SCHEMA.fields)


def store_archive(archive: DataFrame, root: str) -> None:
    """Store string archive rows below ``root`` by the UTC day of their ingest time.

    Rows without a readable time have a folder of their own.
    """
    spark = archive.sparkSession
    ms = epoch_ms(F.col("ingest_ms"))
    day = F.coalesce(F.when(in_timestamp_range(ms), utc_date_of_ms(ms)).cast("string"), F.lit("none"))
    path = f"{root}/days/{uuid.uuid4().hex}"
    archive.select(*[F.col(c).cast("string").alias(c) for c in ARCHIVE_COLUMNS], day.alias("day")).write.partitionBy("day").parquet(path)
    days = spark.read.schema(f"{_SCHEMA}, day string").parquet(path).groupBy("day").count().collect()  # one row per day
    publish_version(spark, root, 0, [Folder(row.day, f"{path}/day={row.day}", row["count"]) for row in days])


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The whole archive of the latest version, in the form of the string archive."""
    return read_folders(spark, latest_version(spark, root)[1], _SCHEMA)


def redo_day(log: DataFrame, root: str, day: date | str) -> None:
    """Replace one UTC day of the stored archive by what the log holds for it.

    A record belongs to the day of its own timestamp, wherever it lies in the
    log.  The range reaches the scan, so only the day's records are decoded.
    """
    spark = log.sparkSession
    day = date.fromisoformat(day) if isinstance(day, str) else day
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    records = log.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + timedelta(days=1))))
    rows = archive_rows(parsed_log(records), keep_position=False).select(
        *[F.nullif("group_topics", F.lit("")).alias(c) if c == "group_topics" else F.col(c).cast("string").alias(c)
          for c in ARCHIVE_COLUMNS])
    path = f"{root}/days/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    version, folders = latest_version(spark, root)
    others = [folder for folder in folders if folder.part != day.isoformat()]
    publish_version(spark, root, version + 1, [*others, Folder(day.isoformat(), path, spark.read.parquet(path).count())])


def archive_backfill(spark: SparkSession, folder: str, day: date | str = FIRST_MISSING_DAY) -> DataFrame:
    """The whole archive after one of its days was redone from the log."""
    root = new_run_folder(spark, "archive-days")
    store_archive(read_table(spark, folder, "rsvp_archive"), root)
    redo_day(read_log(spark, folder), root, day)
    return read_days(spark, root)
