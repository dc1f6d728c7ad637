"""Streaming the log into the flattened archive.

Reads the log from its earliest record, appends one archive row per
archivable record (partitioned by ingest date, so reports over a window prune
whole days) and sends the others to a reject folder with their reason.  The
checkpoint makes a restart resume where it stopped, with no lost or doubled
rows.  The archive can be exported as headerless CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.functions.time import utc_date_of_ms
from rsvpflow.operators.flatten import ARCHIVE_COLUMNS, archive_fields
from rsvpflow.operators.parse import classify, split_rejects
from rsvpflow.streaming.metrics import classified_counts
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.session import new_run_folder
from rsvpflow.sources.archive_csv import write_archive_csv
from rsvpflow.sources.catalog import table_stream_path
from rsvpflow.sources.log import read_log_stream
from rsvpflow.streaming.sinks import files_for, read_folder, run_to_end, write_batch

ARCHIVE_ROW_SCHEMA = ("partition int, offset bigint, event_id string, group_name string, "
                      "group_country string, group_state string, group_topics string, "
                      "ingest_ms bigint, ingest_date date")
REJECT_SCHEMA = "partition int, offset bigint, timestamp timestamp, reason string"


def archive_batch(batch: DataFrame, batch_id: int, archive_path: str, rejects_path: str,
                  metrics_path: str | None = None) -> None:
    """Append one micro-batch to the archive and the reject folder.

    With ``metrics_path`` the batch's ingest counts are stored too, from the
    same decoded records.  Of these only the flat columns that are written stay
    in memory meanwhile: whole documents take several times as much.
    """
    records = classify(parsed_log(batch)).select(
        "partition", "offset", "timestamp", "corrupt", "reason", "archivable", "tabled", *archive_fields()).persist()
    try:
        if metrics_path:
            write_batch(classified_counts(records), metrics_path, batch_id)
        accepted, refused = split_rejects(records, for_tables=False)
        rows = accepted.select("partition", "offset", *ARCHIVE_COLUMNS).withColumn(
            "ingest_date", utc_date_of_ms(F.col("ingest_ms")))
        write_batch(rows, archive_path, batch_id, ["ingest_date"])
        rejects = refused.select("partition", "offset", "timestamp", "reason")
        write_batch(rejects, rejects_path, batch_id)
    finally:
        records.unpersist()


def start_archive_stream(log_stream: DataFrame, archive_path: str, rejects_path: str,
                         checkpoint: str, *, available_now: bool = True,
                         processing_time: str | None = None,
                         metrics_path: str | None = None) -> StreamingQuery:
    """Start the log-to-archive stream; ``processing_time`` runs it continuously."""
    observed = log_stream.observe("archive_ingest", F.count(F.lit(1)).alias("records"))
    writer = (observed.writeStream
              .foreachBatch(lambda df, bid: archive_batch(df, bid, archive_path, rejects_path,
                                                          metrics_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=available_now)
    return writer.start()


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive written so far (every batch), without the batch column."""
    return read_folder(spark, archive_path, ARCHIVE_ROW_SCHEMA).drop("batch_id")


def compact_archive(spark: SparkSession, archive_path: str, out_path: str,
                    files: int | None = None) -> None:
    """Rewrite the streamed archive as one folder per UTC day with few, sorted files.

    Micro-batches leave files per (day, batch); reports read the compacted copy.
    A range partitioning on ``(ingest_date, ingest_ms)`` splits even a very
    large day over many tasks, and each task writes one file of a contiguous
    time range, so window filters skip whole files.  ``out_path`` must be new.
    """
    archive = read_archive(spark, archive_path)
    n = files or files_for(archive)
    (archive.repartitionByRange(n, "ingest_date", "ingest_ms")
     .sortWithinPartitions("ingest_date", "ingest_ms")
     .write.mode("errorifexists").partitionBy("ingest_date").parquet(out_path))


def export_archive_csv(spark: SparkSession, archive_path: str, csv_path: str) -> None:
    """Export the archive's six interchange columns as headerless CSV."""
    write_archive_csv(read_archive(spark, archive_path), csv_path)


def log_to_archive(spark: SparkSession, folder: str, work: str | None = None,
                   csv_export: bool = True) -> DataFrame:
    """Stream the folder's whole log into an archive and return its rows.

    The archive is also exported as headerless CSV to ``<work>/archive_csv``.
    """
    run = work or new_run_folder(spark, "log-to-archive")
    source = read_log_stream(spark, table_stream_path(folder, "rsvp_log"))
    query = start_archive_stream(source, f"{run}/archive", f"{run}/rejects", f"{run}/_checkpoint")
    run_to_end(query)
    if csv_export:
        export_archive_csv(spark, f"{run}/archive", f"{run}/archive_csv")
    return read_archive(spark, f"{run}/archive").select(
        "partition", "offset", "event_id", "group_name", "group_country", "group_state",
        "group_topics", "ingest_ms")
