"""Running count of archivable RSVPs per country and ingest hour.

A stateful streaming aggregation keyed by ``(country, hour)``, with no
watermark: a late record counts in the hour of its own timestamp however late
it arrives, and the state (one row per country and hour) is small.  In update
mode each micro-batch emits the keys it changed; they are stored per batch and
the current count of a key is the one from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.functions.time import utc_hour
from rsvpflow.operators.parse import archivable, field
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.session import new_run_folder
from rsvpflow.sources.catalog import table_stream_path
from rsvpflow.sources.log import landed_log_spread, read_log_stream
from rsvpflow.streaming.sinks import read_folder, run_to_end, write_batch

COUNTS_SCHEMA = "country string, hour timestamp, n bigint"


def hourly_counts(log: DataFrame) -> DataFrame:
    """``(country, hour, n)`` over archivable records with a non-empty topic list."""
    rows = archivable(parsed_log(log)).where(F.size(field("group.group_topics")) > 0)
    return (rows.groupBy(field("group.group_country").alias("country"),
                         utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def start_hourly_stream(log_stream: DataFrame, path: str, checkpoint: str, *,
                        processing_time: str | None = None) -> StreamingQuery:
    writer = (hourly_counts(log_stream).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch(df, path, bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Current counts: per key, the value of its latest micro-batch."""
    stored = read_folder(spark, path, COUNTS_SCHEMA)
    return (stored.groupBy("country", "hour")
            .agg(F.max_by("n", "batch_id").alias("n")))


def country_hour_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the folder's whole log and return the final per-hour counts."""
    run = work or new_run_folder(spark, "country-hour-counts")
    source = read_log_stream(spark, table_stream_path(folder, "rsvp_log"),
                             spread=landed_log_spread(spark, folder))
    run_to_end(start_hourly_stream(source, f"{run}/counts", f"{run}/_checkpoint"))
    return read_hourly(spark, f"{run}/counts")
