"""Ingest metrics: what the ingest streams read, rejected, archived and tabled.

Each micro-batch is counted in one aggregation and its counts are stored (and
logged) as soon as the batch ends; the totals are the sums over batches.
Resent copies count every time they are read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators.parse import classify
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.session import new_run_folder
from rsvpflow.sources.catalog import table_stream_path
from rsvpflow.sources.log import read_log_stream
from rsvpflow.streaming.sinks import read_folder, run_to_end, write_batch

log = logging.getLogger(__name__)

METRICS_SCHEMA = "records bigint, corrupt bigint, archived bigint, tabled bigint"


def batch_counts(records: DataFrame) -> DataFrame:
    """One row: records, corrupt, archived and tabled counts of some log records."""
    return classified_counts(classify(parsed_log(records)))


def classified_counts(c: DataFrame) -> DataFrame:
    """One row of counts over records already classified."""
    def as_int(name: str):
        return F.sum(F.col(name).cast("bigint"))

    return c.agg(F.count(F.lit(1)).alias("records"), as_int("corrupt").alias("corrupt"),
                 as_int("archivable").alias("archived"), as_int("tabled").alias("tabled"))


def metrics_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    counts = batch_counts(batch).persist()
    try:
        write_batch(counts, path, batch_id)
        for row in counts.collect():
            log.info("batch %d: %s", batch_id, row.asDict())
    finally:
        counts.unpersist()


def start_metrics_stream(log_stream: DataFrame, path: str, checkpoint: str, *,
                         processing_time: str | None = None) -> StreamingQuery:
    writer = (log_stream.writeStream
              .foreachBatch(lambda df, bid: metrics_batch(df, bid, path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()


def metric_totals(per_batch: DataFrame) -> DataFrame:
    """``(metric, value)``: totals, with the rejected counts derived from them."""
    totals = per_batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                             for c in ("records", "corrupt", "archived", "tabled")])
    return totals.select(F.expr(
        "stack(6, 'records', records, 'corrupt', corrupt, 'archived', archived, "
        "'archive_rejected', records - archived, 'tabled', tabled, "
        "'table_rejected', records - tabled) as (metric, value)"))


def ingest_metrics(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the folder's whole log and return the final ingest counts."""
    run = work or new_run_folder(spark, "ingest-metrics")
    source = read_log_stream(spark, table_stream_path(folder, "rsvp_log"))
    run_to_end(start_metrics_stream(source, f"{run}/metrics", f"{run}/_checkpoint"))
    return metric_totals(read_folder(spark, f"{run}/metrics", METRICS_SCHEMA))
