"""The three activity reports, kept current for every hour while the log streams in.

Each micro-batch leaves its counts per hour and code.  They add up over all
batches, so a late record corrects every report whose window holds it, and a
report for any time is made of a few counts, not of the log.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.functions.time import report_bounds
from rsvpflow.operators.flatten import archive_rows
from rsvpflow.plans.backfill import hour_timestamp, report_rows_with_topics, window_ends
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.plans.reports import COUNTRY_HOURS, STATE_HOURS, STATE_REPORT_COUNTRY, TOPIC_HOURS, topic_lists
from rsvpflow.session import new_run_folder
from rsvpflow.sources.catalog import table_stream_path
from rsvpflow.sources.log import landed_log_spread, read_log_stream
from rsvpflow.streaming.sinks import read_folder, run_to_end, write_batch

COUNTS_SCHEMA = "report string, _hour bigint, _on_hour boolean, code string, item string, n bigint"


def report_counts(log: DataFrame) -> DataFrame:
    """Counts that the reports are made of: rows per country, group name of a US state, and topic of a country."""
    rows = topic_lists(report_rows_with_topics(archive_rows(parsed_log(log), keep_position=False)))
    country, state, nothing = F.col("group_country"), F.col("group_state"), F.lit(None).cast("string")

    def entry(report: str, code, item):
        return F.struct(F.lit(report).alias("report"), code.alias("code"), item.alias("item"))

    entries = F.concat(F.array(entry("query1", country, nothing)),
                       F.when(country == STATE_REPORT_COUNTRY, F.array(entry("query2", state, F.col("group_name"))))
                       .otherwise(F.array().cast("array<struct<report:string,code:string,item:string>>")),
                       F.transform("topics", lambda topic: entry("query3", country, topic)))
    return (rows.select("_hour", "_on_hour", F.inline(entries))
            .groupBy("report", "_hour", "_on_hour", "code", "item").agg(F.count(F.lit(1)).alias("n")))


def start_reports_stream(log_stream: DataFrame, path: str, checkpoint: str, *,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep the counts below ``path``; a batch that runs again replaces its own."""
    writer = (log_stream.writeStream.foreachBatch(lambda df, bid: write_batch(report_counts(df), path, bid))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def reports_of(counts: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """The reports of every hour, or those of a run at ``as_of``, from the stored counts.

    Returns ``report``, ``window_end``, ``code`` (country or US state), ``n``,
    ``topic`` and ``group_names``; a report leaves null what it has not.
    """

    def windows(report: str, hours: int) -> DataFrame:
        own = counts.where(F.col("report") == report)
        if as_of is not None:
            end = int(report_bounds(as_of, hours)[1].timestamp()) // 3600
            own = own.where(F.col("_hour").between(end - hours, end - 1))
        ends = own.select("report", window_ends(hours).alias("_end"), "code", "item", "n")
        return ends if as_of is None else ends.where(F.col("_end") == end)

    keys = ["report", "_end", "code"]
    countries = windows("query1", COUNTRY_HOURS).groupBy(*keys).agg(F.sum("n").alias("n"))
    names = (windows("query2", STATE_HOURS).select(*keys, "item").distinct()
             .groupBy(*keys).agg(F.sort_array(F.collect_list("item")).alias("group_names")))
    topics = (windows("query3", TOPIC_HOURS).groupBy(*keys, "item").agg(F.sum("n").alias("n"))
              .groupBy(*keys).agg(F.max(F.struct("n", "item")).alias("top")).select(*keys, "top.n", F.col("top.item").alias("topic")))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [countries, names, topics])
    return both.select("report", hour_timestamp(F.col("_end")).alias("window_end"), "code", "n", "topic", "group_names")


def live_reports(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The reports of every hour after the folder's log has streamed in."""
    run = work or new_run_folder(spark, "live-reports")
    source = read_log_stream(spark, table_stream_path(folder, "rsvp_log"), spread=landed_log_spread(spark, folder))
    run_to_end(start_reports_stream(source, f"{run}/counts", f"{run}/_checkpoint"))
    return reports_of(read_folder(spark, f"{run}/counts", COUNTS_SCHEMA))
