"""Publishing landed feed files to the message log.

Blank keep-alive lines are skipped.  A line that parses as one JSON object is
published as is (trailing white space such as a carriage return removed), so
its parsed content is exactly the line's; any other line, a cut-off last line
included, is quarantined with its file and line number.  Repeated documents
are published as often as they occur; records are unkeyed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.operators.parse import is_json_object
from rsvpflow.session import new_run_folder
from rsvpflow.sources.catalog import read_table
from rsvpflow.sources.feed import numbered_lines
from rsvpflow.sources.log import to_landed_log, to_log_records
from rsvpflow.streaming.sinks import BATCH_COLUMN, read_folder, write_batch

WHITESPACE = " \t\r\n"


def classify_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, published, value)`` for every non-blank line, and ``landed_at`` where given."""
    text = F.rtrim(F.col("line"), F.lit(WHITESPACE))
    kept = lines.where(F.length(F.btrim(F.col("line"), F.lit(WHITESPACE))) > 0)
    is_object = is_json_object(text)
    landed = [c for c in lines.columns if c == "landed_at"]
    return kept.select("file_name", "line_no", is_object.alias("published"),
                       F.when(is_object, text).alias("value"), *landed)


def publish(classified: DataFrame, sink: str, *, fmt: str = "parquet",
            options: dict[str, str] | None = None, batch_id: int | None = None) -> None:
    """Append the published lines to the log: a Kafka topic or a landed log folder.

    A landed log gets positions too, and as record time ``landed_at`` where the
    lines have it, else the present.  Writing a ``batch_id`` again replaces that
    batch, so a replayed micro-batch is not published twice; without one, the
    lines become the batch after the last.
    """
    lines = classified.where(F.col("published"))
    if fmt == "kafka":
        to_log_records(lines).write.format(fmt).options(**(options or {})).option("topic", sink).save()
        return
    if batch_id is None:
        written = read_folder(classified.sparkSession, sink, "value binary")
        batch_id = written.agg(F.coalesce(F.max(BATCH_COLUMN) + 1, F.lit(0))).first()[0]
    sent_at = F.col("landed_at") if "landed_at" in lines.columns else F.current_timestamp()
    write_batch(to_landed_log(lines.withColumn("sent_at", sent_at), batch_id), sink, batch_id)


def feed_to_log(spark: SparkSession, folder: str, sink: str | None = None,
                quarantine: str | None = None) -> DataFrame:
    """Publish the folder's feed lines to a log folder; return each line's outcome.

    Lines that are not one JSON object go to ``quarantine`` with their file and
    line number.
    """
    classified = classify_lines(read_table(spark, folder, "feed_lines")).persist()
    run = new_run_folder(spark, "feed-log") if sink is None or quarantine is None else None
    publish(classified, sink or f"{run}/log")
    (classified.where(~F.col("published")).select("file_name", "line_no")
     .write.mode("errorifexists").parquet(quarantine or f"{run}/quarantine"))
    return classified


def start_feed_publisher(feed_stream: DataFrame, sink: str, checkpoint: str, *,
                         fmt: str = "parquet", options: dict[str, str] | None = None,
                         quarantine: str | None = None, processing_time: str | None = None):
    """Publish newly landed feed lines continuously (``availableNow`` by default).

    ``feed_stream`` comes from :func:`rsvpflow.sources.feed.read_feed_stream`, or
    has lines that are numbered already (``file_name``, ``line_no``, ``line``).
    Lines that are not one JSON object go to ``quarantine``, when given, with
    their file and line number.
    """
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(numbered_lines(batch) if "block" in batch.columns else batch).persist()
        try:
            publish(classified, sink, fmt=fmt, options=options, batch_id=batch_id)
            if quarantine:
                write_batch(classified.where(~F.col("published")).select("file_name", "line_no"),
                            quarantine, batch_id)
        finally:
            classified.unpersist()

    writer = (feed_stream.writeStream.foreachBatch(publish_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()
