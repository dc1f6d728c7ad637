"""The message log: reading records and publishing documents.

Records carry ``value`` (UTF-8 JSON bytes), ``topic``, ``partition``,
``offset`` and ``timestamp`` (set by the sender; the report clock), which is
what a Kafka source exposes.  Batch jobs read a landed copy of the log as
Parquet; streams read either Kafka or landed files with the same columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.schemas import LOG_SCHEMA
from rsvpflow.session import scan_parallelism
from rsvpflow.sources.catalog import read_table

LOG_TOPIC = "all_events"
# What one micro-batch takes at most, so that a backlog is spread over several.
BATCH_BYTES = 64 << 30
BATCH_RECORDS = 100_000_000
LOG_COLUMNS = ["value", "topic", "partition", "offset", "timestamp"]


def read_log(spark: SparkSession, folder: str, name: str = "rsvp_log") -> DataFrame:
    """The landed log table of a data folder."""
    return read_table(spark, folder, name)


def read_log_stream(spark: SparkSession, source: str, *, fmt: str = "parquet",
                    starting: str = "earliest", max_files_per_trigger: int | None = None,
                    options: dict[str, str] | None = None, spread: int | None = None) -> DataFrame:
    """The log as a stream.

    ``fmt="kafka"`` subscribes to topic ``source`` (bootstrap servers and other
    settings go in ``options``) from ``starting`` (``earliest`` or
    ``latest``).  Any other format reads landed files below the path
    ``source`` with the log's columns; where a file stream cannot start at the
    latest position, use :func:`from_position` on the records instead.

    A micro-batch takes at most ``BATCH_RECORDS`` Kafka records, or ``BATCH_BYTES``
    of landed files, unless ``options`` or ``max_files_per_trigger`` say otherwise.

    ``spread`` hash-partitions every micro-batch on its log position into that
    many partitions before decoding, for sources whose splits are too few to
    use the cluster (see :func:`landed_log_spread`).
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", source)
                  .option("maxOffsetsPerTrigger", str(BATCH_RECORDS))
                  .option("startingOffsets", starting))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        stream = reader.load().select(*LOG_COLUMNS)
    else:
        reader = spark.readStream.schema(LOG_SCHEMA).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        elif not {"maxFilesPerTrigger", "maxBytesPerTrigger"} & set(options or {}):
            reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        stream = reader.load(source)
    return stream.repartition(spread, "partition", "offset") if spread else stream


def landed_log_spread(spark: SparkSession, folder: str, name: str = "rsvp_log") -> int | None:
    """Cores to spread a stream over the landed log, or None when its splits suffice."""
    counts = scan_parallelism(read_table(spark, folder, name))
    return counts[1] if counts is not None and counts[0] < counts[1] else None


def to_log_records(documents: DataFrame, value: Column | str = "value") -> DataFrame:
    """Shape documents as unkeyed log records for a Kafka sink."""
    v = F.col(value) if isinstance(value, str) else value
    return documents.select(F.lit(None).cast("binary").alias("key"),
                            v.cast("binary").alias("value"),
                            F.lit(LOG_TOPIC).alias("topic"))


def to_landed_log(documents: DataFrame, batch_id: int, value: str = "value", sent_at: str = "sent_at") -> DataFrame:
    """Shape documents as records of a landed log, with the positions a broker would give.

    The log partition is the writing task's number.  Offsets count its records
    from a start that grows with the batch, so they are unique in the log, and
    a batch that is written again from the same files has the same ones.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return documents.select(F.col(value).cast("binary").alias("value"), F.lit(LOG_TOPIC).alias("topic"),
                            F.spark_partition_id().alias("partition"),
                            (F.lit(batch_id << 33) + row).alias("offset"), F.col(sent_at).alias("timestamp"))


def fixed_start_positions(log: DataFrame, path: str) -> DataFrame:
    """``(partition, start_offset)`` of a consumer that starts at the latest record.

    Taken from the log as it is at first launch (one past each partition's
    last offset) and stored at ``path``; later launches read the stored
    positions, so a restart does not move the start.  One row per log
    partition.
    """
    spark = log.sparkSession
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    (log.groupBy("partition").agg((F.max("offset") + 1).alias("start_offset"))
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset (all of a new partition).

    Works on a stream (a stream-static join) or a batch.  Positions are one row
    per log partition, few enough to send to every task.
    """
    return (records.join(F.broadcast(positions), "partition", "left")
            .where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
            .drop("start_offset"))
