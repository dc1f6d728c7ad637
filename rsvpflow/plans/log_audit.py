"""Audits of the message log: positions, late records and resent messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rsvpflow.operators.dimensions import sized_broadcast
from rsvpflow.operators.parse import is_json_object
from rsvpflow.sources.log import read_log

# Offsets per block when scanning a partition in order.  A window never holds
# more than one block, however long a log partition grows.
OFFSET_BLOCK = 1_000_000
# Most repeated-message fingerprints (16 bytes each) broadcast to every task.
REPEAT_BROADCAST_MAX = 2_000_000


def positions_of(log: DataFrame) -> DataFrame:
    """Per partition: offset range, record count, time range and offset gaps."""
    return (log.groupBy("partition").agg(
                F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"),
                F.count(F.lit(1)).alias("records"),
                F.min("timestamp").alias("min_ts"),
                F.max("timestamp").alias("max_ts"))
            .withColumn("gaps", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")))


def log_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each log partition's offset range, record count and time range."""
    return positions_of(read_log(spark, folder))


def late_records_of(log: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records older than some record at a smaller offset of the same partition.

    The running maximum of earlier timestamps is computed in two levels so no
    task has to hold a whole partition: the maximum of every earlier offset
    block (a window over one row per block), then the running maximum inside
    the record's own block.
    """
    rows = log.select("partition", "offset", "timestamp",
                      F.floor(F.col("offset") / F.lit(block)).alias("_block"))
    per_block = rows.groupBy("partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    earlier_blocks = Window.partitionBy("partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_block.select("partition", "_block",
                             F.max("_bmax").over(earlier_blocks).alias("_carry"))
    in_block = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    running = (rows.join(carry, ["partition", "_block"], "left")
               .withColumn("_prev", F.greatest(F.max("timestamp").over(in_block), F.col("_carry"))))
    return (running.where(F.col("timestamp") < F.col("_prev"))
            .select("partition", "offset", "timestamp",
                    (F.unix_millis("_prev") - F.unix_millis("timestamp")).alias("lateness_ms")))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Log records whose timestamp goes back, and by how many milliseconds."""
    return late_records_of(read_log(spark, folder))


def repeated_messages_of(log: DataFrame) -> DataFrame:
    """Values sent more than once with identical bytes, with their first copy.

    Candidates are found by a 64-bit hash and length first, so only the few
    repeated values (not every message body) are shuffled for the exact
    byte comparison.
    """
    fingerprint = [F.xxhash64("value").alias("_h"), F.length("value").alias("_len")]
    keyed = log.select("value", "partition", "offset", "timestamp", *fingerprint)
    repeated_prints = (keyed.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_c"))
                       .where(F.col("_c") >= 2).select("_h", "_len"))
    # Resent messages are a small share of the log: when their fingerprints
    # fit the broadcast bound the log is filtered in place, not shuffled.
    candidates = keyed.join(sized_broadcast(repeated_prints, REPEAT_BROADCAST_MAX),
                            ["_h", "_len"], "left_semi")
    first = F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset"))
    groups = (candidates.groupBy("value")
              .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    text = F.col("value").cast("string")
    rsvp_id = F.when(F.is_valid_utf8(text) & is_json_object(text), F.from_json(text, "rsvp_id bigint")["rsvp_id"])
    return groups.select(F.col("_first.partition").alias("first_partition"),
                         F.col("_first.offset").alias("first_offset"),
                         "copies", rsvp_id.alias("rsvp_id"))


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Log messages sent more than once with identical bytes."""
    return repeated_messages_of(read_log(spark, folder))
