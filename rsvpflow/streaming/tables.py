"""Keeping the four serving tables ready for lookups while the log streams in.

Each micro-batch is decoded once.  Its refused records go to a reject folder;
of the others, the first record of every key of every table is stored in a new
folder.  A table is the union of such folders, the prior tables being the first,
and of a key the least record under ``(timestamp, rsvp_id, partition, offset)``
counts; prior rows come before all.  So the result depends neither on the order
of records nor on how they were cut into batches.

All four tables are published together, as one version.  A lookup reads the
folders of the latest version, whatever the stream does meanwhile.  A batch that
runs again after a restart is skipped if its version is out, else stored anew.
Folders of similar size are merged, so their number grows with the logarithm of
the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators.aggregates import first_per_key
from rsvpflow.operators.flatten import serving_fields
from rsvpflow.operators.parse import classify, split_rejects
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.plans.serving import (CITY_KEY, EVENT_KEY, EVENT_OF_GROUP_KEY,
                                    EVENTS_BY_GROUP_COLUMNS, EVENTS_COLUMNS, FIRST_ORDER,
                                    GROUP_KEY, GROUPS_COLUMNS)
from rsvpflow.schemas import CITIES_SCHEMA, EVENTS_BY_GROUP_SCHEMA, EVENTS_SCHEMA, GROUPS_SCHEMA
from rsvpflow.session import new_run_folder
from rsvpflow.sources.catalog import read_table, table_stream_path
from rsvpflow.sources.log import (after_positions, fixed_start_positions, landed_log_spread,
                                  read_log_stream)
from rsvpflow.sources.versions import Folder, latest_version, publish_version, read_folders
from rsvpflow.streaming.sinks import files_for, run_to_end, write_batch

PAYLOAD = {"event_id": "string", "event_name": "string", "event_time": "bigint", "group_id": "bigint",
           "group_name": "string", "country": "string", "city": "string", "group_topics": "array<string>"}
ORDER_TYPES = {"ingest_ts": "timestamp", "rsvp_id": "bigint", "partition": "int", "offset": "bigint"}
STORED_SCHEMA = ", ".join(["table string", *[f"{name} {kind}" for name, kind in {**PAYLOAD, **ORDER_TYPES}.items()]])
# Columns that take part in some table's key, with their types.
KEY_COLUMNS = {"event_id": "string", "group_id": "bigint", "city": "string", "country": "string"}
# A folder is merged with the one before it unless that is more than so many times as large.
MERGE_RATIO = 4
# Rows that a file of a key-ordered snapshot holds, about; one task reads and sorts them.
SNAPSHOT_ROWS = 250_000

CITIES = "cities_by_country"
# name: (key columns, columns of the served table, schema of the served table)
TABLES = {
    CITIES: (CITY_KEY, CITY_KEY, CITIES_SCHEMA),
    "events_by_id": (EVENT_KEY, EVENTS_COLUMNS, EVENTS_SCHEMA),
    "groups_by_city": (GROUP_KEY, GROUPS_COLUMNS, GROUPS_SCHEMA),
    "events_by_group": (EVENT_OF_GROUP_KEY, EVENTS_BY_GROUP_COLUMNS, EVENTS_BY_GROUP_SCHEMA),
}
PRIOR_NAMES = {"events_by_id": "prior_events", "groups_by_city": "prior_groups",
               CITIES: "prior_cities"}
SERVED_COLUMNS = ["country", "city", "group_id", "event_id", "event_name", "event_time", "group_name", "group_topics"]


def _only(columns: Sequence[str], types: dict[str, str]) -> Column:
    """A struct of all columns in ``types``, null where not in ``columns``."""
    return F.struct(*[(F.col(c) if c in columns else F.lit(None).cast(t)).alias(c)
                      for c, t in types.items()])


def _first(records: DataFrame) -> DataFrame:
    """Of each table's key, the least of ``(table, key, p, o)`` records, as stored."""
    return (records.groupBy("table", "key").agg(F.min_by("p", "o").alias("p"), F.min("o").alias("o"))
            .select("table", "p.*", "o.*"))


def first_records(rows: DataFrame) -> DataFrame:
    """Per (table, key): the least of the serving rows and the table's own columns of it.

    Every row is keyed once per table; the keys share one struct type, so a
    single aggregation serves the four tables.
    """
    keyed = F.array(*[F.struct(F.lit(name).alias("table"), _only(key, KEY_COLUMNS).alias("key"),
                               _only(columns, PAYLOAD).alias("p"))
                      for name, (key, columns, _) in TABLES.items()])
    return _first(rows.select(F.inline(keyed), F.struct(*FIRST_ORDER).alias("o")))


def _merged(stored: DataFrame) -> DataFrame:
    """One row per key from several folders' rows."""
    key = F.lit(None)
    for name, (columns, _, _) in TABLES.items():
        key = F.when(F.col("table") == name, _only(columns, KEY_COLUMNS)).otherwise(key)
    return _first(stored.select("table", key.alias("key"), F.struct(*PAYLOAD).alias("p"), F.struct(*FIRST_ORDER).alias("o")))


class ServingTables:
    """The maintained tables below ``root``; ``priors`` hold rows from before the log."""

    def __init__(self, spark: SparkSession, root: str, priors: dict[str, DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.priors = priors

    def _store(self, rows: DataFrame) -> Folder:
        path = f"{self.root}/rows/{uuid.uuid4().hex}"
        rows.sortWithinPartitions("table", *KEY_COLUMNS).write.parquet(path)
        return Folder("all", path, self.spark.read.parquet(path).count())

    def prepare(self) -> None:
        """Publish the prior rows as the first version, unless there is one."""
        if latest_version(self.spark, self.root)[0] >= 0:
            return
        rows = self.spark.createDataFrame([], STORED_SCHEMA)
        for name, prior in self.priors.items():
            rows = rows.unionByName(prior.select(F.lit(name).alias("table"), *TABLES[name][1]), allowMissingColumns=True)
        publish_version(self.spark, self.root, 0, [self._store(_merged(rows))])

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Publish the tables with one micro-batch's first records."""
        folders = [*latest_version(self.spark, self.root)[1], self._store(changes)]
        while len(folders) > 1 and folders[-2].rows <= MERGE_RATIO * folders[-1].rows:
            folders[-2:] = [self._store(_merged(read_folders(self.spark, folders[-2:], STORED_SCHEMA)))]
        publish_version(self.spark, self.root, batch_id + 1, folders)

    def holds(self, batch_id: int) -> bool:
        """Whether a version with this micro-batch is out."""
        return latest_version(self.spark, self.root)[0] > batch_id

    def served(self) -> DataFrame:
        """All rows of the four tables of the latest version: ``table_name`` and all their columns."""
        self.prepare()
        stored = read_folders(self.spark, latest_version(self.spark, self.root)[1], STORED_SCHEMA)
        return _merged(stored).select(F.col("table").alias("table_name"), *SERVED_COLUMNS)

    def table(self, name: str) -> DataFrame:
        """The table ``name`` of the latest version; a filter on its key reaches the scan."""
        self.prepare()
        key, columns, _ = TABLES[name]
        stored = read_folders(self.spark, latest_version(self.spark, self.root)[1], STORED_SCHEMA).where(F.col("table") == name)
        return first_per_key(stored, key, FIRST_ORDER, [c for c in columns if c not in key]).select(*columns)

    def snapshot_all(self, root: str) -> None:
        """Write every served table below ``root``, where the lookups can read it."""
        for name in TABLES:
            self.snapshot(name, f"{root}/{name}")

    def snapshot(self, name: str, path: str, files: int | None = None) -> None:
        """Write the served table ``name`` as a key-ordered snapshot at ``path``."""
        write_snapshot(self.table(name), TABLES[name][0], path, files)


def write_snapshot(table: DataFrame, key: Sequence[str], path: str,
                   files: int | None = None, least_files: int = 1) -> None:
    """Write a table range-partitioned on its key and sorted inside; ``path`` must be a new folder.

    A lookup by key then skips nearly every file and row group.  Counting and
    sampling the rows for the ranges would compute the table again, so it is
    stored as it comes first.
    """
    spark = table.sparkSession
    as_it_comes = new_run_folder(spark, "unordered")
    table.write.parquet(as_it_comes)
    rows = spark.read.schema(table.schema).parquet(as_it_comes)
    (rows.repartitionByRange(files or max(least_files, files_for(rows, SNAPSHOT_ROWS)), *key).sortWithinPartitions(*key)
     .write.mode("errorifexists").parquet(path))


def tables_batch(batch: DataFrame, batch_id: int, tables: ServingTables, rejects_path: str | None = None) -> None:
    """Add one micro-batch of log records to the tables; refused ones go to ``rejects_path``, with the reason.

    Only the fields that the tables need stay in memory meanwhile, not the whole documents.
    """
    if tables.holds(batch_id):
        return
    records = classify(parsed_log(batch)).select("reason", "tabled", *serving_fields()).persist()
    try:
        accepted, refused = split_rejects(records, for_tables=True)
        if rejects_path:
            write_batch(refused.select("partition", "offset", F.col("ingest_ts").alias("timestamp"), "reason"), rejects_path, batch_id)
        tables.add(first_records(accepted), batch_id)
    finally:
        records.unpersist()


def start_tables_stream(log_stream: DataFrame, tables: ServingTables, checkpoint: str, *,
                        rejects_path: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start the log-to-tables stream (``availableNow`` unless ``processing_time``)."""
    tables.prepare()
    writer = (log_stream.writeStream.foreachBatch(lambda df, bid: tables_batch(df, bid, tables, rejects_path))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def prior_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, prior) for name, prior in PRIOR_NAMES.items()}


def streamed_tables(spark: SparkSession, folder: str, run: str, starting: str = "earliest") -> ServingTables:
    """The four tables after the folder's whole log was streamed into them, below ``run``.

    ``starting="latest"`` skips the records present at first launch, as a
    consumer started at the latest offset would; the start positions are
    stored with the checkpoint so a restart keeps them.
    """
    tables = ServingTables(spark, f"{run}/tables", prior_tables(spark, folder))
    source = read_log_stream(spark, table_stream_path(folder, "rsvp_log"),
                             spread=landed_log_spread(spark, folder))
    if starting == "latest":
        positions = fixed_start_positions(read_table(spark, folder, "rsvp_log"),
                                          f"{run}/_start_positions")
        source = after_positions(source, positions)
    run_to_end(start_tables_stream(source, tables, f"{run}/_checkpoint", rejects_path=f"{run}/rejects"))
    return tables


def live_tables(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every row that lookups get once the folder's log has been streamed into the tables."""
    return streamed_tables(spark, folder, work or new_run_folder(spark, "live-tables")).served()


def stored_tables(spark: SparkSession, folder: str, work: str | None = None, starting: str = "earliest") -> str:
    """Stream the folder's log into the tables and write them, key-ordered, to a new folder, which is returned."""
    run = work or new_run_folder(spark, "log-to-tables")
    served = f"{run}/served-{uuid.uuid4().hex[:12]}"
    streamed_tables(spark, folder, run, starting).snapshot_all(served)
    return served


def log_to_tables(spark: SparkSession, folder: str, work: str | None = None,
                  starting: str = "earliest") -> DataFrame:
    """Maintain the four tables from the folder's log; return events by id.

    Each run leaves all tables, prior rows included, in a new folder
    ``<work>/served-<run>/<table>``, which the lookups can read.
    """
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{stored_tables(spark, folder, work, starting)}/events_by_id")
