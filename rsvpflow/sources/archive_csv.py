"""The archive as headerless CSV, for interchange.

Written without a header, six fields by position.  Options are chosen so that
every string survives a write and a read unchanged: fields are quoted when
needed with ``"`` doubled inside (no backslash escaping), no whitespace is
trimmed, a null is an empty unquoted field and an empty string is ``""``.
Fields may hold newlines, so readers parse multi-line records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.schemas import ARCHIVE_CSV_SCHEMA
from rsvpflow.session import new_run_folder
from rsvpflow.sources.catalog import read_table

CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
# On read an unquoted empty field must come back as null and a quoted one as
# an empty string.  The reader compares every value with ``nullValue``, so it
# is set to a NUL character, which archive text does not contain, and the
# parser's own null marking of unquoted empty fields does the rest.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE",
                "nullValue": "\u0000", "emptyValue": ""}


def write_archive_csv(archive: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the six archive columns as headerless CSV under ``path``."""
    cols = [F.col(f.name).cast("string") for f in ARCHIVE_CSV_SCHEMA.fields]
    archive.select(*cols).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_archive_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless archive CSV with the archive schema (six strings)."""
    return spark.read.schema(ARCHIVE_CSV_SCHEMA).options(**READ_OPTIONS).csv(path)


def archive_csv_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the archive table as CSV and read it back."""
    out = path or new_run_folder(spark, "archive-csv")
    write_archive_csv(read_table(spark, folder, "rsvp_archive"), out)
    return read_archive_csv(spark, out)
