"""Decoding RSVP documents and sorting records into accepted and rejected.

A record is *corrupt* when its bytes are not UTF-8 text of one JSON object, or
a field of the document schema has another JSON type (``group_id`` given as a
string, say).  Nulls and unknown fields are allowed.  A record is *archivable*
when it is not corrupt and carries ``event.event_id``, ``group.group_name``,
``group.group_country`` and a ``group.group_topics`` list (possibly empty).  It
is *tabled* when it is archivable and also carries ``group.group_id`` and
``group.group_city``: the serving tables need both as keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rsvpflow.functions.text import topic_names
from rsvpflow.schemas import CORRUPT_FIELD, RSVP_SCHEMA
from rsvpflow.session import scan_parallelism

DOC = "doc"

# Rejection reasons, in the order they are checked.  The last two only keep a
# record out of the serving tables; it still enters the archive.
REJECT_REASONS = (
    "corrupt",
    "missing_event_id",
    "missing_group_name",
    "missing_group_country",
    "missing_group_topics",
    "missing_group_id",
    "missing_group_city",
)
ARCHIVED_REASONS = ("missing_group_id", "missing_group_city")

# Standard JSON only: no single quotes, no bare NaN or Infinity.
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OPTIONS = {**_STANDARD_JSON, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def spread_for_decoding(df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread a batch over all cores before JSON decoding when its scan is too coarse.

    Decoding is the costly step of every log job.  A large landed log arrives
    in many splits and is left alone; a scan of fewer partitions than the
    session has cores (one unsplittable file, say) is hash-partitioned on
    ``keys`` first, which keeps the result deterministic on a retry.
    Streams keep their source partitioning.
    """
    if df.isStreaming:
        return df
    counts = scan_parallelism(df)
    if counts is None or counts[0] >= counts[1]:
        return df
    return df.repartition(counts[1], *keys)


def one_json_value(text: Column) -> Column:
    """Whether nothing but white space follows the first JSON value of ``text``.

    In a list of the text and a number that depends on it, the number is the
    second element only if the text is a single value.
    """
    mark = F.xxhash64(text).cast("string")
    second = F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]")
    return F.coalesce(second == mark, F.lit(False))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is exactly one object in standard JSON."""
    return F.from_json(text, "map<string,string>", _STANDARD_JSON).isNotNull() & one_json_value(text)


# Marks the end of a record that is read as the first element of a list; no document has such a field.
_END = "_end_of_record"
_RECORDS_SCHEMA = T.StructType([
    T.StructField("records", T.ArrayType(T.StructType([*RSVP_SCHEMA.fields, T.StructField(_END, T.LongType())]))),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])


def _leaves(dtype: T.DataType, path: str = "$") -> list[tuple[str, str, T.DataType]]:
    """``(path, name, type)`` of all fields that hold no other field; ``[*]`` stands for the elements of a list."""
    if isinstance(dtype, T.ArrayType):
        return _leaves(dtype.elementType, path + "[*]")
    if isinstance(dtype, T.StructType):
        return [leaf for f in dtype.fields for leaf in _leaves(f.dataType, f"{path}.{f.name}")]
    return [(path, path.rsplit(".", 1)[-1], dtype)]


# Spark's reader takes a number for a string field as its text, and the string "NaN" for a double field
# as a number.  These fields need a look at the type that stands in the document.
_LENIENT = [leaf for leaf in _leaves(RSVP_SCHEMA) if isinstance(leaf[2], (T.StringType, T.DoubleType))]


def _suspect(text: Column) -> Column:
    """Whether such a field may hold another type in ``text``, or an escape may hide a name.

    The pattern starts at the few colons and looks back from there, which is far
    quicker than searching for the names.
    """
    names = "|".join(sorted({name for _, name, dtype in _LENIENT if isinstance(dtype, T.StringType)}))
    after_space = r"(?<=\s:)"
    no_string = rf'(?=\s*+[^"n\s])(?<="(?:{names})":)'
    no_number = r'(?=\s*+"[-+]?(?:NaN|Inf|INF))'
    return text.rlike(f":(?:{after_space}|{no_string}|{no_number})") | (text.contains("\\u00") & text.rlike(r"\\u00[0-7]"))


def _other_type(value: Column, dtype: T.DataType) -> Column:
    found = F.schema_of_variant(value)
    right = found.isin("STRING", "VOID") if isinstance(dtype, T.StringType) else \
        found.rlike("^(BIGINT|DOUBLE|VOID|DECIMAL.*)$")
    return F.coalesce(~right, F.lit(False))


def _has_other_types(text: Column) -> Column:
    """Whether a string or double field of the document holds another JSON type."""
    document = F.try_parse_json(text)

    def differs(path: str, dtype: T.DataType) -> Column:
        if "[*]" not in path:
            return _other_type(F.try_variant_get(document, path, "variant"), dtype)
        before, after = path.split("[*]")
        return F.exists(F.try_variant_get(document, before, "array<variant>"),
                        lambda x: _other_type(F.try_variant_get(x, "$" + after, "variant"), dtype))

    found = [F.coalesce(differs(path, dtype), F.lit(False)) for path, _, dtype in _LENIENT]
    return reduce(lambda a, b: a | b, found)


def parse_documents(df: DataFrame, text: Column | str = "value") -> DataFrame:
    """Add ``corrupt`` (boolean) and ``doc`` (the typed document, null when corrupt).

    ``text`` may be binary (log values) or a string (feed lines).  Bytes that
    are not valid UTF-8 are corrupt rather than silently repaired, and so is
    text that holds more than one value or isn't standard JSON.

    A record is read as the first of two elements of a list, so that one pass
    over it also shows whether anything follows the document.  Types that the
    reader is lenient about are looked at only where a record may have a wrong one.

    Reading and judging happen inside generators (one output row per input
    row).  Filters on the fields then stay above them: pushed into a plain
    projection, each field test would do both again.  Filters on the other
    columns still reach the scan.
    """
    raw = F.col(text) if isinstance(text, str) else text
    as_string = raw.cast("string")
    mark = F.xxhash64(as_string)
    listed = F.concat(F.lit('{"records":['), as_string, F.lit(f',{{"{_END}":'), mark.cast("string"), F.lit("}]}"))
    keep = [c for c in df.columns if not (isinstance(text, str) and c == text)]
    read = df.select(*keep, F.inline(F.array(F.struct(
        F.when(F.is_valid_utf8(as_string), F.from_json(listed, _RECORDS_SCHEMA, _JSON_OPTIONS)).alias("_read"),
        mark.alias("_mark"),
        F.when(_suspect(as_string), _has_other_types(as_string)).otherwise(False).alias("_other_types")))))
    records = F.col("_read.records")
    fits = (F.col(f"_read.{CORRUPT_FIELD}").isNull() & (F.size(records) == 2) & records[0].isNotNull()
            & (records[1][_END] == F.col("_mark")) & ~F.col("_other_types"))
    judged = read.select(*keep, F.inline(F.array(F.struct(
        (~F.coalesce(fits, F.lit(False))).alias("corrupt"), records[0].dropFields(_END).alias(DOC)))))
    return judged.withColumn(DOC, F.when(~F.col("corrupt"), F.col(DOC)))


def field(path: str) -> Column:
    """A field of the parsed document, e.g. ``field("group.group_id")``."""
    return F.col(f"{DOC}.{path}")


def document_columns() -> list[Column]:
    """The typed RSVP fields the jobs use, flattened, in a fixed order."""
    return [
        field("rsvp_id").alias("rsvp_id"),
        field("mtime").alias("mtime"),
        field("response").alias("response"),
        field("event.event_id").alias("event_id"),
        field("event.event_name").alias("event_name"),
        field("event.time").alias("event_time"),
        field("group.group_id").alias("group_id"),
        field("group.group_name").alias("group_name"),
        field("group.group_country").alias("group_country"),
        field("group.group_state").alias("group_state"),
        field("group.group_city").alias("group_city"),
        topic_names(field("group.group_topics")).alias("topic_names"),
    ]


def reject_reason() -> Column:
    """The first failing check of a parsed record, or null when it passes all."""
    checks = [
        F.col("corrupt"),
        field("event.event_id").isNull(),
        field("group.group_name").isNull(),
        field("group.group_country").isNull(),
        field("group.group_topics").isNull(),
        field("group.group_id").isNull(),
        field("group.group_city").isNull(),
    ]
    reason = None
    for check, name in zip(checks, REJECT_REASONS):
        reason = F.when(check, F.lit(name)) if reason is None else reason.when(check, F.lit(name))
    return reason


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``reason``, ``archivable`` and ``tabled`` to parsed records."""
    return (parsed
            .withColumn("reason", reject_reason())
            .withColumn("archivable", F.col("reason").isNull()
                        | F.col("reason").isin(*ARCHIVED_REASONS))
            .withColumn("tabled", F.col("reason").isNull()))


def archivable(parsed: DataFrame) -> DataFrame:
    """Records the archive accepts."""
    return parsed.where(
        ~F.col("corrupt")
        & field("event.event_id").isNotNull()
        & field("group.group_name").isNotNull()
        & field("group.group_country").isNotNull()
        & field("group.group_topics").isNotNull())


def tabled(parsed: DataFrame) -> DataFrame:
    """Records the serving tables accept."""
    return archivable(parsed).where(
        field("group.group_id").isNotNull() & field("group.group_city").isNotNull())


def split_rejects(classified: DataFrame, *, for_tables: bool) -> tuple[DataFrame, DataFrame]:
    """Split classified records into (accepted, rejected) for one destination."""
    ok = F.col("tabled") if for_tables else F.col("archivable")
    return classified.where(ok), classified.where(~ok)
