"""Find benchmark questions in training texts, also with other numbers, names or units.

Words become a template: numbers, units and names turn into typed placeholders,
a name of several words into one.  Templates of both sides are indexed at every
word, so each shared run of ``WINDOW`` words meets in a hash join; shorter
questions meet as a whole.  A meeting fixes where the question would stand in
the document.  The whole question is then compared there, also where a value of
more or fewer words has moved its rest, and each value of the question must have
turned into one and the same value wherever it occurs.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.storage import stored

WINDOW = 8
# Fewer words than these are no question: they stand in many texts by chance.
LEAST_WORDS = 3
# Plain words that a question shorter than ``WINDOW`` needs to be told apart with other values.
LEAST_PLAIN = 3
# Words by which a value of another length may move what follows it.
SHIFT = 8
# Share of a question's template that a document must hold.
LEAST_SHARE = 0.5
# Rows up to which a table is sent to every machine; larger ones are shuffled.
BROADCAST_ROWS = 200_000

UNITS = ("km|cm|mm|m|miles?|feet|ft|inch(?:es)?|kg|g|mg|lbs?|pounds?|tons?|l|ml|lit(?:er|re)s?|hours?|minutes?|"
         "seconds?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|kmh|mph|degrees?")


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


# A capitalised word anywhere, and any word with a capital within a sentence.  The capital is asked for
# first: few characters are one, and looking back from every character takes most of the time.
_CAPITALISED = r"(?=\p{Lu})(?<![^\x20\x09-\x0D(\"'“‘„«¿¡])\p{Lu}['’]?\p{Lu}?\p{Ll}[\p{L}_'’-]*"
_NAME = rf"(?=\p{{Lu}})(?:{_CAPITALISED}|(?<=[\p{{Ll}}0-9,;][\x20\x09-\x0D])\p{{Lu}}[\p{{L}}_'’-]*)"


def _joined(text: Column) -> Column:
    """The text with names of several words written as one."""
    return F.regexp_replace(text, rf"({_CAPITALISED})[\x20\x09-\x0D]+(?={_CAPITALISED})", "$1_")


def _unpunctuated(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<=[\p{L}0-9>])[^\p{L}0-9\x20\x09-\x0D<>]+(?=[\x20\x09-\x0D]|$)", "")


def _words(text: Column) -> Column:
    """Words between white space."""
    return F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""), r"[\x20\x09-\x0D]+")


def _template(text: Column) -> Column:
    """The joined text with one placeholder or plain lower-case word for each of its words."""
    names = F.regexp_replace(text, _NAME, "<name>")
    numbers = F.regexp_replace(names, r"(?<![^\x20\x09-\x0D(])[$€£+-]?[0-9][^\x20\x09-\x0D]*", "<number>")
    units = F.regexp_replace(numbers, rf"(?<=<number>[\x20\x09-\x0D])(?:{UNITS})(?![\p{{L}}0-9])", "<unit>")
    return F.lower(_unpunctuated(units))


def _exploded(df: DataFrame, keys: list[str], sizes: list[int]) -> DataFrame:
    """Hashes of the template windows of each size, and where they start."""
    def windows(size: int) -> Column:
        return F.when(F.size("template") >= size, F.transform(
            F.sequence(F.lit(0), F.size("template") - size),
            lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(F.col("hashes"), i + 1, size)).alias("window"))))

    hashed = df.withColumn("hashes", F.transform("template", lambda word: F.xxhash64(word)))
    parts = [F.coalesce(windows(size), F.array().cast("array<struct<at:int,window:bigint>>")) for size in sizes]
    return hashed.select(*keys, F.explode(F.concat(*parts)).alias("w")).select(*keys, "w.at", "w.window")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose question it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``share`` (of the template's words found in place) and ``altered`` (values
    differ).  Questions of fewer than ``WINDOW`` words must stand there as a
    whole.  Rows without an id, questions of fewer than ``LEAST_WORDS`` words and
    empty tables give no pair; repeated rows give each pair once.
    """
    def prepared(df: DataFrame, key: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias(key), _joined(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))

    def templates(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(*keys, _words(_template(F.col("text"))).alias("template"), _words(_unpunctuated(F.col("text"))).alias("words"))

    # texts without capitals show no names, so each question is also looked for in lower case
    lower = benchmark.withColumn("text", F.lower(F.col("text").cast("string")))
    items = stored(templates(prepared(benchmark, "item_id").withColumn("lowered", F.lit(False))
                             .unionByName(prepared(lower, "item_id").withColumn("lowered", F.lit(True))), "item_id", "lowered")
                   .where(F.size("template") >= LEAST_WORDS).distinct(), "benchmark-templates")
    short = [row[0] for row in items.select(F.size("template")).where(F.size("template") < WINDOW).distinct().collect()]
    keys = ["item_id", "lowered"]
    index = _exploded(items.where(F.size("template") >= WINDOW), keys, [WINDOW])
    for size in short:
        index = index.unionByName(_exploded(items.where(F.size("template") == size), keys, [size]))
    index = index.select(*keys, "window", F.col("at").alias("item_at"))
    documents = prepared(docs, "doc_id")
    hits = stored(_exploded(templates(documents, "doc_id"), ["doc_id"], [WINDOW, *sorted(short)])
                  .join(_small(index, index.count()), "window")
                  .select("doc_id", *keys, (F.col("at") - F.col("item_at")).alias("begin")).distinct(), "hits")
    rows = hits.count()
    by_begin = Window.partitionBy("doc_id", *keys).orderBy("begin")
    far = F.coalesce(F.col("begin") - F.lag("begin").over(by_begin) > SHIFT, F.lit(False))
    places = (hits.withColumn("far", far.cast("int")).withColumn("place", F.sum("far").over(by_begin))
              .groupBy("doc_id", *keys, "place").agg(F.sort_array(F.collect_list("begin")).alias("begins")))
    met = places.groupBy("doc_id").agg(F.collect_list(F.struct(*keys, "begins")).alias("places"))
    placed = (templates(documents.join(_small(met, rows), "doc_id"), "doc_id", "places")
              .select("doc_id", "template", "words", F.explode("places").alias("place"))
              .select("doc_id", "place.*", "template", "words"))
    questions = items.select(*keys, F.col("template").alias("wanted"), F.col("words").alias("values"))

    def equal(begin: Column, i: Column) -> Column:
        return F.coalesce(F.get("template", begin + i) == F.get("wanted", i), F.lit(False))

    def offset(i: Column) -> Column:
        """Of several places, the one where the words around agree best."""
        around = F.transform("begins", lambda begin: F.struct(
            F.size(F.filter(F.sequence(i - 2, i + 2), lambda j: equal(begin, j))).alias("agree"), begin.alias("begin")))
        return F.when(F.size("begins") == 1, F.get("begins", F.lit(0))).otherwise(F.array_max(around)["begin"])

    last = F.size("wanted") - 1
    compared = placed.join(_small(questions, items.count()), keys).withColumn("same", F.filter(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(i.alias("i"), offset(i).alias("begin"))),
        lambda s: equal(s["begin"], s["i"])))
    slots = F.transform(F.filter("same", lambda s: F.get("wanted", s["i"]).startswith("<")), lambda s: F.struct(
        F.get("values", s["i"]).alias("asked"), F.get("words", s["begin"] + s["i"]).alias("found"),
        s["i"].isin(0, last).alias("edge")))
    # a name beside the question may have been joined to its first or last word
    slots = F.array_distinct(F.transform(F.filter(slots, lambda s: ~(s["edge"] & s["found"].contains("_"))),
                                         lambda s: F.struct(s["asked"].alias("asked"), s["found"].alias("found"))))
    asked = F.array_distinct(F.transform("slots", lambda s: s["asked"]))
    altered = F.exists("slots", lambda s: s["asked"] != s["found"])
    plain = F.size(F.filter("wanted", lambda word: ~word.startswith("<")))
    named = F.exists(F.sequence(F.lit(0), last), lambda i: F.coalesce(
        F.get("words", F.get("begins", F.lit(0)) + i).rlike(r"^\p{Lu}\p{Ll}"), F.lit(False)))
    whole = (F.size("same") == F.size("wanted")) & (~altered | (plain >= LEAST_PLAIN))
    return (compared.withColumn("slots", slots)
            .where((F.size("same") >= LEAST_SHARE * F.size("wanted")) & (F.size("slots") == F.size(asked)))
            .where((F.size("wanted") >= WINDOW) | whole)
            .where(~F.col("lowered") | ~named)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.size("same") / F.size("wanted")).alias("share"), F.min(altered).alias("altered")))


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Documents of the corpus that hold a question of the benchmark."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))
