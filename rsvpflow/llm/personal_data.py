"""Find personal data in texts.

Patterns propose spans, checks on their digits confirm them, and words shortly
before a span raise its score.  Built-in functions only: texts stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.spans import pattern_spans

# Countries by the length of their account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_numbers() -> str:
    """As many characters as the country has, in groups of four or unbroken; of any length where it isn't listed."""
    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{last}}}" if last else "")

    listed = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, codes in ACCOUNT_LENGTHS.items()]
    others = (rf"(?!{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}"
              r"(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?")
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{'|'.join([*listed, others])})(?![A-Za-z0-9])"


# Patterns start where a match can start, and never try a run of characters twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _account_numbers(),
}
# How sure a confirmed span is by itself, and with a fitting word before it.
SCORES = {"email": (0.9, 1.0), "ip": (0.5, 0.9), "card": (0.8, 1.0), "phone": (0.6, 0.9), "iban": (0.9, 1.0)}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write to|mailto)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|client|login)\b",
    "card": r"(?i)\b(?:card|credit|debit|visa|mastercard|payment|cvv)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|cell)\b",
    "iban": r"(?i)\b(?:iban|account|bank|transfer)\b",
}
CONTEXT_CHARS = 60
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn check digit."""
    backwards = F.split(F.reverse(digits), "")
    total = F.aggregate(F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + (d.cast("int") * 2 / 10).cast("int"))), F.lit(0),
        lambda done, x: done + F.coalesce(x, F.lit(0)))
    return total % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, as its check digits demand."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    rest = F.aggregate(moved, F.lit(0), lambda done, c: F.when(c == "", done).when(
        c.rlike("[0-9]"), (done * 10 + c.cast("int")) % 97).otherwise((done * 100 + F.ascii(c) - 55) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return passes_mod_97(value) if kind == "iban" else F.lit(True)


def _kind_spans(content: Column, order: int, kind: str) -> Column:
    """Confirmed and scored spans of one kind."""
    plain, sure = SCORES[kind]

    def scored(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substr(content, (begin + 1).cast("int"), (span["start"] - begin).cast("int"))
        return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                        span["end"].alias("end"), span["value"].alias("value"),
                        F.when(before.rlike(CONTEXT[kind]), sure).otherwise(plain).alias("score"))

    return F.transform(F.filter(pattern_spans(content, PATTERNS[kind]), lambda s: _confirmed(kind, s["value"])), scored)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: an array of ``(start, order, kind, end, value, score)`` by start, then kind.

    Positions are code points of the whole text, the end exclusive.  Null and
    empty texts have an empty array.  All other columns and rows stay.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.withColumn("found", F.array_sort(F.concat(
        *[_kind_spans(content, order, kind) for order, kind in enumerate(PATTERNS)])))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def span_list(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark, folder: str) -> DataFrame:
    """Counts, a checksum of the spans of the four base kinds, all spans and their scores, per document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(_count, BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"),
        F.array_join(F.transform("found", lambda s: s["score"].cast("string")), ",").alias("scores"))
