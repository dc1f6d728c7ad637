"""Matches of patterns in whole texts, with their positions, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def running_totals(numbers: Column) -> Column:
    """Sums of an array of numbers up to each element.

    Works in blocks, so that the cost stays near linear for long arrays.
    """
    def up_to(array: Column) -> Column:
        return F.slice(F.aggregate(array, F.array(F.lit(0)), lambda done, x: F.concat(
            done, F.array((F.element_at(done, -1) + x).cast("int")))), 2, F.size(array))

    blocks = F.when(F.size(numbers) > 0, F.transform(
        F.sequence(F.lit(0), ((F.size(numbers) - 1) / _BLOCK).cast("int")),
        lambda i: F.slice(numbers, i * _BLOCK + 1, _BLOCK))).otherwise(F.array().cast("array<array<int>>"))
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda done, x: (done + x).cast("int")))
    before = F.transform(up_to(sums), lambda total, i: total - F.get(sums, i))
    return F.flatten(F.transform(F.arrays_zip(blocks.alias("b"), before.alias("s")),
                                 lambda z: F.transform(up_to(z["b"]), lambda total: total + z["s"])))


def pattern_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``(start, end, value)``; code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    ends = running_totals(F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda v, gap: F.length(v) + gap))
    spans = F.zip_with(found, ends, lambda v, end: F.struct(
        (end - F.length(v)).cast("long").alias("start"), end.cast("long").alias("end"), v.alias("value")))
    return F.when(text.rlike(pattern), spans).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,value:string>>"))
