"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes what the one before kept.  Its result is written to the shared
folder, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm.decontamination import contaminated
from rsvpflow.llm.near_duplicates import near_duplicates
from rsvpflow.llm.packing import pack, token_pieces
from rsvpflow.llm.secrets import without_secrets
from rsvpflow.llm.storage import stored
from rsvpflow.llm.toxicity import HELD_OUT, fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"not {HELD_OUT}")
    return without_toxic(docs, fit_toxicity(docs, labels))


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own, written so that it stays: ids can be missing or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed")


def _texts(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_row").alias("doc_id"), "text")


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose keys aren't the ``doc_id`` of a dropped one."""
    return keyed.join(dropped.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    keyed = _keyed(docs)
    return _without(keyed, near_duplicates(_texts(keyed)).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    keyed = _keyed(docs)
    return _without(keyed, contaminated(_texts(keyed), spark.read.parquet(f"{folder}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents in ``folder`` to packed sequences."""
    return reduce(lambda docs, stage: stored(stage[1](spark, docs, folder), "stage"), STAGES,
                  spark.read.parquet(f"{folder}/documents.parquet"))
