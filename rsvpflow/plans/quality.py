"""Data-quality checks of the archive against the code dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.sources.catalog import read_table


def unmatched_codes_of(archive: DataFrame, countries: DataFrame, states: DataFrame,
                       state_country: str = "us") -> DataFrame:
    """Country and state codes of the archive missing from the dictionaries.

    Rows are counted per code before the (small) anti joins, so the archive
    itself is never joined.  Countries match upper-cased; states match exactly
    and only on rows of ``state_country``.
    """
    # One scan: rows per (country, state of a US row); both checks read this.
    pairs = (archive.where(F.col("group_country").isNotNull())
             .groupBy("group_country",
                      F.when(F.col("group_country") == F.lit(state_country),
                             F.col("group_state")).alias("_state"))
             .agg(F.count(F.lit(1)).alias("rows")))
    country_rows = pairs.groupBy(F.col("group_country").alias("code")).agg(
        F.sum("rows").alias("rows"))
    missing_countries = country_rows.join(
        countries.select(F.col("code").alias("_code")),
        F.upper(F.col("code")) == F.col("_code"), "left_anti")
    state_rows = (pairs.where(F.col("_state").isNotNull())
                  .groupBy(F.col("_state").alias("code")).agg(F.sum("rows").alias("rows")))
    missing_states = state_rows.join(states.select("code"), "code", "left_anti")
    return (missing_countries.select(F.lit("country").alias("kind"), "code", "rows")
            .unionByName(missing_states.select(F.lit("state").alias("kind"), "code", "rows")))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Archive country and US state codes the dictionaries lack, with row counts."""
    return unmatched_codes_of(read_table(spark, folder, "rsvp_archive"),
                              read_table(spark, folder, "country_codes"),
                              read_table(spark, folder, "state_codes"))
