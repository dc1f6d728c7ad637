"""Groups that share members, to suggest further groups to members.

Two groups are as similar as the members they share, divided by the members of
either.  Pairs are found through the members' lists of groups, which would make
the square of its length for a very active member.  So only ordinary members
are paired that way.  Groups are told apart by their *busy* members instead:
groups with the same busy members form a class, and of a class only its
smallest groups can be among the most similar to a group that has no ordinary
member in common with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rsvpflow.operators.parse import field
from rsvpflow.plans.ingest import parsed_log
from rsvpflow.session import new_run_folder
from rsvpflow.sources.log import read_log

RELATED = 10
# A member of more groups than this is a busy one.
BUSY_GROUPS = 100


def group_members(log: DataFrame) -> DataFrame:
    """``(group_id, member_id)``: the members who ever accepted an event of the group."""
    group, member = field("group.group_id"), field("member.member_id")
    return (parsed_log(log).where((field("response") == "yes") & group.isNotNull() & member.isNotNull())
            .select(group.alias("group_id"), member.alias("member_id")).distinct())


def _shared_members(a: DataFrame, b: DataFrame, group: str, alias: str) -> DataFrame:
    """``(group, other, alias)``: members that different groups of both tables have in common."""
    return (a.join(b.withColumnRenamed(group, "other"), "member_id").where(F.col(group) != F.col("other"))
            .groupBy(group, "other").agg(F.count(F.lit(1)).alias(alias)))


def related_groups_of(members: DataFrame, limit: int = RELATED, busy_groups: int = BUSY_GROUPS) -> DataFrame:
    """The ``limit`` groups most similar to each group, ties to the smaller id.

    ``members`` holds distinct ``(group_id, member_id)`` rows, which are read
    several times.  ``busy_groups`` only moves work; the result is exact for any value.
    """
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    busy = (members.groupBy("member_id").agg(F.count(F.lit(1)).alias("groups"))
            .where(F.col("groups") > busy_groups).select("member_id"))
    ordinary = members.join(busy, "member_id", "left_anti")
    paired = _shared_members(ordinary, ordinary, "group_id", "ordinary")

    busy_lists = (members.join(busy, "member_id", "left_semi").groupBy("group_id")
                  .agg(F.sort_array(F.collect_list("member_id")).alias("busy_members")))
    # a class is named after its smallest group
    classes = busy_lists.groupBy("busy_members").agg(F.min("group_id").alias("class"))
    class_of = busy_lists.join(classes, "busy_members").select("group_id", "class")
    in_class = classes.select("class", F.explode("busy_members").alias("member_id"))
    overlaps = (_shared_members(in_class, in_class, "class", "busy")
                .union(classes.select("class", "class", F.size("busy_members").cast("long"))))
    # one more than asked for, as a group is not related to itself
    place = F.row_number().over(Window.partitionBy("class").orderBy("size", "group_id"))
    smallest = (class_of.join(sizes, "group_id").withColumn("place", place).where(F.col("place") <= limit + 1)
                .select(F.col("class").alias("other"), F.col("group_id").alias("related_group_id")))
    through_busy = (class_of.join(overlaps, "class").join(smallest, "other")
                    .where("group_id != related_group_id").select("group_id", "related_group_id", "busy"))

    # pairs with an ordinary member in common may share busy ones too
    of_related = class_of.select(F.col("group_id").alias("related_group_id"), F.col("class").alias("other"))
    with_busy = (paired.withColumnRenamed("other", "related_group_id")
                 .join(class_of, "group_id", "left").join(of_related, "related_group_id", "left")
                 .join(overlaps, ["class", "other"], "left")
                 .select("group_id", "related_group_id", (F.col("ordinary") + F.coalesce("busy", F.lit(0))).alias("shared")))
    shared = (with_busy.union(through_busy).groupBy("group_id", "related_group_id")
              .agg(F.max("shared").alias("shared")))
    related_sizes = sizes.select(F.col("group_id").alias("related_group_id"), F.col("size").alias("related_size"))
    similarity = F.col("shared") / (F.col("size") + F.col("related_size") - F.col("shared"))
    best = Window.partitionBy("group_id").orderBy(F.col("similarity").desc(), "related_group_id")
    return (shared.join(sizes, "group_id").join(related_sizes, "related_group_id")
            .withColumn("similarity", similarity).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= limit)
            .select("group_id", "related_group_id", "rank", "shared", "similarity"))


def related_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each group, the ten others whose members overlap most with its own."""
    path = new_run_folder(spark, "group-members")
    group_members(read_log(spark, folder)).write.parquet(path)
    return related_groups_of(spark.read.parquet(path))
