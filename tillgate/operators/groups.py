"""Group members, such as files or clients, into connected components based on shared items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from tillgate.plans.components import connected_components
from tillgate.plans.joins import lookup_join
from tillgate.plans.workspace import materialize


def find_connected_groups(df: DataFrame, member_col: str, item_col: str) -> DataFrame:
    """Group members that are transitively connected by shared items. Null items do not connect members.

    Returns one row per member, with ``group_id`` (the group's smallest member id), ``group_members``, ``group_items``
    and the member's own ``shared_items``. Members that share an item are linked only to the smallest of them, so
    the number of edges per item is linear rather than quadratic.
    """
    pairs = materialize(df.select(member_col, item_col).distinct())
    item_stats = (
        pairs.dropna()
        .groupBy(item_col)
        .agg(F.min(member_col).alias("parent"), count("*").alias("holders"))
    )
    edges = lookup_join(pairs, item_stats.filter("holders > 1"), item_col).groupBy(
        col(member_col).alias("node"), "parent"
    )
    edges = materialize(edges.agg(count(item_col).alias("items")))

    members = edges.groupBy("node").agg(
        expr("sum(if(parent IS NULL, 0, items))").alias("shared_items"),
        expr("sum(if(parent < node, 0, items))").alias("first_held_items"),
    )
    labelled = members.join(
        connected_components(edges.select("node", "parent")), "node", "left"
    )
    labelled = labelled.withColumn("group_id", coalesce("parent", "node"))
    groups = labelled.groupBy("group_id").agg(
        count("*").alias("group_members"),
        F.sum("first_held_items").alias("group_items"),
    )
    return lookup_join(labelled, groups, "group_id").select(
        col("node").alias(member_col),
        "group_id",
        "group_members",
        "group_items",
        "shared_items",
    )
