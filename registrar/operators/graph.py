"""Connected components, and the clusters of students who meet at room sign-ups.

Components are found by repeatedly hanging every node's neighbours on the
smallest node it sees, first the larger neighbours, then the smaller ones.
Each step keeps the components and turns them towards stars around their
smallest node, in a number of rounds that grows with the logarithm of the
graph, also for long chains numbered in any order.  Each round's edges are
written to the shared checkpoint folder, so a lost executor only recomputes
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.runtime import materialize, run_folder


def _are_stars(edges: DataFrame) -> bool:
    """Whether each larger end has a single smaller end, which has none itself: its component's smallest node."""
    ends = edges.selectExpr("stack(2, u, 1, 0, v, 0, 1) AS (node, below, above)")
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return not nodes.agg(F.count_if(F.col("below") + F.col("above") > 1)).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links between columns ``a`` and ``b``.

    The component is its smallest node.  Links with a NULL end are ignored;
    a node linked only with itself is its own component.
    """
    folder = run_folder(links.sparkSession, "components")
    links = materialize(links.where("a IS NOT NULL AND b IS NOT NULL")
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), folder, "links")
    edges, step = links.where("u != v"), 0
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.join(lowest, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges, step = materialize(smaller, folder, f"round-{step}"), step + 1
    nodes = links.select(F.explode(F.array("u", "v")).alias("node"))
    return (nodes.select("node", F.col("node").alias("component")).unionByName(edges.toDF("node", "component"))
            .groupBy("node").agg(F.min("component").alias("component")))


def signup_links(signups: DataFrame) -> DataFrame:
    """Each student linked with the smallest student of every room and moment they share.

    Linking every pair of students of a moment would grow with the square of
    a busy moment's size; these links join the same students.
    """
    rows = (signups.where("user_id IS NOT NULL AND room_id IS NOT NULL AND datetime IS NOT NULL")
            .select(F.col("user_id").cast("long").alias("a"), "room_id", "datetime"))
    first = rows.groupBy("room_id", "datetime").agg(F.min("a").alias("b"))
    return rows.join(first, ["room_id", "datetime"]).select("a", "b")


def student_room_components(signups: DataFrame) -> DataFrame:
    """Each student with its component id and component size."""
    components = connected_components(signup_links(signups)).select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"))
    sizes = components.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return components.join(sizes, "component_id").select("user_id", "component_id", "component_size")
