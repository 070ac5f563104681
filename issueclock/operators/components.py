"""Connected components using alternating large-star and small-star steps.

Each step redirects links to smaller node ids without adding links, until every component is a star
centered on its minimum node. The number of steps is logarithmic in the component size.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from issueclock.sources.storage import checkpointed


def _compute_degrees(links: DataFrame) -> DataFrame:
    """Count each node's ``parents`` and ``children``, and find its minimum parent (``least``)."""
    parent_nodes = links.select(col("parent").alias("child"), lit(None).alias("parent"))
    return (
        links.union(parent_nodes)
        .groupBy(col("child").alias("node"))
        .agg(
            count("parent").alias("parents"),
            F.min("parent").alias("least"),
            count_if(col("parent").isNull()).alias("children"),
        )
    )


def _large_star(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Relink each child to its parent's minimum parent, if there is one."""
    internal_nodes = degrees.filter("parents > 0 AND children > 0")
    joined = links.join(internal_nodes, col("parent") == col("node"), "left")
    return joined.select("child", coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and relink the node's other parents to that parent."""
    joined = links.join(
        degrees.filter("parents > 1"), col("child") == col("node"), "left"
    )
    child = when(col("parent") > col("least"), col("parent")).otherwise(col("child"))
    return joined.select(
        child.alias("child"), coalesce("least", "parent").alias("parent")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the minimum reachable node.

    The minimum node itself has no row. Both sides of every join are checkpointed first, which lets
    Spark split the skewed partition of a high-degree node.
    """
    node_cols = links.columns
    links = links.select(
        greatest(*node_cols).alias("child"), least(*node_cols).alias("parent")
    )
    links = links.filter("child <> parent")
    for step in cycle((_small_star, _large_star)):
        links = checkpointed(links.distinct())
        degrees = checkpointed(_compute_degrees(links))
        if not degrees.filter("parents > 1 OR parents > 0 AND children > 0").count():
            return links.toDF("node", "component")
        links = step(links, degrees)
