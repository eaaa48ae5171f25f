"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.storage import written


def _nearest(links: DataFrame) -> DataFrame:
    """node, low: the smallest of each node's neighbours and itself."""
    low = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return low.hint("merge")  # many rounds of broadcasts would fill the driver


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest reachable node) of every node in ``links`` (a, b: long).

    Alternates two steps until the links stay as they are: each node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones are.
    Links become stars around the smallest node of each component after a number
    of steps that grows with the logarithm of the longest chain. A node's
    neighbours are never gathered in one place: their minimum is aggregated and
    joined back. Links with a NULL end, repeated links and loops do no harm.
    """
    spark = links.sparkSession
    links = written(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    mark = None
    while True:
        both = links.selectExpr("a as node", "b as other").unionByName(
            links.selectExpr("b as node", "a as other")
        )
        large = (
            both.where("other > node")
            .join(_nearest(both), "node")
            .selectExpr("other as a", "low as b")
            .unionByName(both.where("other < node").join(_nearest(both), "node")
                         .selectExpr("node as a", "low as b"))
            .where("a <> b")
            .distinct()
        )
        large = written(large, "links")
        down = large.selectExpr("a as node", "b as other")
        low = _nearest(down)
        small = (
            down.join(low, "node")
            .selectExpr("other as a", "low as b")
            .unionByName(low.selectExpr("node as a", "low as b"))
            .where("a <> b")
            .distinct()
        )
        links = written(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.selectExpr("a as node", "b as component").unionByName(
        roots.selectExpr("node", "node as component")
    )
