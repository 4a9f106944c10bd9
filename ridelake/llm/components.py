"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of
    ``links`` (``a``, ``b``).

    In turn, every node hands its smallest neighbour to its larger neighbours and then to its
    smaller ones, which halves long chains and ends in stars around the smallest node. Each step
    sums up neighbours before they travel, so a hub is no bottleneck, and is written to the shared
    work folder.
    """
    edges = staged(
        links.where("a <> b").select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
        ),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(
            edges.select(F.col("component").alias("node"), F.col("node").alias("component"))
        )
        smallest = both.groupBy("node").agg(
            F.least(F.min("component"), F.first("node")).alias("smallest")
        )
        larger = staged(
            both.join(smallest, "node")
            .where("component > node")
            .select(F.col("component").alias("node"), F.col("smallest").alias("component"))
            .distinct(),
            "links",
        )
        lowest = larger.groupBy("node").agg(F.min("component").alias("smallest"))
        edges = staged(
            larger.join(lowest, "node")
            .select(
                F.explode(
                    F.array(
                        F.struct("node", F.col("smallest").alias("component")),
                        F.struct(
                            F.col("component").alias("node"), F.col("smallest").alias("component")
                        ),
                    )
                ).alias("link")
            )
            .select("link.*")
            .where("node <> component")
            .distinct(),
            "links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % (1 << 40))).first()
        if now == before:
            return edges
        before = now
