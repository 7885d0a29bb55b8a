"""Connected components of a table of links, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored


def _towards(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """One star step: every node's (larger, or smaller) neighbours link to its least neighbour.

    The least neighbour is a partial aggregate joined back, so a node with very many
    links is neither gathered nor sorted in one task.
    """
    near = links
    if all_neighbours:
        near = links.unionByName(links.select(F.col("smaller").alias("larger"), F.col("larger").alias("smaller")))
    near = near.select(F.col("larger").alias("node"), F.col("smaller").alias("other"))
    least = near.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    joined = near.join(least, "node")
    if all_neighbours:
        out = joined.where("other > node").select(F.col("other").alias("larger"), F.col("least").alias("smaller"))
    else:
        out = joined.select(F.explode(F.array("node", "other")).alias("larger"), F.col("least").alias("smaller"))
    return out.where("larger > smaller").distinct()


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """node and root (the component's least node) for every node that is not a root itself.

    ``links`` may hold repeated links and links of a node with itself. Alternating star
    steps shorten every chain until each node links to its root only; each round's links
    are stored in the shared folder.
    """
    now = stored(links.select(F.greatest(a, b).alias("larger"), F.least(a, b).alias("smaller")).where("larger > smaller").distinct(), "links")
    mark = None
    while True:
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("larger", "smaller").cast("decimal(38,0)"))).first()
        if summary == mark or summary[0] == 0:
            return now.select(F.col("larger").alias("node"), F.col("smaller").alias("root"))
        mark = summary
        now = stored(_towards(_towards(now, True), False), "links")
