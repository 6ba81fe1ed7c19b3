"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.llm.tables import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    ``larger`` does so for the neighbours above the node, otherwise for those
    below it and the node itself (Kiveris et al. 2014).
    """
    if larger:
        links = links.union(links.select("low", "high"))
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(least, "high")
    if larger:
        root = F.least("high", "least")
        out = joined.filter("low > high").select(F.col("low").alias("high"), root.alias("low"))
    else:
        out = joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
        out = out.union(joined.select("high", F.col("least").alias("low")))
    return out.filter("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the long columns ``high`` and ``low`` with ``high > low``.
    Returns ``node`` and ``root`` for every node but the roots themselves.
    """
    digest = [F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))]
    before = None
    while True:
        links = stored(_stars(_stars(links, True), False), "components")
        now = links.agg(*digest).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
