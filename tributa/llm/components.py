"""Connected components of a graph, by alternating star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributa.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that can be reached, for every node of links (a, b).

    Each round links every node's larger neighbours, then its smaller ones, to its smallest
    neighbour; the links turn into one star per component after about log(n) rounds. A round is
    written to the shared folder, and no node's neighbours are ever gathered in one row.
    """
    stars = written(_ordered(links.select("a", "b")).distinct(), "components")
    state = None
    while state != (state := _state(stars)):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("b", "least").where("b != least").toDF("a", "b").union(least.toDF("a", "b"))
        stars = written(_ordered(small).distinct(), "components")
    return stars.toDF("node", "component").union(stars.select("b", "b").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())
