"""Connected components of links between documents, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.scratch import Scratch


def components(links: DataFrame, run: Scratch) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Every round hangs larger neighbours on each id's smallest neighbour, then
    smaller ones, until only stars around the smallest ids remain. The number of
    rounds grows with the logarithm of the longest chain.
    """
    big, small = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = run.save(links.where("a <> b").select(big, small).distinct(), "links")
    state = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        state, old = found, stars
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        hung = run.save(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .distinct(), "larger")
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        stars = run.save(hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                         .union(lowest).distinct(), "smaller")
        run.drop(old, hung)
