"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every id in ``links`` (a, b): columns ``doc_id`` and ``component_id``, its smallest id.

    Alternates two steps until nothing changes: every id passes its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Each step is a grouped minimum joined back to the links, so an id
    with very many links is never gathered in one place.  The number of rounds grows with the logarithm of
    the longest path.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        low = cut_lineage(both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")))
        passed = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = passed.groupBy("a").agg(F.min("b").alias("low"))
        links = passed.join(low, "a").select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("low").alias("b"))
        links = cut_lineage(links.union(low).distinct())
        before, state = state, _state(links)
        if state == before:
            return links.toDF("doc_id", "component_id").union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    """Count and checksum of the links, which stay the same once every id points to its component."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
