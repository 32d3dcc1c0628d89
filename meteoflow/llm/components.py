"""Connected components of a table of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.shared_files import new_folder, written


def components(links: DataFrame) -> DataFrame:
    """For ``a, b`` links, each linked id but the smallest of its component: ``a`` and that smallest, ``b``.

    Each pass ties every id to the least id among its neighbours, first from the larger side
    and then from the smaller, until the links no longer change.  Passes are written to the
    shared folder; only a count and a checksum come to the driver.
    """
    folder = new_folder(links.sparkSession, "components")

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def star(edges: DataFrame, around: DataFrame, centre_too: bool) -> DataFrame:
        least = around.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        # dealt anew, so that the join can split the partition of an id with many links
        moved = edges.join(least.hint("rebalance"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if centre_too:
            moved = moved.union(least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    now, step = state(edges), 0
    while now[0]:
        step += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = star(both.where("b > a"), both, True)
        edges = written(star(larger, larger, True), f"{folder}/{step}")
        before, now = now, state(edges)
        if before == now:
            break
    return edges
