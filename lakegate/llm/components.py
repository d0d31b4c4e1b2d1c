"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.common import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    The large star moves only neighbours above the node, the small star only
    those below it together with the node itself.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))) if large else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = both.join(lowest, "a")
    if large:
        out = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    return out.filter("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over them that changes when they do."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link; ``root`` is the smallest node it reaches.

    Links are columns ``a`` and ``b`` of one orderable type, neither NULL.
    Alternating large and small stars turn each component into a star around
    its smallest node in a number of turns that grows with the logarithm of the
    component's size. Every turn is written, so the plan stays short.
    """
    links = written(links.filter("a <> b").select("a", "b").distinct(), "links")
    state = _state(links)
    while state[0]:
        links = written(_star(_star(links, True), False), "links")
        state, before = _state(links), state
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()
