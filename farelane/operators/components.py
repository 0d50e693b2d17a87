"""Connected components of undirected links, by alternating stars.

Each half round points nodes at the smallest node that they or a neighbour know.
The links turn into one star per component after a few rounds, also where a
component is a long chain.  Rows with the same node are never gathered: a half
round is a minimum per node and a join of the links with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.session import materialize


def _both(x: str, y: str, u: str, v: str) -> Column:
    """A row ``a, b`` for each of two pairs of columns."""
    pair = [F.struct(F.col(p).alias("a"), F.col(q).alias("b")) for p, q in ((x, y), (u, v))]
    return F.inline(F.array(*pair))


def _with_nearest(links: DataFrame) -> DataFrame:
    """The links, each with the smallest node that ``a`` knows, itself included."""
    near = links.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    return links.join(near, "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node gets the smallest one as its own."""
    known = _with_nearest(links.select(_both("a", "b", "b", "a")))
    return known.filter("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node itself, get the smallest one; ``a > b`` in ``links``."""
    return _with_nearest(links).select(_both("b", "_m", "a", "_m")).filter("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked
    node but the roots themselves.

    ``links`` has the bigint columns ``a`` and ``b``.  Links of a node with itself
    and repeated links change nothing.  It runs until no link changes."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, last = materialize(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        last = state
        links = materialize(_small_star(_large_star(links)))
