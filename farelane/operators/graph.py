"""Graph analytics over zone-to-zone trip flows.

Trips are aggregated into weighted edges first (at most one row per ordered
zone pair), so the iterative parts run over a table bounded by the zone lookup,
never over trips.  Iterations are plain joins and aggregates; lineage is cut
with reliable checkpoints every few rounds so that a lost executor recomputes
from the last checkpoint, not from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from farelane.operators.components import component_roots
from farelane.session import materialize


STRANDED = -1


def flow_edges(valid: DataFrame, nodes: DataFrame) -> DataFrame:
    """Weighted directed edges ``src -> dst`` (trip counts) between known nodes."""
    edges = valid.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )
    known_src = nodes.select(F.col("node").alias("src"))
    known_dst = nodes.select(F.col("node").alias("dst"))
    return edges.join(known_src, "src", "left_semi").join(known_dst, "dst", "left_semi")


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """PageRank with uniform teleport; a node without out-edges spreads its
    rank evenly over all nodes.  Runs until no rank changes by more than
    ``tolerance``, which damping ensures.  Returns ``node, pagerank`` (sums to 1)."""
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    transitions = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    # A node without out-edges sends its whole rank to the virtual node -1,
    # whose total is then spread evenly over all nodes.
    stranded_edges = nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti").select(
        F.col("node").alias("src"), F.lit(STRANDED).cast(edges.schema["dst"].dataType).alias("dst"), F.lit(1.0).alias("p")
    )
    transitions = materialize(transitions.unionByName(stranded_edges))
    zero_in = materialize(nodes.select(F.col("node").alias("dst"), F.lit(0.0).alias("_c")))
    ranks = materialize(nodes.select("node", F.lit(1.0 / n).alias("pr")))
    teleport = (1.0 - damping) / n
    everything = Window.partitionBy(F.lit(0))

    def step(current: DataFrame) -> DataFrame:
        flows = current.join(transitions, current["node"] == transitions["src"]).select(
            "dst", (F.col("pr") * F.col("p")).alias("_c")
        )
        inflow = flows.unionByName(zero_in).groupBy("dst").agg(F.sum("_c").alias("_in"))
        stranded = F.sum(F.when(F.col("dst") == STRANDED, F.col("_in"))).over(everything)
        spread = inflow.withColumn("_stranded", F.coalesce(stranded, F.lit(0.0))).filter(F.col("dst") != STRANDED)
        return spread.select(
            F.col("dst").alias("node"),
            (F.lit(teleport) + F.lit(damping) * (F.col("_in") + F.col("_stranded") / F.lit(float(n)))).alias("pr"),
        )

    # Each round is checkpointed, so every plan stays one round deep; the
    # largest relative change is observed while the round is written.
    while True:
        previous = ranks
        changes = Observation()
        nxt = step(previous).join(previous.withColumnRenamed("pr", "_prev"), "node")
        nxt = nxt.observe(changes, F.max(F.abs(F.col("pr") - F.col("_prev")) / F.col("pr")).alias("change"))
        ranks = materialize(nxt.select("node", "pr"))
        change = changes.get["change"]
        if change is None or change < tolerance:
            return ranks.withColumnRenamed("pr", "pagerank")


def connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component
    (undirected ``a - b`` links).  Returns ``node, component_id, component_size``."""
    labels = nodes.join(component_roots(links), "node", "left").select("node", F.coalesce("root", "node").alias("component_id"))
    labels = materialize(labels)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("node", "component_id", "component_size")


def route_links(valid: DataFrame, min_trips: int = 20) -> DataFrame:
    """Undirected links between distinct zones with at least ``min_trips`` trips
    in either direction together."""
    a = F.least("PULocationID", "DOLocationID")
    b = F.greatest("PULocationID", "DOLocationID")
    pairs = valid.filter(F.col("PULocationID") != F.col("DOLocationID")).groupBy(a.alias("a"), b.alias("b"))
    return pairs.agg(F.count(F.lit(1)).alias("trips")).filter(F.col("trips") >= min_trips).select("a", "b")


def shortest_chains(links: DataFrame) -> DataFrame:
    """``src, dst, cost`` of the cheapest chain of links between any two nodes that one connects.

    ``links`` has the same columns, with costs of 0 or more.  Every round joins
    chains end to end, which doubles their length, until no cost falls any more.
    The work of a round grows with the cube of the number of nodes, so this is
    for graphs of a few thousand at most, such as zones."""
    chains = materialize(links.groupBy("src", "dst").agg(F.min("cost").alias("cost")))
    while True:
        onward = chains.select(F.col("src").alias("dst"), F.col("dst").alias("_end"), F.col("cost").alias("_more"))
        joined = chains.join(onward, "dst").filter("src <> _end").select(
            "src", F.col("_end").alias("dst"), (F.col("cost") + F.col("_more")).alias("cost"), F.lit(None).cast("double").alias("_known")
        )
        merged = chains.withColumn("_known", F.col("cost")).unionByName(joined)
        chains = materialize(merged.groupBy("src", "dst").agg(F.min("cost").alias("cost"), F.min("_known").alias("_known")))
        settled = chains.filter("_known IS NULL OR cost < _known").isEmpty()
        chains = chains.drop("_known")
        if settled:
            return chains
