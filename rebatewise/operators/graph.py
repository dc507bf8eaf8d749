"""Connected components of a large undirected graph, on DataFrames.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), until the edge set stops
changing; it converges in O(log^2 n) rounds.  Each step is one aggregate
(the minimum neighbour per vertex, combined map-side, so a vertex with a huge
neighbourhood is no bottleneck) and one join.  Every round is checkpointed to
the shared checkpoint folder, which cuts the lineage and lets a lost executor
recompute only the current round.

Items that share a key are linked through a vertex for the key instead of
pairwise, so the edge count stays linear in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.sources.storage import checkpoint_root


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as (a, b) with a > b, without loops or repeats."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    mins = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    # Every neighbour larger than the vertex moves under the vertex's smallest neighbour.
    moved = both.join(mins, "a").where(F.col("b") > F.col("a"))
    # Oriented (larger, smaller) already; repeats are harmless here because
    # the small-star step groups and deduplicates its own output.
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b"))


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("a").agg(F.min("b").alias("m"))
    spokes = e.join(mins, "a").select(F.col("b").alias("src"), F.col("m").alias("dst"))
    hubs = mins.select(F.col("a").alias("src"), F.col("m").alias("dst"))
    return _undirected(spokes.unionByName(hubs))


def _fingerprint(e: DataFrame) -> tuple:
    """Count and checksum of the edges, to see whether a round changed them."""
    return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``edges`` (columns src, dst).

    The component id is the smallest vertex id of the component.
    """
    checkpoint_root(edges.sparkSession)
    e = _undirected(edges).checkpoint(eager=True)
    before, now = None, _fingerprint(e)
    while now != before:
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        before, now = now, _fingerprint(e)
    # Every non-root vertex has exactly one edge, to its root (the component's smallest vertex).
    roots = e.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return e.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
