"""Connected components of a link table, by joins on small contracted tables.

Alternates two steps until nothing changes: every node's larger neighbours
are linked to its smallest neighbour, then its smaller neighbours are.  Both
keep the components and shorten the paths, so chains shrink in a logarithmic
number of rounds and every component ends as a star around its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.frames import stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Relink the larger (or the not larger) neighbours of each node to the smallest of its neighbourhood."""
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(lowest, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .unionByName(lowest.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (a, b) but the smallest of each component.

    ``component`` is the smallest id reachable.  Links of a node with itself
    and repeated links change nothing; rows with a null end are ignored; no
    links give no rows.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "component-links")
    before = None
    while True:
        state = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "component-links")
