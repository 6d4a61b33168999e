"""Connected components of a link table, by alternating large and small stars.

Every round replaces links by links to smaller neighbours until each node points
at the smallest node it can reach. A node with very many links is only ever
aggregated with partial sums and joined, never gathered in one task. Each round
is written to the shared checkpoint folder, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.scratch import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """(u, v, m): each link u-v with the smallest of u and all its listed neighbours."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link to another node with its component.

    ``links`` has two bigint columns u and v, in any direction, repeats allowed;
    nulls and self-links are ignored. Returns (node, component), where component
    is the smallest node reachable. No links give no rows.
    """
    edges = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = stored(edges, "component-links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        found = _toward_smallest(large)
        small = found.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.unionByName(found.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        edges = stored(small, "component-links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.unionByName(roots)
