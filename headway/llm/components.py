"""Connected components of a link table, by alternating star contraction.

Each round links every node's larger neighbours to its smallest one, then every
node and its smaller neighbours to the smallest of them, until each node points
straight at the smallest node of its component. Rounds grow with the logarithm of
the component sizes; each is written to the shared checkpoint folder in place of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import discard, materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every linked node but the smallest of its component: ``node`` and ``component``, that smallest node.

    Rows with a null end or two equal ends are ignored.
    """
    edges = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        both = edges.select(F.col("node").alias("u"), F.col("component").alias("v")).unionAll(
            edges.select(F.col("component").alias("u"), F.col("node").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("v_min")).select("u", F.least("u", "v_min").alias("m"))
        large = (both.where("v > u").join(smallest, "u")
                 .select(F.col("v").alias("node"), F.col("m").alias("component")).distinct())
        low = large.groupBy("node").agg(F.min("component").alias("m"))
        small = large.join(low, "node").select(
            F.inline(F.array(F.struct(F.col("node"), F.col("m").alias("component")),
                             F.struct(F.col("component").alias("node"), F.col("m").alias("component")))))
        before, edges = edges, materialize(small.where("node != component").distinct(), "links")
        discard(before)
