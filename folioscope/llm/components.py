"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.plans.storage import run_folder, write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``links(a, b)``, both long.

    Each round merges every node into the neighbour that comes first in an
    order drawn anew for the round, then keeps only links between different
    merged nodes. A constant share of the nodes goes each round, whatever the
    shape of the graph, and neighbours are reduced map-side, so a node with
    very many links needs no large task. The merges of each round are written
    to the shared folder, and the rounds are then applied in order.

    ``component`` is one of the component's nodes. Links from a node to itself
    give it a component of its own. Nulls are ignored. No links, no rows.
    """
    folder = run_folder(links.sparkSession, "components")
    left = write_and_read(links.select("a", "b").dropna().distinct(), f"{folder}/links-0")
    labels = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("component", F.col("node"))
    left = left.filter("a <> b")
    turn = 0
    while not left.isEmpty():
        both = left.select("a", "b").union(left.select(F.col("b"), F.col("a")))
        place_a, place_b = F.xxhash64(F.lit(turn), "a"), F.xxhash64(F.lit(turn), "b")
        first = both.groupBy("a").agg(F.min(F.struct(place_b.alias("place"), F.col("b").alias("id"))).alias("n"))
        new = F.when(F.col("n.place") < place_a, F.col("n.id")).otherwise(F.col("a"))
        merged = write_and_read(first.select(F.col("a").alias("old"), new.alias("new")), f"{folder}/merged-{turn}")
        labels = (
            labels.join(merged, F.col("component") == F.col("old"), "left")
            .select("node", F.coalesce("new", "component").alias("component"))
        )
        ends_a = merged.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        ends_b = merged.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        turn += 1
        left = write_and_read(
            left.join(ends_a, "a").join(ends_b, "b").filter("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
            f"{folder}/links-{turn}",
        )
    return labels
