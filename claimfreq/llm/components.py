"""Connected components, and links inside candidate buckets without all pairs.

Both work on integer nodes with joins and aggregates that combine before the
shuffle, so a node or bucket that holds a large share of all rows is never
gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfreq.llm.workspace import Workspace

#: A bucket with at most so many nodes outside its largest component is finished in one round.
FEW = 16
#: The nodes of a bucket are compared with its probes in slices of about so many nodes.
SLICE = 256


def connected_components(ws: Workspace, links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (columns a, b); the component
    is its smallest node.

    Alternates two star steps until nothing changes: each node first hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    What remains is one star per component. No links give an empty table.
    """
    edges = ws.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (
            both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        )
        larger = ws.save(larger)
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        after = ws.save(smaller.unionAll(least.select("hi", "m")).distinct())
        ws.drop(edges, larger)
        edges, before = after, seen
        seen = _fingerprint(edges)
        if seen == before:
            break
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.hash("lo", "hi"))).first())


def link_buckets(ws: Workspace, members: DataFrame, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the confirmed pairs among nodes that share a bucket.

    `members` has columns bucket, node and copies (how many rows a node stands for;
    the text that is copied most is mostly the one others derive from). `confirm` gets distinct pairs (a, b)
    and returns those that are truly linked. In the first round a bucket's probe is
    its most copied node, so buckets that overlap mostly share it. Later rounds pick
    probes among the nodes outside a bucket's largest component: all of them where
    they are few, else a few, 16 times as many each round. Probes are compared with every node of
    the bucket in another component, a slice of the nodes at a time so that a large
    bucket is shared among tasks, and then leave it. A bucket with one
    component left is finished, so no pair that could join two components is
    passed over, while a tight group of n nodes costs a few times n comparisons
    and not n^2 / 2. Returns (node, component) for linked nodes only.
    """
    current = ws.save(members.distinct().withColumn("part", F.col("node")))
    known = current.select("node", F.col("part").alias("component")).limit(0)
    width = 1
    while True:
        parts = current.groupBy("bucket", "part").agg(
            F.count("*").alias("n"), F.max(F.struct("copies", "node")).alias("top")
        )
        # saved, as Spark can then split a bucket that is too large for one task of the next join
        buckets = ws.save(
            parts.groupBy("bucket")
            .agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"), F.max("top").alias("top"))
            .where("parts > 1")
            .select(
                "bucket",
                F.col("top.node").alias("top"),
                F.col("main.part").alias("main"),
                (F.col("n") - F.col("main.n")).alias("outside"),
                F.ceil(F.col("n") / SLICE).alias("slices"),
            )
        )
        if width == 1:
            probe = F.col("node") == F.col("top")
        else:
            few = (F.col("outside") <= FEW) | (F.pmod(F.xxhash64("node", F.lit(width)), "outside") < width)
            probe = few & (F.col("part") != F.col("main"))
        opened = ws.save(
            current.join(buckets, "bucket")
            .withColumn("probe", probe)
            .select("bucket", "node", "copies", "part", "probe", "slices")
        )
        ws.drop(current, buckets)
        if opened.isEmpty():
            ws.drop(opened)
            return known
        probes = opened.where("probe").select(
            "bucket", F.explode(F.expr("sequence(0, slices - 1)")).alias("slice"), F.col("node").alias("other"), F.col("part").alias("other_part")
        )
        pairs = (
            opened.withColumn("slice", F.expr("pmod(xxhash64(node), slices)"))
            .join(probes, ["bucket", "slice"])
            .where("part <> other_part")
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
            .distinct()
        )
        found = ws.save(confirm(pairs))
        for side in ("a", "b"):
            found = found.join(known.withColumnRenamed("node", side), side, "left").withColumn(
                side, F.coalesce("component", side)
            ).drop("component")
        merged = connected_components(ws, found.select("a", "b"))
        known = ws.save(_relabel(known, merged))
        current = ws.save(
            opened.where("not probe")
            .join(known, "node", "left")
            .select("bucket", "node", "copies", F.coalesce("component", "node").alias("part"))
        )
        ws.drop(opened)
        width *= 16


def _relabel(known: DataFrame, merged: DataFrame) -> DataFrame:
    """Components after some of them, or single nodes, were merged."""
    newer = merged.select(F.col("node").alias("old"), F.col("component").alias("new"))
    kept = known.join(newer, F.col("component") == F.col("old"), "left").select(
        "node", F.coalesce("new", "component").alias("component")
    )
    return kept.unionAll(merged.join(known.select("node"), "node", "left_anti"))
