"""Graph work on the payment network as DataFrame iterations.

Accounts are (bank, account) pairs; a payment links its sender and receiver.
Each account becomes one text key that sorts like the pair (bank, then
account), so the smallest key of a component is its smallest member.

``connected_components`` alternates the large-star and small-star steps of
Kiveris et al. (2014), "Connected Components in MapReduce and Beyond": each
step is a grouping by node plus a join, and the number of rounds grows with
log^2 of the component size, not with its diameter.  Every round is stored to
cut lineage.  The joins are plain ones, in which Spark's adaptive execution splits
the edges of a hub account over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrisk.session import materialize

# Separates bank from account in a node key; it sorts below every other character.
KEY_SEPARATOR = "\u0000"


def node_key(bank: str, account: str) -> F.Column:
    return F.concat(F.col(bank), F.lit(KEY_SEPARATOR), F.col(account))


def key_parts(key: str) -> list[F.Column]:
    parts = F.split(F.col(key), KEY_SEPARATOR, 2)
    return [F.element_at(parts, 1), F.element_at(parts, 2)]


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` have the smaller node in ``a``."""
    lowest = edges.groupBy("b").agg(F.min("a").alias("m"))
    neighbours = edges.join(lowest, "b").select("a", F.col("m").alias("b"))
    centres = lowest.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(neighbours.unionByName(centres))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node that has a smaller neighbour has only that one neighbour."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(0).alias("smaller")), F.struct(F.col("b").alias("node"), F.lit(1).alias("smaller"))
    )).alias("end")).select("end.*")
    sums = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.count("*").alias("n"))
    return sums.where("smaller > 0 and n > 1").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node: component is the smallest node key it connects to.

    ``nodes`` has a ``node`` column; ``edges`` has columns ``a`` and ``b``.
    """
    current = materialize(_canonical(edges))
    while not _are_stars(current):
        current = materialize(_small_star(_large_star(current)))
    # Each star has its component's smallest node in the centre.
    centre = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.join(centre, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def reach_downstream(seeds: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """(node, hops): nodes reached from ``seeds`` (hop 1) along directed edges (src, dst), which may repeat."""
    reached = materialize(seeds.select("node").distinct().withColumn("hops", F.lit(1)))
    frontier = reached.select("node")
    for hop in range(2, max_hops + 1):
        step = edges.join(frontier.withColumnRenamed("node", "src"), "src", "left_semi").select(F.col("dst").alias("node")).distinct()
        fresh = materialize(step.join(reached.select("node"), "node", "left_anti"))
        if fresh.isEmpty():
            break
        reached = materialize(reached.unionByName(fresh.withColumn("hops", F.lit(hop))))
        frontier = fresh
    return reached


def closed_loops(links: DataFrame) -> DataFrame:
    """(node, loops_of_two, loops_of_three) for every node on a loop of directed ``links`` (src, dst).

    A loop of three counts once for each node on it, and once for each direction
    in which it can be followed.  Three linked nodes are found at the one with
    the fewest neighbours, from which there are never more than about the
    square root of all links to look at, so a hub costs no more than others.
    """
    forth, back = F.col("src") < F.col("dst"), F.col("src") > F.col("dst")
    pairs = links.where(forth | back).groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    pairs = materialize(pairs.agg(F.max(forth).alias("forth"), F.max(back).alias("back")))
    twos = pairs.where("forth and back").select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).alias("two"), F.lit(0).alias("three"))

    neighbours = materialize(_both_ways(pairs).groupBy(F.col("u").alias("node")).agg(F.count("*").alias("n")))
    sized = pairs
    for end in ("a", "b"):
        sized = sized.join(neighbours.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}")), end)
    a_is_low = F.struct("n_a", "a") < F.struct("n_b", "b")
    pick = lambda if_low, if_high, name: F.when(a_is_low, F.col(if_low)).otherwise(F.col(if_high)).alias(name)
    # ``up`` and ``down``: whether money goes from the end with fewer neighbours to the other, and back.
    steps = materialize(sized.select(pick("a", "b", "low"), pick("b", "a", "high"), pick("forth", "back", "up"), pick("back", "forth", "down")))
    first = steps.select("low", *[F.col(c).alias(f"a_{c}") for c in ("up", "down")], F.col("high").alias("a"))
    second = steps.select("low", *[F.col(c).alias(f"b_{c}") for c in ("up", "down")], F.col("high").alias("b"))
    open_loops = first.join(second, "low").where("a < b and ((a_up and b_down) or (b_up and a_down))")
    found = open_loops.join(pairs, ["a", "b"]).withColumn(
        "three", F.expr("int(a_up and forth and b_down) + int(b_up and back and a_down)")
    )
    threes = found.where("three > 0").select(F.explode(F.array("low", "a", "b")).alias("node"), F.lit(0).alias("two"), "three")
    return twos.unionByName(threes).groupBy("node").agg(
        F.sum("two").alias("loops_of_two"), F.sum("three").alias("loops_of_three")
    )
