"""Graph walks over parent links and link groups, as iterated joins.

* ``walk_to_root`` follows each node's parent chain by pointer doubling: every
  round joins the table of "where am I after 2^k steps" with itself, so a chain of
  depth d needs about log2(d) rounds, not d.
* ``ancestor_pairs`` expands (descendant, ancestor) pairs one level per round; the
  output is the transitive closure, whose size is the sum of the walk lengths.
* ``link_components`` finds the components of a graph given by its links, by
  alternating star contraction: the rounds grow with the logarithm of a chain's length
  and the links never outnumber those given.
* ``connected_components`` propagates the least member label through link groups
  (a bipartite member/group graph) until no label changes.

Every round is checkpointed under the session's checkpoint folder, which cuts the
lineage: a lost executor replays at most the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.session import ensure_rdd_checkpoint_dir

ROOT = "ok"
DANGLING = "dangling"
CYCLE = "cycle"


def _cut(df: DataFrame) -> DataFrame:
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class _Rounds:
    """Checkpoints each round's result and keeps no other copy.

    A checkpoint cuts the logical plan (a persisted frame would keep it, and a
    round that reads the previous round twice would double it), and it is written
    from the adaptive plan, so its partitions are coalesced to the data's size."""

    def keep(self, df: DataFrame) -> DataFrame:
        return _cut(df)

    def release(self) -> None:
        return None


def walk_to_root(nodes: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """For each node: the node without parent its chain reaches, the steps, and a status.

    ``nodes`` holds one row per node; a null or '' parent means none.  Status ``ok``:
    the chain ends at a node without parent (``root``, ``depth`` steps).  ``dangling``:
    the chain reaches a parent that is not a node (``root`` null, ``depth`` the steps
    to the last node).  ``cycle``: the chain returns to a visited node (both null)."""
    base = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    known = base.select(F.col("node").alias("_p"), F.lit(True).alias("_is_node"))
    step = base.join(known, base["parent"] == known["_p"], "left")
    has_parent = F.col("parent").isNotNull() & (F.col("parent") != "")
    state = step.select(
        "node",
        F.when(has_parent & F.col("_is_node"), F.col("parent")).otherwise(F.col("node")).alias("reach"),
        F.when(has_parent & F.col("_is_node"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        F.when(~has_parent, F.lit(ROOT))
        .when(F.col("_is_node").isNull(), F.lit(DANGLING))
        .alias("term"),
    )
    rounds = _Rounds()
    state = rounds.keep(state)
    total = state.count()
    while True:
        active = F.col("term").isNull() & (F.col("dist") < total)
        if state.filter(active).isEmpty():
            break
        jump = state.select(
            F.col("node").alias("_j_node"), F.col("reach").alias("_j_reach"),
            F.col("dist").alias("_j_dist"), F.col("term").alias("_j_term"),
        )
        # One left join per round: rows still walking take their target's jump,
        # finished rows pass through unchanged.
        joined = state.join(jump, (state["reach"] == jump["_j_node"]) & active, "left")
        moved = F.col("_j_node").isNotNull()
        state = rounds.keep(joined.select(
            "node",
            F.when(moved, F.col("_j_reach")).otherwise(F.col("reach")).alias("reach"),
            F.when(moved, F.col("dist") + F.col("_j_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(moved, F.col("_j_term")).otherwise(F.col("term")).alias("term"),
        ))
    out = _cut(state)
    rounds.release()
    return out.select(
        F.col("node"),
        F.when(F.col("term") == ROOT, F.col("reach")).alias("root"),
        F.when(F.col("term").isNotNull(), F.col("dist")).cast("int").alias("depth"),
        F.coalesce(F.col("term"), F.lit(CYCLE)).alias("status"),
    )


def ancestor_pairs(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """All (descendant, ancestor) pairs reachable over parent links, a node never its own.

    ``edges`` holds one row per node whose parent is also a node.  A walk stops when
    it returns to a node already visited, so cycles terminate: pairs already found
    are removed from each new frontier."""
    links = edges.select(F.col(child).alias("_c"), F.col(parent).alias("_p")).distinct()
    frontier = links.select(F.col("_c").alias("descendant"), F.col("_p").alias("ancestor")).filter(
        F.col("descendant") != F.col("ancestor"))
    width = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = _Rounds()
    pairs = rounds.keep(frontier)
    frontier = pairs
    while not frontier.isEmpty():
        step = (
            frontier.join(links, frontier["ancestor"] == links["_c"])
            .select("descendant", F.col("_p").alias("ancestor"))
            .filter(F.col("descendant") != F.col("ancestor"))
            .distinct()
        )
        new = rounds.keep(step.join(pairs, ["descendant", "ancestor"], "left_anti"))
        grown = pairs.unionByName(new)
        # A union adds the partitions of both inputs; merge them back without a shuffle.
        pairs = rounds.keep(grown.coalesce(width) if grown.rdd.getNumPartitions() > width else grown)
        frontier = new
    out = _cut(pairs)
    rounds.release()
    return out


def connected_components(memberships: DataFrame, member: str = "member", group: str = "group") -> DataFrame:
    """Component of each member, where members sharing a group are linked.

    Returns ``member, component`` with ``component`` the least member of the
    component.  A member in no group is absent; callers add singletons."""
    edges = _cut(memberships.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct())
    rounds = _Rounds()
    labels = rounds.keep(edges.select("m").distinct().select("m", F.col("m").alias("label")))
    while True:
        group_label = edges.join(labels, "m").groupBy("g").agg(F.min("label").alias("gl"))
        new = rounds.keep(edges.join(group_label, "g").groupBy("m").agg(F.min("gl").alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "old"), "m").filter(F.col("label") < F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    out = _cut(labels)
    rounds.release()
    return out.select(F.col("m").alias(member), F.col("label").alias("component"))


def link_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Component of each node that has a link: ``node, component``, the least node it reaches.

    ``links`` holds pairs of nodes of any sortable type, in either order; links of a
    node to itself and links with a null say nothing and are left out.  Each round first
    ties every node's larger neighbours to its least neighbour, then ties every node and
    its smaller neighbours to the least of them, until only stars around the least nodes
    are left."""
    a, b = F.col(left), F.col(right)
    stars = _cut(links.filter(a != b).select(F.greatest(a, b).alias("far"), F.least(a, b).alias("near")).distinct())
    seen = None
    while True:
        sides = stars.select(F.col("far").alias("node"), F.col("near").alias("peer")).unionByName(
            stars.select(F.col("near").alias("node"), F.col("far").alias("peer")))
        least = sides.groupBy("node").agg(F.min("peer").alias("low"))
        tied = (
            sides.filter(F.col("peer") > F.col("node")).join(least, "node")
            .select(F.col("peer").alias("far"), F.least("node", "low").alias("near")).distinct()
        )
        low = tied.groupBy("far").agg(F.min("near").alias("low"))
        stars = _cut(
            tied.join(low, "far").select(F.col("near").alias("far"), F.col("low").alias("near"))
            .filter(F.col("far") != F.col("near"))
            .unionByName(low.select("far", F.col("low").alias("near"))).distinct()
        )
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("far", "near").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return stars.select(F.col("far").alias("node"), F.col("near").alias("component")).unionByName(
        stars.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
