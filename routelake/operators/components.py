"""Connected components of any links, and of neighbouring grid cells.

``connected_components`` contracts the graph: every node joins the neighbour
that comes first in a random order drawn anew for each round, links between
joined nodes disappear, and the rest go on between the groups. The links
shrink by a constant factor a round for any graph, long chains included, and
the loop ends only when none are left. Each round is written to the shared
folder and read back, so lineage restarts there and a lost executor replays
one round only.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from routelake.session import drop_run_dir, new_run_dir


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns u and v of one orderable type).

    ``component`` is the smallest node reachable. Links may come in any
    direction, repeated, or from a node to itself.
    """
    spark = links.sparkSession
    rounds, result = new_run_dir(spark, "component-rounds"), new_run_dir(spark, "components")
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    left = _written(links.where("u <> v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                    .distinct(), f"{rounds}/links-0")
    joined: list[DataFrame] = []
    while not left.isEmpty():
        n = len(joined)

        def drawn(name: str):
            return F.struct(F.xxhash64(F.lit(n), F.col(name)).alias("draw"), F.col(name).alias("node"))

        both = left.union(left.select("v", "u"))
        first = (both.groupBy("u").agg(F.min(drawn("v")).alias("near"))
                 .select(F.col("u").alias("node"), F.least(drawn("u"), F.col("near"))["node"].alias("into")))
        joined.append(_written(first, f"{rounds}/joined-{n}"))
        ends = [joined[-1].select(F.col("node").alias(c), F.col("into").alias(f"{c}_into")) for c in ("u", "v")]
        left = _written(left.join(ends[0], "u").join(ends[1], "v").where("u_into <> v_into")
                        .select(F.least("u_into", "v_into").alias("u"), F.greatest("u_into", "v_into").alias("v"))
                        .distinct(), f"{rounds}/links-{n + 1}")
    root = None
    for step in reversed(joined):
        if root is None:
            root = step
        else:
            later = root.select(F.col("node").alias("into"), F.col("into").alias("_last"))
            root = step.join(later, "into", "left").select("node", F.coalesce("_last", "into").alias("into"))
    if root is None:
        return nodes.select("node", F.col("node").alias("component"))
    smallest = root.groupBy("into").agg(F.min("node").alias("_least"), ).select("into", "_least")
    labelled = root.join(smallest, "into").select("node", F.least("_least", "into").alias("component"))
    alone = nodes.join(root.select("node"), "node", "left_anti").select("node", F.col("node").alias("component"))
    done = _written(labelled.unionByName(alone), result)
    drop_run_dir(spark, rounds)
    return done


def neighbour_links(nodes: DataFrame, group: Sequence[str], coords: Sequence[str], reach: int = 1) -> DataFrame:
    """Links (group..., u, v) between distinct neighbouring nodes, each pair once; u and v are coordinate structs.

    A node probes only the half of its neighbourhood that lies after it: the
    other half probes it. Sums past the integer range match nothing.
    """
    ahead = [o for o in itertools.product(range(-reach, reach + 1), repeat=len(coords)) if o > (0,) * len(coords)]
    offsets = F.array(*[F.array(*[F.lit(x) for x in o]) for o in ahead])
    u = F.struct(*[F.col(c) for c in coords])
    probes = (nodes.select(*group, u.alias("u"), F.explode(offsets).alias("_off"))
              .select(*group, "u", F.struct(*[F.try_add(F.col("u")[c], F.col("_off")[i]).alias(c)
                                              for i, c in enumerate(coords)]).alias("v")))
    targets = nodes.select(*[F.col(g).alias(f"_t_{g}") for g in group], u.alias("_t_v"))
    cond = [probes[g].eqNullSafe(targets[f"_t_{g}"]) for g in group] + [probes["v"] == targets["_t_v"]]
    return probes.join(targets, cond, "left_semi")


def grid_components(nodes: DataFrame, group: Sequence[str], coords: Sequence[str], reach: int = 1) -> DataFrame:
    """Label every node with the smallest member of its component.

    Nodes are distinct integer cell tuples inside a group (for example a
    region and hour); two link when every index differs by at most ``reach``.
    Links come from an equi-join of neighbour offsets with the node table,
    never from pairing all nodes of a group. Returns (group..., node, label),
    both coordinate structs.
    """
    def whole(point: str):
        return F.struct(*[F.col(g) for g in group], F.col(point).alias("_node"))

    links = neighbour_links(nodes, group, coords, reach).select(whole("u").alias("u"), whole("v").alias("v"))
    every = nodes.select(*group, F.struct(*[F.col(c) for c in coords]).alias("_at")).select(whole("_at").alias("u"))
    found = connected_components(links.unionByName(every.withColumn("v", F.col("u"))))
    return found.select(*[F.col("node")[g].alias(g) for g in group], F.col("node")["_node"].alias("node"),
                        F.col("component")["_node"].alias("label"))
