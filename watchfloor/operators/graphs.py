"""Graph algorithms over a table of ``source, target`` edges.

Intermediate results are checkpointed to the shared folder, which truncates query plans and limits recomputation after
an executor loss to a few iterations. The edges of high-degree nodes are never collected. They are either salted or
joined to a materialized table, where adaptive query execution (AQE) can split skewed partitions.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.logic import record, total
from watchfloor.functions.text import fill_null
from watchfloor.operators.rows import union_all
from watchfloor.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_measuring,
)

TRANSITIONS_PER_SALT = 200_000

_RESTART_NODE = ""
_CHECKPOINT_INTERVAL = 5


def to_undirected(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger to its smaller node, dropping duplicates and self-loops."""
    oriented = edges.selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    return oriented.filter("source <> target").distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse."""
    source, target = F.col("source"), F.col("target")
    return edges.select(
        F.inline(
            F.array(
                record(source=source, target=target),
                record(source=target, target=source),
            )
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest reachable node.

    ``edges`` must be the materialized output of ``to_undirected``.
    """
    nodes = (
        symmetrize_edges(edges)
        .selectExpr("source AS node", "source AS component")
        .distinct()
    )
    return relabel_nodes(nodes, "component", compute_contractions(edges))


def compute_contractions(edges: DataFrame) -> list[DataFrame]:
    """Return ``merged, into`` mappings that, applied in order, map each node to the smallest node in its component.

    ``edges`` must be materialized. Each phase hooks every node to its smallest neighbour, flattens the resulting trees
    by pointer doubling and contracts them. A node that does not merge in one phase must merge in the next, so every
    two phases at least halve the number of nodes.
    """
    contractions, remaining_edges = [], True
    while remaining_edges:
        parents = materialize(
            edges.groupBy("source").agg(F.min("target").alias("target"))
        )
        changed = True
        while changed:
            grandparents = relabel_nodes(
                parents.withColumn("before", F.col("target")),
                "target",
                [parents.select("source", "target")],
            )
            parents, changed = materialize_measuring(
                grandparents, F.expr("count_if(target <> before)")
            )
        contractions.append(parents.select("source", "target").toDF("merged", "into"))
        contracted = relabel_nodes(
            relabel_nodes(edges, "source", contractions[-1:]),
            "target",
            contractions[-1:],
        )
        edges, remaining_edges = materialize_with_count(to_undirected(contracted))
    return contractions


def relabel_nodes(
    rows: DataFrame, column: str, contractions: Iterable[DataFrame]
) -> DataFrame:
    """Relabel the nodes in ``column`` by applying the mappings from ``compute_contractions`` in order."""
    for mapping in contractions:
        joined = rows.join(mapping.toDF(column, "into"), column, "left")
        rows = joined.withColumn(column, F.coalesce("into", column)).select(
            rows.columns
        )
    return rows


def earliest_arrivals(hops: DataFrame, origins: DataFrame) -> DataFrame:
    """Traverse paths with strictly increasing hop times, starting from origins that have no incoming hops.

    Returns each reachable ``node`` with ``first_reached`` and ``fewest_hops``. Each node keeps the arrivals that are
    Pareto-optimal in time and hop count, and only new arrivals are expanded. The search uses shortcuts of 2, 4, 8, ...
    hops as well as single hops, so a long path needs a logarithmic number of iterations.
    """
    single_hops = hops.selectExpr(
        "source", "event_time AS departs", "target", "event_time AS ends", "1 AS length"
    )
    paths = _with_shortcut_paths(single_hops)
    first_hops = hops.join(materialize(origins.toDF("source")), "source", "left_semi")
    arrivals = first_hops.groupBy(F.col("target").alias("node")).agg(
        F.min("event_time").alias("arrival")
    )
    arrivals = arrivals.withColumns({"hops": F.lit(1), "new": F.lit(True)})
    fewer_hops_window = (
        Window.partitionBy("node")
        .orderBy("hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    while True:
        arrivals, frontier_size = materialize_measuring(arrivals, F.count_if("new"))
        if not frontier_size:
            aggregates = F.min("arrival").alias("first_reached"), F.min("hops").alias(
                "fewest_hops"
            )
            return arrivals.groupBy("node").agg(*aggregates)
        frontier_paths = paths.join(
            arrivals.filter("new"), F.expr("source = node AND departs > arrival")
        )
        candidates = frontier_paths.selectExpr(
            "target AS node", "ends AS arrival", "hops + length AS hops"
        )
        arrivals = (
            union_all([arrivals.withColumn("known", F.col("arrival")), candidates])
            .groupBy("node", "hops")
            .agg(*(F.min(name).alias(name) for name in ("arrival", "known")))
            .withColumn(
                "beaten", F.col("arrival") >= F.min("arrival").over(fewer_hops_window)
            )
            .filter("beaten IS NOT TRUE")
            .selectExpr("node", "arrival", "hops", "NOT known <=> arrival AS new")
        )


def _with_shortcut_paths(paths: DataFrame) -> DataFrame:
    """Add paths of 2, 4, 8, ... hops along each node's earliest incoming hop, at most one per node and length."""
    earliest = paths.groupBy("target").agg(
        F.min(F.struct("ends", "source", "departs", "length")).alias("trail")
    )
    levels = [paths]
    level = materialize(earliest.select("target", "trail.*"))
    while True:
        joined = level.alias("a").join(
            level.alias("b"), F.expr("a.target = b.source AND a.ends < b.departs")
        )
        doubled = joined.selectExpr(
            "a.source",
            "a.departs",
            "b.target",
            "b.ends",
            "a.length + b.length AS length",
        )
        level, path_count = materialize_with_count(doubled)
        if not path_count:
            return union_all(levels)
        levels.append(level)


def personalized_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    iterations: int,
    transitions_per_salt: int = TRANSITIONS_PER_SALT,
) -> DataFrame:
    """Add each ``node``'s PageRank ``score`` after one or more iterations, using ``start`` as the restart distribution.

    All restart mass, including the scores of dangling nodes, goes to a virtual node whose transitions combine those of
    all start nodes. Every iteration is then the same join and sum, with no global aggregate in between. Edges must be
    distinct, and node names must not be empty.
    """
    transitions = _salt_transitions(
        _build_transitions(nodes, edges, damping), transitions_per_salt
    )
    contributions = transitions.filter(F.col("node") == _RESTART_NODE).withColumn(
        "held", F.lit(1.0)
    )
    for remaining in reversed(range(iterations)):
        ranks = (
            contributions.groupBy("target", "lanes")
            .agg(F.expr("sum(held * weight)"))
            .toDF("node", "lanes", "held")
        )
        if remaining % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
        contributions = ranks.selectExpr(
            "node", "held", "explode(sequence(0, lanes - 1)) AS lane"
        ).join(transitions, ["node", "lane"])
    restart_mass = (
        ranks.filter(F.col("node") == _RESTART_NODE).agg(total("held")).scalar()
    )
    score = fill_null("held", 0.0) + restart_mass * F.col("start")
    return nodes.join(ranks, "node", "left").select(
        *nodes.columns, score.alias("score")
    )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute each transition's ``weight``: the fraction of a ``node``'s score sent to ``target`` per iteration."""
    out_degrees = edges.groupBy(F.col("source").alias("node")).count()
    sources = materialize(
        nodes.join(out_degrees, "node", "left").selectExpr(
            "node AS source", "start", "count"
        )
    )
    out_edges = edges.join(sources, "source").withColumn(
        "share", damping / F.col("count")
    )
    restart_edges = sources.withColumns(
        {
            "target": F.lit(_RESTART_NODE),
            "share": F.nvl2("count", F.lit(1 - damping), F.lit(1.0)),
        }
    )
    probability = F.col("share")
    transition_pair = F.array(
        record(node=F.col("source"), weight=probability),
        record(node=_RESTART_NODE, weight=probability * F.col("start")),
    )
    weighted = (
        union_all([out_edges, restart_edges])
        .select("target", F.inline(transition_pair))
        .filter("weight > 0")
    )
    return weighted.groupBy("node", "target").agg(F.sum("weight").alias("weight"))


def _salt_transitions(transitions: DataFrame, transitions_per_salt: int) -> DataFrame:
    """Materialize the transitions with high-degree nodes salted by ``lane``. ``lanes`` is the target's salt count."""
    transitions = materialize(transitions)
    salt_counts = transitions.groupBy("node").agg(
        F.ceil(F.count("*") / transitions_per_salt).cast("int").alias("lanes")
    )
    hubs = materialize(salt_counts.filter("lanes > 1"))
    salt = F.pmod(F.hash("target"), fill_null("lanes", 1))
    salted = (
        transitions.join(hubs, "node", "left").withColumn("lane", salt).drop("lanes")
    )
    return materialize(
        salted.join(hubs.toDF("target", "lanes"), "target", "left").fillna({"lanes": 1})
    )
