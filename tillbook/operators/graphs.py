"""Connected components and PageRank, implemented as iterative joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize, measured, scratch_tables
from tillbook.operators.cliques import clique_graph
from tillbook.operators.joins import prepare_for_skew_join

_MAX_PAGERANK_STEPS = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the lowest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes takes about log n iterations.
    """
    endpoints = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")]
    with scratch_tables(edges.sparkSession) as store:
        links = store(edges.filter(F.col("a") != F.col("b")).select(endpoints))
        while True:
            links, metrics = measured(
                store, _small_star(_large_star(links)), moved=F.count_if("moved")
            )
            if not metrics["moved"]:
                return materialize(links.drop("moved"))


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        links.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    joined = links.join(
        _find_min_neighbours(links).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all its other lower neighbours, to its lowest neighbour."""
    needs_relink = F.col("root") != F.col("lowest")
    return (
        links.join(_find_min_neighbours(links), "node")
        .groupBy(
            F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("lowest").alias("root"),
        )
        .agg(F.bool_or(F.col("moved") | needs_relink).alias("moved"))
    )


def pagerank(
    cliques: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` in an undirected graph, within a relative ``tolerance``.

    ``cliques`` holds materialized ``(clique, node)`` rows, and each clique adds weight 1 between all its members.
    Scores propagate through the cliques, so an iteration is linear in these rows and needs neither to shuffle
    them nor to enumerate edges.

    With score = strength * y, PageRank is the symmetric system (strength - damping * weights) y = teleport,
    which conjugate gradients solve in far fewer steps than power iteration. The variant of Chronopoulos
    and Gear (1989) needs one pass per step. The system's inverse is non-negative, so once every residual
    is at most ``tolerance`` * teleport in magnitude, every score's relative error is at most ``tolerance``.
    """
    with scratch_tables(cliques.sparkSession) as store, clique_graph(
        cliques, store
    ) as graph:
        nodes = graph.inflow(store(graph.nodes()).withColumn("value", F.lit(1.0))).toDF(
            "node", "strength"
        )
        nodes, graph_stats = measured(
            store,
            nodes.filter("strength > 0"),
            nodes=F.count("*"),
            strength=F.sum("strength"),
        )
        teleport = (1 - damping) / max(graph_stats["nodes"], 1)
        # Without teleportation, scores are proportional to strength, which makes that a good initial guess.
        initial_y = 1 / (graph_stats["strength"] or 1)
        residual = teleport - (1 - damping) * initial_y * F.col("strength")
        state = nodes.withColumns(
            {
                "y": F.lit(initial_y),
                "residual": residual,
                "direction": F.lit(0),
                "effect": F.lit(0),
            }
        )
        scaled_residual = F.col("residual") / F.col("strength")
        prev_energy, prev_step_size = float("inf"), 1.0
        for _ in range(_MAX_PAGERANK_STEPS):
            inflows = graph.inflow(
                state.filter(F.col("node").isNotNull()).withColumn(
                    "value", scaled_residual
                )
            )
            state, metrics = measured(
                store,
                state.join(inflows, "node").withColumn(
                    "response", F.col("residual") - damping * F.col("inflow")
                ),
                energy=F.sum(scaled_residual * F.col("residual")),
                curvature=F.sum(scaled_residual * F.col("response")),
                worst=F.max(F.abs("residual")),
            )
            if (metrics["worst"] or 0) <= tolerance * teleport:
                return materialize(
                    state.select(
                        "node", (F.col("y") * F.col("strength")).alias("score")
                    )
                )
            momentum = metrics["energy"] / prev_energy
            step_size = metrics["energy"] / (
                metrics["curvature"] - momentum * metrics["energy"] / prev_step_size
            )
            direction = scaled_residual + momentum * F.col("direction")
            matrix_times_direction = F.col("response") + momentum * F.col("effect")
            state = state.select(
                "node",
                "strength",
                (F.col("y") + step_size * direction).alias("y"),
                (F.col("residual") - step_size * matrix_times_direction).alias(
                    "residual"
                ),
                direction.alias("direction"),
                matrix_times_direction.alias("effect"),
            )
            prev_energy, prev_step_size = metrics["energy"], step_size
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_PAGERANK_STEPS} steps"
    )
