"""The route network: airports as nodes, flown routes as edges.

The graph is first reduced to one weighted edge per route (an aggregate bounded by
airport pairs), then iterated with DataFrame joins.  Each step's result is
checkpointed to the session's shared checkpoint folder, which keeps every plan
short and lets a lost executor recompute one step instead of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.graph import connected_components
from tarmac.session import materialize


def route_edges(flights: DataFrame, include_cancelled: bool = True) -> DataFrame:
    """``src, dst, weight``: rows per (origin, dest) with both codes non-null."""
    rows = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    if not include_cancelled:
        rows = rows.where(~F.coalesce(F.col("cancelled") == 1, F.lit(False)))
    return rows.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def route_nodes(flights: DataFrame) -> DataFrame:
    """Every non-null origin or dest code, once."""
    return (
        flights.select(F.explode(F.array("origin", "dest")).alias("airport"))
        .where(F.col("airport").isNotNull())
        .distinct()
    )


def route_graph(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, weighted edges) from one scan: rows per (origin, dest) pair, nulls included,
    checkpointed once; both are then derived from that small table."""
    pairs = materialize(
        flights.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
            F.count(F.lit(1)).alias("weight")
        )
    )
    nodes = materialize(route_nodes(pairs.select(F.col("src").alias("origin"), F.col("dst").alias("dest"))))
    edges = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return nodes, edges


def route_network_pagerank(
    flights: DataFrame, damping: float = 0.85, tol: float = 1e-7, steps_per_check: int = 10
) -> DataFrame:
    """PageRank over flight-weighted directed routes; dangling mass spreads evenly.

    Each step is one join and one aggregate.  Nodes without out-edges get an edge to a
    null destination, so the same aggregate also yields the dangling mass, which a
    window over the (airport-sized) step result spreads to every node.  Steps are
    chained ``steps_per_check`` at a time between checkpoints; iteration stops when no
    value changes by more than ``tol`` relative to itself.
    """
    nodes, edges = route_graph(flights)
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(None).cast("double").alias("pagerank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    dangling = nodes.join(out_weight, nodes["airport"] == out_weight["src"], "left_anti").select(
        F.col("airport").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(1.0).alias("p")
    )
    links = materialize(
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .unionByName(dangling)
    )
    ranks = materialize(nodes.select("airport", F.lit(1.0 / n).alias("pagerank")))
    base = (1 - damping) / n
    while True:
        current = ranks
        for _ in range(steps_per_check):
            flow = (
                links.join(current, links["src"] == current["airport"])
                .groupBy("dst")
                .agg(F.sum(F.col("pagerank") * F.col("p")).alias("inflow"))
            )
            spread = nodes.join(flow, nodes["airport"] == flow["dst"], "full_outer").select(
                "airport",
                "inflow",
                F.sum(F.when(F.col("airport").isNull(), F.col("inflow"))).over(Window.partitionBy()).alias("mass"),
            )
            current = spread.where(F.col("airport").isNotNull()).select(
                "airport",
                (
                    F.lit(base)
                    + damping * (F.coalesce("inflow", F.lit(0.0)) + F.coalesce("mass", F.lit(0.0)) / F.lit(float(n)))
                ).alias("pagerank"),
            )
        current = materialize(current)
        change = (
            current.join(ranks.withColumnRenamed("pagerank", "old"), "airport")
            .select(F.max(F.abs(F.col("pagerank") - F.col("old")) / F.col("old")))
            .first()[0]
        )
        ranks = current
        if change < tol * steps_per_check:  # damping shrinks the change with every step
            return ranks


def route_network_components(flights: DataFrame) -> DataFrame:
    """Connected parts of the undirected route network, each named by its smallest code.
    """
    nodes, edges = route_graph(flights)
    found = connected_components(edges.select("src", "dst")).withColumnRenamed("node", "airport")
    # Airports whose only links are to themselves or to unknown codes stand alone.
    labels = nodes.join(found, "airport", "left").select(
        "airport", F.coalesce("component", "airport").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("airport", "component", "component_size")


def busiest_origin(flights: DataFrame) -> str | None:
    """The origin code with the most rows, the smallest code on ties."""
    row = (
        flights.where(F.col("origin").isNotNull())
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("origin"))
        .first()
    )
    return row["origin"] if row else None


def min_legs_from_airport(flights: DataFrame, source: str | None = None) -> DataFrame:
    """Fewest legs from ``source`` to every reachable airport over routes flown by at least
    one non-cancelled row (breadth-first search by joins); none if there is no source."""
    spark = flights.sparkSession
    if source is None:
        source = busiest_origin(flights)
    edges = materialize(route_edges(flights, include_cancelled=False).select("src", "dst"))
    start = [(source, 0)] if source is not None else []
    visited = frontier = materialize(spark.createDataFrame(start, "airport string, legs int"))
    depth = 0
    while True:
        depth += 1
        reached = (
            frontier.join(edges, frontier["airport"] == edges["src"])
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(visited, "airport", "left_anti")
            .select("airport", F.lit(depth).alias("legs"))
        )
        frontier = materialize(reached)
        if frontier.isEmpty():
            return visited
        visited = materialize(visited.union(frontier))


_EDGES_SQL = """
SELECT Origin AS src, Dest AS dst, count(*) AS weight FROM flight_records
WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY 1, 2
"""

ROUTE_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT src, dst FROM ({_EDGES_SQL}) UNION SELECT dst, src FROM ({_EDGES_SQL})
), nodes AS (
  SELECT Origin AS airport FROM flight_records WHERE Origin IS NOT NULL
  UNION SELECT Dest FROM flight_records WHERE Dest IS NOT NULL
), reach(airport, other) AS (
  SELECT airport, airport FROM nodes
  UNION SELECT r.airport, e.dst FROM reach r JOIN edges e ON r.other = e.src
), comp AS (
  SELECT airport, min(other) AS component FROM reach GROUP BY airport
)
SELECT airport, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""

MIN_LEGS_FROM_AIRPORT_SQL = """
WITH RECURSIVE src AS (
  SELECT Origin AS s FROM flight_records WHERE Origin IS NOT NULL
  GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1
), edges AS (
  SELECT DISTINCT Origin AS a, Dest AS b FROM flight_records
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL
    AND coalesce(CASE WHEN regexp_full_match(Cancelled, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                      THEN try_cast(trunc(try_cast(Cancelled AS DOUBLE)) AS INTEGER) END, 0) <> 1
), bfs(airport, legs) AS (
  SELECT s, 0 FROM src
  UNION SELECT e.b, bfs.legs + 1 FROM bfs JOIN edges e ON bfs.airport = e.a WHERE bfs.legs < 50
)
SELECT airport, CAST(min(legs) AS INTEGER) AS legs FROM bfs GROUP BY airport
"""
